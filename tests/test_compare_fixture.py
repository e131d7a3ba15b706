"""Batch comparison on a small long leaderboard built here: two runs of ds_a
in the baseline (the later one wins), ds_b only in the baseline, ds_c only in
the candidate; odd rows add a repeated model line and a NULL dataset name."""

import datetime as dt

import pytest

from runlens.operators import compare as C

B, K = "20260101T000000Z", "20260103T000000Z"
SCHEMA = (
    "batch_id string, source_file string, row_seq bigint, rank int, dataset_name string, "
    "finished_at timestamp, run_id string, model string, metrics map<string,double>, task_type string"
)


def t(day, hour):
    return dt.datetime(2026, 1, day, hour)


def base_rows():
    fb, fk = f"results/tabular/{B}/aggregated/results.csv", f"results/tabular/{K}/aggregated/results.csv"
    return [
        (B, fb, 1, 1, "ds_a", t(1, 10), "run-old", "m1", {"score_val": 0.80}, "binary"),
        (B, fb, 1, 2, "ds_a", t(1, 10), "run-old", "m2", {"score_val": 0.70}, "binary"),
        (B, fb, 2, 1, "ds_a", t(2, 12), "run-new", "m1", {"score_val": 0.85}, "binary"),
        (B, fb, 2, 2, "ds_a", t(2, 12), "run-new", "m2", {"score_val": 0.75}, "binary"),
        (B, fb, 3, 1, "ds_b", t(1, 8), "run-b", "m1", {"score_val": 0.90}, "binary"),
        (K, fk, 1, 1, "ds_a", t(3, 9), "run-k", "m1", {"score_val": 0.88}, "binary"),
        (K, fk, 1, 2, "ds_a", t(3, 9), "run-k", "m2", {"score_val": 0.80}, "binary"),
        (K, fk, 2, 1, "ds_c", t(3, 9), "run-c", "m1", {"score_val": 0.50}, "binary"),
    ]


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_collapse_keeps_the_later_run(spark):
    lb = spark.createDataFrame(base_rows(), SCHEMA)
    latest = C.latest_per_dataset(C.batch_rows(lb, B))
    assert rows_of(latest, "dataset_name", "run_id", "model") == [
        ("ds_a", "run-new", "m1"), ("ds_a", "run-new", "m2"), ("ds_b", "run-b", "m1"),
    ]


def test_compare_deltas_keys_and_coverage(spark):
    lb = spark.createDataFrame(base_rows(), SCHEMA)
    cmp = C.compare_batches(lb, B, K, "score_val")
    got = rows_of(cmp, "dataset_name", "model", "delta")
    assert [(d, m) for d, m, _ in got] == [("ds_a", "m1"), ("ds_a", "m2")]
    assert [round(x, 10) for *_, x in got] == [0.03, 0.05]
    assert all(r.improved and not r.lower_is_better for r in cmp.collect())
    only = rows_of(C.unmatched_keys(lb, B, K, "score_val"), "side", "dataset_name", "model")
    assert only == [("baseline_only", "ds_b", "m1"), ("candidate_only", "ds_c", "m1")]
    cov = C.comparison_coverage(lb, B, K).collect()[0]
    assert (cov.matched_pairs, cov.baseline_datasets, cov.candidate_datasets, cov.matched_datasets) == (2, 2, 2, 1)
    assert cov.pct_baseline_matched == pytest.approx(50.0)
    cells = C.score_matrix(lb, K, "score_val")
    assert rows_of(cells, "dataset_name", "model") == [("ds_a", "m1"), ("ds_a", "m2"), ("ds_c", "m1")]


def test_odd_rows(spark):
    fk = f"results/tabular/{K}/aggregated/results.csv"
    fb = f"results/tabular/{B}/aggregated/results.csv"
    odd = base_rows() + [
        # A model line repeated in a later ledger row of the same run: the first delivered wins.
        (K, fk, 3, 1, "ds_a", t(3, 9), "run-k2", "m1", {"score_val": 0.10}, "binary"),
        # NULL dataset names group together and match across batches.
        (B, fb, 9, 1, None, None, "run-n1", "m9", {"score_val": 0.40}, "regression"),
        (K, fk, 9, 1, None, None, "run-n2", "m9", {"score_val": 0.40}, "regression"),
        # A line without the metric compares with a NULL delta.
        (K, fk, 4, 1, "ds_b", t(4, 1), "run-b2", "m1", {"accuracy": 0.5}, "binary"),
    ]
    lb = spark.createDataFrame(odd, SCHEMA)
    dedup = C.dedupe_side(lb, K, "score_val")
    a1 = [r for r in dedup.collect() if r.dataset_name == "ds_a" and r.model == "m1"][0]
    assert (a1.score, a1.n_dropped, a1.run_id) == (0.88, 1, "run-k")
    cmp = {(r.dataset_name, r.model): r for r in C.compare_batches(lb, B, K, "score_val").collect()}
    assert set(cmp) == {("ds_a", "m1"), ("ds_a", "m2"), (None, "m9"), ("ds_b", "m1")}
    assert cmp[(None, "m9")].delta == 0 and cmp[(None, "m9")].improved is False
    assert cmp[("ds_b", "m1")].delta is None and cmp[("ds_b", "m1")].improved is None
    changed = rows_of(C.changed_scores(C.compare_batches(lb, B, K, "score_val")), "dataset_name", "model")
    assert changed == [("ds_a", "m1"), ("ds_a", "m2")]


def test_batch_entries_of_odd_rows(spark):
    fb = f"results/tabular/{B}/aggregated/results.csv"
    rows = base_rows() + [
        # The first delivered line of a model decides, also if it has no score; so does a later run without models.
        (B, fb, 4, 1, "no_score", t(1, 1), "r", "m1", {"accuracy": 0.5}, "binary"),
        (B, fb, 5, 1, "no_score", t(1, 1), "r", "m1", {"score_val": 0.5}, "binary"),
        (B, fb, 6, 1, "no_models", t(1, 1), "r", "m1", {"score_val": 0.5}, "binary"),
        (B, fb, 7, None, "no_models", t(1, 2), "s", None, None, "binary"),
        # Without any time all rows count, and a row that comes twice counts once.
        (B, fb, 9, 1, "no_time", None, "r", "m1", {"score_val": 0.2}, None),
        (B, fb, 8, 1, "no_time", None, "r", "m1", {"score_val": 0.3}, None),
        (B, fb, 8, 1, "no_time", None, "r", "m1", {"score_val": 0.3}, None),
        (B, fb, 10, 1, None, t(1, 1), "r", "m1", {"score_val": 0.5}, "binary"),
        ("latest", fb, 11, 1, "ds_a", t(1, 1), "r", "m1", {"score_val": 0.5}, "binary"),
    ]
    entries = C.batch_entries(spark.createDataFrame(rows, SCHEMA), "score_val")
    assert rows_of(entries, "batch_id", "dataset_name", "model", "score") == [
        (B, "ds_a", "m1", 0.85), (B, "ds_a", "m2", 0.75), (B, "ds_b", "m1", 0.9), (B, "no_time", "m1", 0.3),
        (K, "ds_a", "m1", 0.88), (K, "ds_a", "m2", 0.8), (K, "ds_c", "m1", 0.5),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_partition_invariance(spark, partitions):
    lb = spark.createDataFrame(base_rows(), SCHEMA).repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = rows_of(C.compare_batches(lb, B, K, "score_val"), "dataset_name", "model", "baseline_score", "candidate_score")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == [("ds_a", "m1", 0.85, 0.88), ("ds_a", "m2", 0.75, 0.80)]


def test_each_task_is_compared_by_its_own_metric(spark):
    tasks = {"a": (" Binary ", "accuracy"), "b": ("regression", "r2"), "c": ("TimeSeries", "MASE"), "d": ("forecast", None), "e": ("", None)}
    scores = {"accuracy": 0.5, "r2": 0.25, "MASE": -2.0}
    better = {name: value + 0.25 for name, value in scores.items()}
    rows = [(B, "f", i, 1, name, t(1, 1), "r", "m", scores, task) for i, (name, (task, _)) in enumerate(tasks.items())]
    rows += [(K, "g", i, 1, name, t(3, 1), "s", "m", better, task) for i, (name, (task, _)) in enumerate(tasks.items())]
    rows += [(B, "f", 9, 1, "only", t(1, 1), "r", "m", scores, "binary"), (B, "f", 10, 1, "lacks", t(1, 1), "r", "m", {}, "binary"),
             (K, "g", 10, 1, "lacks", t(1, 1), "s", "m", better, "binary")]
    found = {r.dataset_name: r for r in C.compare_batches_metric_by_task(spark.createDataFrame(rows, SCHEMA), B, K).collect()}
    assert set(found) == {*tasks, "lacks"}
    for name, (task, metric) in tasks.items():
        row = found[name]
        assert (row.task_type, row.metric) == (task.strip().lower() or None, metric)
        assert (row.baseline_score, row.candidate_score) == (scores.get(metric), better.get(metric))
        assert (row.delta, row.improved) == ((0.25, True) if metric else (None, None))
    assert found["c"].pct_change == pytest.approx(-12.5)
    assert (found["lacks"].baseline_score, found["lacks"].candidate_score, found["lacks"].delta) == (None, 0.75, None)
