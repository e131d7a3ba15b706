"""Physical plans of the main jobs: no Python evaluation, no single-partition
exchange, and scans that read only the columns the job needs."""

import contextlib
import io
import re

import pytest

from runlens.operators import leaderboard as LB
from runlens.plans import (
    compare_jobs,
    model_jobs,
)
from runlens.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str, table: str) -> list[str]:
    schemas = []
    for block in text.split("\n\n"):
        if "Scan parquet" in block and f"/{table}.parquet" in block:
            m = re.search(r"ReadSchema: struct<(.*)>", block)
            if m:
                schemas.append(m.group(1))
    return schemas


def test_comparison_prunes_ledger_columns(spark, sf0001):
    text = plan_text(compare_jobs.compare_batches(spark, sf0001))
    schemas = read_schemas(text, "run_ledger")
    assert schemas, "run_ledger scan not found"
    for s in schemas:
        assert "metrics_blob" not in s and "error" not in s, s


@pytest.mark.parametrize("job", [compare_jobs.tabular_score_history, compare_jobs.consecutive_batch_deltas])
def test_score_series_read_the_same_ledger_columns_twice(spark, sf0001, job):
    """Only then is the ledger shuffled once for both of its uses."""
    schemas = read_schemas(plan_text(job(spark, sf0001)), "run_ledger")
    assert len(schemas) == 2 and len(set(schemas)) == 1, schemas


@pytest.mark.parametrize("job", [compare_jobs.tabular_score_history, compare_jobs.consecutive_batch_deltas])
def test_score_series_join_only_the_latest_runs_to_their_lines(spark, sf0001, job):
    # The plan tree prints a join above its inputs.
    joins = re.findall(r"Join (\w+), (.*)", job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString())
    assert [kind for kind, _ in joins] == ["Inner", "LeftSemi"], joins
    assert "run_id" in joins[0][1] and "finished_at" in joins[1][1]


def test_documents_are_chosen_and_ranked_with_two_sorts(spark, sf0001):
    """The choice of a run's document and the document's first line share a sort; ranking needs its own."""
    lines = read_table(spark, sf0001, "leaderboard_rows")
    ranked = LB.rank_documents(LB.chosen_documents(lines))
    assert len(re.findall(r"Sort \[", ranked._jdf.queryExecution().executedPlan().toString())) == 2


@pytest.mark.parametrize(
    "job, tables",
    [
        (compare_jobs.compare_batches, ("run_ledger", "leaderboard_rows")),
        (compare_jobs.compare_batches_metric_by_task, ("run_ledger", "leaderboard_rows")),
        (model_jobs.forecast_series, ("series_points",)),
    ],
)
def test_tables_are_scanned_twice_at_most(spark, sf0001, job, tables):
    text = plan_text(job(spark, sf0001))
    for table in tables:
        assert len(read_schemas(text, table)) <= 2, table


def test_batch_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(compare_jobs.compare_batches(spark, sf0001))
    pushed = [b for b in text.split("\n\n") if "Scan parquet" in b and "/run_ledger.parquet" in b and "PushedFilters" in b]
    assert any("batch_id" in b.split("PushedFilters")[1].split("\n")[0] for b in pushed)


def test_model_statistics_aggregate_partially_before_the_shuffle(spark, sf0001):
    """Each partition sums its rows in numpy before any shuffle, the partial
    rows are combined map-side again, and Python solves only the summed
    rows; no row-at-a-time Python evaluation anywhere."""
    from runlens.operators import models as M

    data = M.prepared_rows(read_table(spark, sf0001, "training_rows"))
    # The plan tree prints a node above its inputs.
    tree = M.fit_models(data)._jdf.queryExecution().executedPlan().toString()
    solve_at = tree.index("FlatMapGroupsInPandas")
    partial_at = tree.index("partial_sum")
    sums_at = tree.index("MapInPandas")
    assert solve_at < partial_at < sums_at
    assert "Exchange" in tree[solve_at:partial_at]
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in tree
