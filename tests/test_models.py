"""Tabular models, checked by held-out accuracy on the sf0.01 training rows
(every chosen model at least matches the majority class / training mean and
the smoke binary set reaches 0.75 accuracy), by agreement between the
confusion matrix, the leaderboard and the predictions, and by a brute-force
least-squares fit on small rows built here."""

import numpy as np
from pyspark.sql import functions as F

from runlens.operators import models as M
from runlens.sources.tables import read_table

TRAINING_SCHEMA = (
    "row_id bigint, dataset_id string, x1 double, x2 double, x3 double, x4 double, x5 double, "
    "x6 double, rooms int, furnished string, label string, target double"
)


def test_models_beat_baselines_and_confusion_matrix_agrees(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "training_rows")
    scores, predictions = M.train_tabular_models(spark, rows, str(tmp_path / "m"))
    by_ds = {r.dataset_id: r for r in scores.collect()}
    assert by_ds, "no dataset trained"
    for r in by_ds.values():
        assert r.score >= r.baseline, r
        assert r.n_train > 0 and r.n_test > 0
    assert by_ds["smoke-binary-200"].score >= 0.75
    cm = M.confusion_matrix(predictions)
    per_ds = cm.groupBy("dataset_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("diag")
    ).collect()
    assert per_ds
    for r in per_ds:
        assert r.n == by_ds[r.dataset_id].n_test
        assert abs(r.diag / r.n - by_ds[r.dataset_id].score) < 1e-9
    saved = spark.read.parquet(str(tmp_path / "m" / "models"))
    assert {r.dataset_id for r in saved.select("dataset_id").distinct().collect()} == set(by_ds)


def test_saved_models_score_rows_as_reported(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "training_rows")
    trained = M.TabularModels(spark, rows, str(tmp_path / "m"))
    reported = {r.dataset_id: r for r in trained.scores().collect()}
    # Neither labels nor targets may matter; a category that no row had counts as a rare one.
    blind = rows.withColumns({"label": F.lit("x"), "target": F.lit(None).cast("double")})
    new = blind.limit(1).withColumns({"row_id": F.lit(-1).cast("long"), "furnished": F.lit("brand new"), "x1": F.lit(None).cast("double")})
    found = M.score_rows(spark, blind.unionByName(new), str(tmp_path / "m"))
    scored = found.toPandas()
    assert len(scored) == rows.join(trained.chosen, "dataset_id", "left_semi").count() + 1
    test = trained.data.filter("part = 'test'").select("row_id", "kind", "cls", "y").toPandas().merge(scored, on="row_id")
    for dataset, g in test.groupby("dataset_id"):
        if g["kind"].iloc[0] == "classification":
            score = np.mean(g["predicted_label"] == g["cls"])
            assert g["predicted_value"].isna().all()
        else:
            score = 1 - np.sum((g["y"] - g["predicted_value"]) ** 2) / np.sum((g["y"] - g["y"].mean()) ** 2)
            assert g["predicted_label"].isna().all()
        assert abs(score - reported[dataset].score) < 1e-9, dataset


def test_leaderboard_metrics_recompute_from_predictions(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "training_rows")
    trained = M.TabularModels(spark, rows, str(tmp_path / "m"))
    board = {(r.dataset_id, r.model): r for r in trained.leaderboard().collect()}
    assert len({ds for ds, _ in board}) >= 2
    assert all(sum(1 for d, _ in board if d == ds) >= 2 for ds, _ in board)
    test = M.predictions(trained.data.filter(F.col("part") == "test"), trained.models).toPandas()
    for (ds, model), g in test.groupby(["dataset_id", "model"]):
        r = board[(ds, model)]
        if r.metric_name == "accuracy":
            expect = float(np.mean(g["predicted"] == g["cls"]))
        else:
            y, yhat = g["y"].to_numpy(), g["predicted_value"].to_numpy()
            expect = 1 - np.sum((y - yhat) ** 2) / np.sum((y - y.mean()) ** 2)
        assert abs(r.metric_value - expect) < 1e-9, (ds, model)
    for ds in {d for d, _ in board}:
        ranked = sorted((r for (d, _), r in board.items() if d == ds), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        values = [r.metric_value for r in ranked]
        assert values == sorted(values, reverse=True)


def test_ridge_matches_least_squares_on_built_rows(spark, tmp_path):
    # Made-up rows: the target is an exact linear function of the features,
    # with one missing value and one blank category among them.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        x = rng.normal(size=6)
        rooms = int(rng.integers(1, 6))
        furnished = ["yes", "no", " Yes "][i % 3]
        target = 3.0 + x @ np.array([1.5, -2.0, 0.5, 0.0, 1.0, 0.25]) + 0.75 * rooms
        rows.append((i, "lin", *map(float, x), rooms, furnished, None, float(target)))
    rows.append((120, "lin", None, 0.0, 0.0, 0.0, 0.0, 0.0, 2, "", None, 5.0))
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    trained = M.TabularModels(spark, df, str(tmp_path / "m"))
    ev = {r.model: r for r in trained.evaluation.collect()}
    assert ev["ridge_numeric"].test_metric > 0.999
    assert abs(ev["training_mean"].test_metric) < 0.2
    # Brute force: the final ridge weights equal the penalised normal
    # equations solved directly on the z vectors of the training part, so the
    # distributed sums and their assembly into matrices are exact.
    train = trained.data.filter(F.col("part") != "test").select("z", "y").toPandas()
    z = np.stack(train["z"].to_numpy())[:, : M.HOT_AT]
    a = z.T @ z
    pen = np.eye(len(a)) * (1e-4 * np.trace(a[1:, 1:]) / (len(a) - 1) + 1e-9)
    pen[0, 0] = 0.0
    w_direct = np.linalg.lstsq(a + pen, z.T @ train["y"].to_numpy(), rcond=None)[0]
    w = trained.models.filter((F.col("stage") == "final") & (F.col("model") == "ridge_numeric")).first().weights[0]
    assert np.max(np.abs(np.array(w[: M.HOT_AT]) - w_direct)) < 1e-6
    assert not any(w[M.HOT_AT:])
