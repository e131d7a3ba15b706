"""RAG patterns from their documents to charts, and forecasts, with results written by hand."""

import datetime as dt
import json

import pytest
from runlens.operators.models import forecast_series

SETTINGS = {
    "chunking": {"method": "recursive", "chunk_size": 512, "chunk_overlap": 64}, "embedding": {"model_id": "v/emb"},
    "retrieval": {"method": "window", "number_of_chunks": 5, "search_mode": "hybrid", "ranker_k": 60, "ranker_alpha": 0.5}, "generation": {"model_id": "v/gen"},
}
FOLDER = "docs-pipeline/%s/rag-templates-optimization/%s/rag_patterns/%s/%s"


def ledger(spark, rows):
    return spark.createDataFrame(rows, "suite string, source_file string, row_seq long, run_id string, dataset_name string, batch_id string, finished_at timestamp")


def objects(spark, rows):
    return spark.createDataFrame(rows, "object_key string, body string")


ROW = "source_file string, row_seq long, run_id string, batch_id string, dataset_name string, pattern_name string, final_score double, finished_at timestamp"


def test_forecasts_of_a_daily_pattern(spark):
    start = dt.datetime(2026, 1, 1)
    hour = lambda n: start + dt.timedelta(hours=n)
    points = [("day", "a", hour(n), float(n % 24), 0.0, 0.0) for n in range(240)] + [("flat", "b", hour(n), 5.0 + n % 2 * (n < 12), 0.0, 0.0) for n in range(30)]
    points += [("day", None, hour(1), 99.0, 0.0, 0.0), ("day", "a", hour(240), None, 0.0, 0.0)]
    manifest = [("day", "day", 30), (" ", "flat", None)]
    forecasts, backtest = forecast_series(
        spark.createDataFrame(points, "dataset_id string, item_id string, timestamp timestamp, target double, price_min double, price_max double"),
        spark.createDataFrame(manifest, "dataset_id string, name string, prediction_length int"),
    )
    day = sorted((r.step, r.timestamp, r.forecast) for r in forecasts.collect() if r.dataset_id == "day")
    assert day == [(n + 1, hour(240 + n), float((240 + n) % 24)) for n in range(30)]
    assert [r.forecast for r in forecasts.filter("dataset_id = 'flat'").collect()] == [5.0] * 12
    errors = {r.dataset_id: r for r in backtest.collect()}
    # The early part of 192 points ends with hour 23 of a day; the late 48 points are two whole days.
    assert (errors["day"].model, errors["day"].seasonal_naive, errors["day"].naive, errors["day"].n_test) == ("seasonal_naive", 0.0, 11.5, 48)
    assert errors["day"].window_mean == pytest.approx(sum(abs(n - 20) for n in range(24)) / 24)
