"""Byte budgets, fixed sizes and serving requests on small made-up tables."""

import json

import pytest

from pyspark.sql import functions as F

from runlens.operators import sampling as S

SCHEMA = "row_id long, dataset_id string, x1 double, rooms int, furnished string, label string, target double"


def table(spark, count=400):
    rows = [(i, "big", 1.0, i, "yes", None if i % 10 == 0 else "a" if i % 4 else "b", None) for i in range(count)]
    return spark.createDataFrame([*rows, *[(1000 + i, "small", None, 1, None, None if i else "a", None) for i in range(3)]], SCHEMA)


def test_a_dataset_within_the_budget_keeps_every_row(spark):
    rows = table(spark)
    assert S.budgeted_sample(rows).count() == 403
    kept = S.budgeted_sample(rows, budget_bytes=2000).collect()
    assert {r.row_id for r in kept if r.dataset_id == "small"} == {1000, 1001, 1002}
    big = [r.row_id for r in kept if r.dataset_id == "big"]
    assert 0 < len(big) < 120 and all(i % 10 for i in big)
    assert any(r.row_id % 10 == 0 for r in S.budgeted_sample(rows, 2000, method="random").collect() if r.dataset_id == "big")


def test_a_dataset_too_small_to_split_fails_with_a_reason(spark):
    rows = [(i, "d", None) for i in range(10)] + [(10, "one", None)]
    parts, failed = S.train_test_selection_split(spark.createDataFrame(rows, "row_id long, dataset_id string, label string"))
    assert {r.dataset_id for r in parts.collect()} == {"d"}
    assert [tuple(r) for r in failed.collect()] == [("one", "empty training part")]


def test_equal_remainders_go_to_the_first_class_by_name(spark):
    classes = spark.createDataFrame([("d", x, 1) for x in "cab"], "dataset_id string, cls string, size long")
    quota = S.largest_remainder(classes, "dataset_id", "cls", "size", F.lit(2), F.lit(3), "q")
    assert {r.cls: r.q for r in quota.collect()} == {"a": 1, "b": 1, "c": 0}


def test_fixed_size_without_strata_draws_from_all_rows(spark):
    found = S.fixed_size_sample(table(spark), n=400, stratify=False).collect()
    assert len(found) == 403
    with pytest.raises(ValueError):
        S.fixed_size_sample(table(spark), n=1)


def test_serving_requests_hold_typed_vectors(spark):
    row = S.serving_payloads(table(spark).filter("row_id = 7"), ["x1", "rooms", "furnished"]).first()
    assert json.loads(row.instance) == {"x1": [1.0], "rooms": [7], "furnished": ["yes"]}
    inputs = {x["name"]: (x["datatype"], x["data"]) for x in json.loads(row.request_json)["inputs"]}
    assert inputs == {"x1": ("FP64", [1.0]), "rooms": ("INT64", [7]), "furnished": ("BYTES", ["yes"])}
