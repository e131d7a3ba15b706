"""Tables that jobs write: partitioned outputs and the stored experiment index."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators.experiments import current_index, merge_index, read_index
from runlens.operators.ledger import typed_ledger
from runlens.operators.models import with_category_slot
from runlens.operators.rolling import append_batches, read_rolling, rolling_rows
from runlens.sources.sinks import write_partitioned
from runlens.sources.tables import read_table
from tests.frames import spark_rows


def test_partitioned_output_with_a_map_column(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, {"x": 1.0}), ("b", 2, None)], "batch string, n int, metrics map<string,double>")
    write_partitioned(rows, str(tmp_path / "t"), ["batch"])
    assert sorted((r.batch, r.n, r.metrics) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [("a", 1, {"x": 1.0}), ("b", 2, None)]


def test_merging_index_writes_twice_changes_nothing(spark, tmp_path):
    schema = "experiment_fingerprint string, written_at timestamp, schema_version int, prior_batch_id string, prior_run_id string, state string, results_csv_key string"
    write = lambda key, day: (key, dt.datetime(2026, 1, day), 1, "b", "r", "SUCCEEDED", "k")
    first = spark.createDataFrame([write("x", 1), write("x", 1), write("y", 2)], schema)
    more = spark.createDataFrame([write("x", 3)], schema)
    path = str(tmp_path / "index")
    for writes in (first, first, more, more):
        merge_index(spark, path, writes)
    expected = current_index(first.unionByName(more)).collect()
    assert sorted(map(tuple, read_index(spark, path).collect())) == sorted(map(tuple, expected))
    assert {r.experiment_fingerprint: r.n_writes for r in expected} == {"x": 3, "y": 1}


def test_rolling_table_adds_each_distinct_row_once(spark, sf0001, tmp_path):
    rows = typed_ledger(read_table(spark, sf0001, "run_ledger"))
    path = str(tmp_path / "rolling")
    some = rows.filter(F.pmod(F.xxhash64("source_file", "row_seq"), F.lit(3)) == 0)
    for part in (some, rows, some, rows.limit(0)):
        append_batches(spark, path, part)
    assert spark_rows(read_rolling(spark, path)) == spark_rows(rolling_rows(rows).distinct())


def test_categories_of_a_dataset_dont_share_a_slot(spark):
    values = ["yes", " YES ", "no", "", None, "semi", "fully"]
    rows = spark.createDataFrame([(i, "d", x) for i, x in enumerate(values)], "row_id int, dataset_id string, furnished string")
    slots = {r.row_id: r.slot for r in with_category_slot(rows).collect()}
    assert slots[0] == slots[1] and slots[3] == slots[4]
    assert len(set(slots.values())) == 5
