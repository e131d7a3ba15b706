"""Experiment index: fold index writes to the current entry per fingerprint,
merge new writes into a stored index, and look up reusable earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.exprs import SUCCESS_STATES, is_blank, strip
from runlens.sources.growing import append_new

INDEX_COLUMNS = [
    "experiment_fingerprint", "written_at", "prior_batch_id", "prior_run_id",
    "results_csv_key", "schema_version", "n_writes",
]


def current_index(writes: DataFrame) -> DataFrame:
    """One entry per fingerprint: its latest successful write (by written_at,
    then prior_batch_id, then prior_run_id); n_writes counts every write."""
    ok = ~is_blank("prior_run_id") & F.upper(strip("state")).isin(*SUCCESS_STATES)
    row = F.struct(
        "written_at", "prior_batch_id", strip("prior_run_id").alias("prior_run_id"),
        "results_csv_key", "schema_version",
    )
    order = F.when(ok, F.struct("written_at", "prior_batch_id", strip("prior_run_id").alias("r")))
    agg = writes.groupBy("experiment_fingerprint").agg(
        F.max_by(row, order).alias("e"), F.count(F.lit(1)).alias("n_writes")
    )
    return agg.filter(F.col("e").isNotNull()).select("experiment_fingerprint", "e.*", "n_writes")


def merge_index(spark: SparkSession, path: str, new_writes: DataFrame) -> None:
    """Merge index writes into the stored index at ``path``.

    The index is stored as its log of writes, which only grows; merging the same
    writes again adds none. ``read_index`` gives the current entries.
    """
    append_new(spark, path, new_writes, F.date_format("written_at", "yyyyMM"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return current_index(spark.read.parquet(path))


def cache_lookup(ledger: DataFrame, index: DataFrame) -> DataFrame:
    """Each tabular ledger row with a fingerprint: a reusable successful
    earlier run found through the index entry, if any."""
    requests = ledger.filter((F.col("suite") == "tabular") & ~is_blank("experiment_fingerprint")).select(
        "source_file", "row_seq", strip("experiment_fingerprint").alias("experiment_fingerprint")
    )
    entries = index.select("experiment_fingerprint", "prior_run_id", F.col("written_at").alias("cached_written_at"))
    done = ledger.filter(F.col("is_success") & F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.min_by(F.struct("batch_id", "state"), F.struct("source_file", "row_seq")).alias("c")
    )
    j = requests.join(entries, "experiment_fingerprint", "left").join(
        done, F.col("prior_run_id") == F.col("run_id"), "left"
    )
    hit = F.col("c").isNotNull()
    return j.select(
        "source_file", "row_seq", "experiment_fingerprint",
        hit.alias("cache_hit"),
        F.when(hit, F.col("run_id")).alias("cached_run_id"),
        F.when(hit, F.col("c.batch_id")).alias("cached_batch_id"),
        F.when(hit, F.col("c.state")).alias("cached_state"),
        F.when(hit, F.col("cached_written_at")).alias("cached_written_at"),
    )
