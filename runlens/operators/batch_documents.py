"""Metadata documents stored beside the results: one per batch, one per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.exprs import blank_null, strip
from runlens.operators.ledger import blob_is_object
from runlens.operators.manifest import ds_id

SCHEMA_VERSION = "1.0"


def batch_metadata(ledger: DataFrame) -> DataFrame:
    """One row per (suite, batch_id): its time span, size and dataset ids in ledger order."""
    ids = F.sort_array(F.collect_list(F.when(F.col("dataset_id").isNotNull(), F.struct("source_file", "row_seq", "dataset_id"))))
    return ledger.groupBy("suite", "batch_id").agg(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.transform(ids, lambda x: x["dataset_id"]).alias("dataset_ids"),
        F.count(F.lit(1)).alias("benchmark_row_count"),
    )


def run_metadata(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per ledger row: what ran, on which manifest entry and with which components.

    Of several entries for a dataset the first line counts. Components are the
    display names in the blob's task details.
    """
    entry = F.struct(*[c for c in manifest.columns if c != "line_no"])
    entries = manifest.groupBy(ds_id().alias("dataset_id")).agg(F.min_by(entry, "line_no").alias("manifest_entry"))
    blob = F.when(blob_is_object("metrics_blob"), F.try_parse_json(strip("metrics_blob")))
    tasks = F.try_variant_get(blob, "$.task_details", "array<variant>")
    names = F.transform(tasks, lambda t: strip(F.try_variant_get(t, "$.display_name", "string")))
    components = F.coalesce(F.filter(names, lambda x: x.isNotNull() & (x != "")), F.array().cast("array<string>"))
    return ledger.join(entries, "dataset_id", "left").select(
        "suite", "batch_id", "source_file", "row_seq",
        F.lit(SCHEMA_VERSION).alias("schema_version"), "run_id", "dataset_id",
        blank_null("experiment_fingerprint").alias("experiment_fingerprint"),
        "manifest_entry", components.alias("pipeline_components"),
    )


def documents(rows: DataFrame) -> DataFrame:
    """suite, batch_id and each row as a JSON document that leaves out null fields."""
    return rows.select("suite", "batch_id", F.to_json(F.struct(*rows.columns)).alias("document"))
