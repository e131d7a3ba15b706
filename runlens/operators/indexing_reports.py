"""Reports of document-indexing runs, checked against what each run asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIPELINE = "documents-indexing-pipeline"
TOTALS = ("total_documents", "completed", "failed", "total_chunks")


def whole_number(value: Column) -> Column:
    """A JSON number without a fraction; NULL for anything else, a number in a text too."""
    number = F.when(F.schema_of_variant(value).rlike("INT|DECIMAL|DOUBLE|FLOAT"), value.try_cast("decimal(38,9)"))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def report_per_run(objects: DataFrame) -> DataFrame:
    """run_id, object_key and body of each run's report; of several, the one with the least key."""
    parts = F.split("object_key", "/")
    reports = objects.filter(F.col("object_key").startswith(f"{PIPELINE}/") & F.lower("object_key").contains("indexing_report"))
    return reports.groupBy(parts[1].alias("run_id")).agg(F.min("object_key").alias("object_key"), F.min_by("body", "object_key").alias("body"))


def indexing_report_checks(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per indexing run: its report's totals, and whether each check holds.

    A run must have found documents, failed on none, written chunks and bound a
    vector store, with the provider, embedding model and chunking that it asked
    for. A check is NULL where the run asked for nothing; it fails where the
    report is missing, no JSON object or without the value.
    """
    found = runs.join(report_per_run(objects), "run_id", "left").withColumn("report", F.try_parse_json("body"))
    report = F.col("report")
    readable = F.coalesce(F.schema_of_variant(report).startswith("OBJECT"), F.lit(False))
    value = lambda path: F.try_variant_get(report, f"$.{path}", "variant")
    setting = lambda path: value(f"settings.{path}")
    equal = {
        "provider_ok": text(setting("vector_store_binding.provider_id")) == F.col("vector_io_provider_id"),
        "model_ok": text(setting("embedding.model_id")) == F.col("embedding_model_id"),
        "chunk_size_ok": whole_number(setting("chunking.chunk_size")) == F.col("chunk_size"),
        "chunk_overlap_ok": whole_number(setting("chunking.chunk_overlap")) == F.col("chunk_overlap"),
    }
    checks = {
        "documents_ok": F.col("total_documents") > 0,
        "failed_ok": F.col("failed") == 0,
        "chunks_ok": F.col("total_chunks") > 0,
        "store_ok": text(setting("vector_store_binding.vector_store_id")) != "",
        **equal,
    }
    checks = {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}
    for asked in ("chunk_size", "chunk_overlap"):
        checks[f"{asked}_ok"] = F.when(F.col(asked).isNotNull(), checks[f"{asked}_ok"])
    checked = found.withColumns({x: whole_number(value(x)) for x in TOTALS}).select(
        "run_id", "object_key", readable.alias("readable"), *TOTALS, *(check.alias(name) for name, check in checks.items())
    )
    passed = ~F.exists(F.array(*checks), lambda x: F.coalesce(~x, F.lit(False)))
    return checked.withColumn("passed", passed)
