"""Jobs that write what the other jobs compute: (spark, folder of tables, output folder).

Each result is a table, text or JSON-lines folder below the output folder, next to
the rows that were turned away and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import artifacts as A
from runlens.operators import evalsets as V
from runlens.operators import manifest as M
from runlens.operators import patterns as P
from runlens.operators import sampling as S
from runlens.operators.batch_documents import batch_metadata, documents, run_metadata
from runlens.operators.pipeline_arguments import effective_settings, pipeline_arguments, run_fingerprints
from runlens.operators.result_files import result_records, with_named_columns
from runlens.plans import evalset_jobs, leaderboard_jobs, ledger_jobs, pattern_jobs, sampling_jobs
from runlens.plans.common import ledger, table
from runlens.sources.sinks import write_csv_export, write_json_lines, write_partitioned, write_text_by


def write_ledger(spark: SparkSession, base: str, folder: str) -> None:
    """The typed ledger by suite and batch, and a metadata document for each batch and each run."""
    write_partitioned(ledger_jobs.build_run_ledger(spark, base), f"{folder}/run_ledger", ["suite", "batch_id"])
    rows = ledger(spark, base)
    write_text_by(documents(batch_metadata(rows)), f"{folder}/batch_documents", "document", "suite")
    write_text_by(documents(run_metadata(rows, table(spark, base, "dataset_manifest"))), f"{folder}/run_documents", "document", "suite")


def write_result_files(spark: SparkSession, base: str, folder: str) -> None:
    """All result CSV files as one table with every column; records too long for their header apart."""
    result_records(table(spark, base, "stored_objects")).write.parquet(f"{folder}/result_records")
    records = spark.read.parquet(f"{folder}/result_records")
    with_named_columns(records.filter("cells is not null")).write.parquet(f"{folder}/results")
    records.filter("cells is null").select("object_key", "record_no").write.parquet(f"{folder}/rejected_records")


def write_leaderboards(spark: SparkSession, base: str, folder: str) -> None:
    """Long leaderboard and pattern scores by batch, the wide leaderboard as CSV, and HTML pages without a table."""
    write_partitioned(leaderboard_jobs.merge_long_leaderboard(spark, base), f"{folder}/leaderboard", ["batch_id"])
    write_csv_export(leaderboard_jobs.widen_leaderboard_metrics(spark, base), f"{folder}/leaderboard_csv")
    patterns = pattern_jobs.pattern_rows(spark, base).select("batch_id", *[c for c in P.PATTERN_COLUMNS if c != "batch_id"])
    write_partitioned(patterns, f"{folder}/pattern_scores", ["batch_id"])
    rows, problems = A.parse_html_leaderboards(table(spark, base, "artifact_objects"))
    rows.write.parquet(f"{folder}/html_leaderboards")
    problems.write.parquet(f"{folder}/html_without_table")


def write_planned_runs(spark: SparkSession, base: str, folder: str) -> None:
    """Planned runs, their arguments, fingerprints and settings; what was rejected of each with the reason."""
    manifest = table(spark, base, "dataset_manifest")
    runs, bad_presets = M.expand_dataset_presets(manifest)
    invalid = M.validate_manifest(manifest).filter("not valid").select("line_no", F.col("ds_id").alias("dataset_id"), F.col("error").alias("reason"))
    runs.write.parquet(f"{folder}/planned_runs")
    invalid.unionByName(bad_presets).write.parquet(f"{folder}/rejected_entries")
    documents = table(spark, base, "manifest_documents")
    for name, rejected_name, plan in (
        ("pipeline_arguments", "rejected_documents", pipeline_arguments),
        ("run_fingerprints", "rejected_fingerprints", run_fingerprints),
        ("run_settings", "rejected_settings", effective_settings),
    ):
        planned, rejected = plan(documents)
        planned.write.parquet(f"{folder}/{name}")
        rejected.write.parquet(f"{folder}/{rejected_name}")


def write_evaluation_set(sets: tuple[DataFrame, DataFrame], folder: str) -> None:
    """An evaluation set as JSON lines beside the documents of its knowledge base."""
    questions, knowledge = sets
    write_json_lines(questions, f"{folder}/questions")
    knowledge.write.parquet(f"{folder}/documents")


def write_evaluation_sets(spark: SparkSession, base: str, folder: str) -> None:
    """All evaluation sets, each in a folder of its own, and the corpus rendered once per format."""
    judged = [table(spark, base, x) for x in ("questions", "judgements", "corpus")]
    write_evaluation_set(V.binary_relevance_eval_set(*judged), f"{folder}/binary_relevance")
    write_evaluation_set(V.graded_relevance_eval_set(*judged), f"{folder}/graded_relevance")
    write_evaluation_set(V.extractive_qa_eval_set(table(spark, base, "qa_articles")), f"{folder}/extractive_qa")
    write_evaluation_set(V.web_page_qa_eval_set(table(spark, base, "web_questions")), f"{folder}/web_pages")
    write_text_by(evalset_jobs.rendered_documents(spark, base), f"{folder}/rendered", "body", "format")


def write_training_parts(spark: SparkSession, base: str, folder: str) -> None:
    """Each split as a table of its own, datasets too small to split, and rows with complete keys as CSV."""
    parts, failed = S.train_test_selection_split(table(spark, base, "training_rows"))
    write_partitioned(parts, f"{folder}/splits", ["split"])
    failed.write.parquet(f"{folder}/failed_datasets")
    write_csv_export(sampling_jobs.drop_blank_key_rows(spark, base), f"{folder}/complete_rows_csv")
