"""Written outputs, read back and compared with what the jobs return."""

import json
import os

from pyspark.sql import functions as F

from runlens.operators.ledger import ledger_table
from runlens.operators.result_files import ledger_rows, result_records
from runlens.plans import evalset_jobs, leaderboard_jobs, outputs
from runlens.sources.sinks import TEXT_END, write_csv_export
from runlens.sources.tables import read_files, read_table
from tests.frames import spark_rows


def same(stored, computed):
    columns = sorted(computed.columns)
    assert sorted(stored.columns) == columns
    assert spark_rows(stored, columns) == spark_rows(computed, columns)


def test_result_files(spark, sf0001, tmp_path):
    outputs.write_result_files(spark, sf0001, str(tmp_path))
    records = result_records(read_table(spark, sf0001, "stored_objects"))
    results = spark.read.parquet(str(tmp_path / "results"))
    assert results.count() == records.filter("cells is not null").count()
    names = records.select(F.explode(F.map_keys("cells"))).distinct().count()
    assert len(results.columns) == names + 2
    same(spark.read.parquet(str(tmp_path / "rejected_records")), records.filter("cells is null").select("object_key", "record_no"))


def test_leaderboards(spark, sf0001, tmp_path):
    outputs.write_leaderboards(spark, sf0001, str(tmp_path))
    long = leaderboard_jobs.merge_long_leaderboard(spark, sf0001)
    same(spark.read.schema(long.schema).parquet(str(tmp_path / "leaderboard")), long)
    wide = leaderboard_jobs.widen_leaderboard_metrics(spark, sf0001)
    same(spark.read.schema(wide.schema).csv(str(tmp_path / "leaderboard_csv"), header=True, multiLine=True, escape='"'), wide)
    assert {"pattern_scores", "html_leaderboards", "html_without_table"} <= set(os.listdir(tmp_path))


def test_evaluation_sets(spark, sf0001, tmp_path):
    outputs.write_evaluation_sets(spark, sf0001, str(tmp_path))
    for name, job in {
        "binary_relevance": evalset_jobs.build_binary_relevance_eval_set,
        "graded_relevance": evalset_jobs.build_graded_relevance_eval_set,
        "extractive_qa": evalset_jobs.build_extractive_qa_eval_set,
        "web_pages": evalset_jobs.build_web_page_qa_eval_set,
    }.items():
        expected = job(spark, sf0001)
        questions = spark.read.schema(expected.schema).json(str(tmp_path / name / "questions"))
        same(questions, expected)
        documents = {r.doc_id for r in spark.read.parquet(str(tmp_path / name / "documents")).collect()}
        assert {x for r in questions.collect() for x in r.correct_answer_document_ids} <= documents
    rendered = spark.read.text(str(tmp_path / "rendered"), lineSep=TEXT_END).select("format", F.col("value").alias("body"))
    same(rendered, evalset_jobs.rendered_documents(spark, sf0001).select("format", "body"))


def test_ledger_from_result_files(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "run_ledger").filter("batch_id is not null").dropDuplicates(["source_file", "row_seq"])
    write_csv_export(raw.drop("source_file", "row_seq"), str(tmp_path / "csv"))
    found = ledger_table(ledger_rows(result_records(read_files(spark, str(tmp_path / "csv")))))
    keys = ["source_file", "row_seq"]
    assert spark_rows(found.drop(*keys)) == spark_rows(ledger_table(raw).drop(*keys))
