"""A registry of evaluation sets, and the job that generates them.

A set is a function of (session, folder of tables, options) that returns its
entries and the documents of its knowledge base, the latter with a doc_id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import evalsets as V
from runlens.plans.common import table
from runlens.session import scratch_path
from runlens.sources.document_files import write_document_files
from runlens.sources.sinks import write_json_lines

Build = Callable[..., tuple[DataFrame, DataFrame]]
EVAL_SETS: dict[str, tuple[Build, dict[str, Any]]] = {}


def register_eval_set(name: str, build: Build, **options: Any) -> None:
    """Make a set known by name, with the options it is generated with by default."""
    EVAL_SETS[name] = (build, options)


def from_tables(build: Build, *names: str) -> Build:
    """A set whose operator takes these tables."""
    return lambda spark, base, **options: build(*(table(spark, base, x) for x in names), **options)


JUDGED = ("questions", "judgements", "corpus")
register_eval_set("binary_relevance", from_tables(V.binary_relevance_eval_set, *JUDGED))
register_eval_set("graded_relevance", from_tables(V.graded_relevance_eval_set, *JUDGED))
register_eval_set("extractive_qa", from_tables(V.extractive_qa_eval_set, "qa_articles"))
register_eval_set("web_page_qa", from_tables(V.web_page_qa_eval_set, "web_questions"))


def write_eval_sets(
    spark: SparkSession, base: str, folder: str, names: Iterable[str] | None = None, options: dict[str, dict[str, Any]] | None = None
) -> DataFrame:
    """Generate the named sets (all by default) below ``folder`` and report their sizes.

    Each set gets its entries as JSON lines and its documents as a table.
    ``options`` replaces default options by set. An unknown name raises an error
    before anything is written.
    """
    chosen = list(dict.fromkeys(EVAL_SETS if names is None else names))
    unknown = [x for x in (*chosen, *(options or {})) if x not in EVAL_SETS]
    if unknown:
        raise ValueError(f"unknown evaluation set(s): {', '.join(unknown)}; known are {', '.join(sorted(EVAL_SETS))}")
    sizes = []
    for name in chosen:
        build, defaults = EVAL_SETS[name]
        entries, documents = build(spark, base, **defaults | (options or {}).get(name, {}))
        write_json_lines(entries, f"{folder}/{name}/entries")
        documents.write.parquet(f"{folder}/{name}/documents")
        # The entries' own schema: an empty set has no file to learn it from.
        n_entries = spark.read.schema(entries.schema).json(f"{folder}/{name}/entries").count()
        n_documents = spark.read.parquet(f"{folder}/{name}/documents").agg(F.count_distinct("doc_id")).first()[0]
        sizes.append((name, n_documents, n_entries))
    return spark.createDataFrame(sizes, "name string, n_documents bigint, n_entries bigint")


def generate_eval_sets(spark: SparkSession, base: str) -> DataFrame:
    """Generate all registered evaluation sets and report their sizes."""
    return write_eval_sets(spark, base, scratch_path(spark, f"eval-sets-{uuid.uuid4().hex}"))


def write_distractor_eval_set(spark: SparkSession, base: str, folder: str, **options: Any) -> DataFrame:
    """The set's entries, after writing them as JSON, each document as a file, and the selected questions' rows."""
    entries, documents, selected = V.distractor_eval_set(*(table(spark, base, x) for x in JUDGED), **options)
    write_document_files(documents.select("doc_id", F.col("passage").alias("body")), f"{folder}/documents")
    write_json_lines(entries, f"{folder}/entries")
    selected.write.parquet(f"{folder}/questions")
    return spark.read.schema(entries.schema).json(f"{folder}/entries")


def build_distractor_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Questions whose documents were written, over gold documents among 500 distractors."""
    return write_distractor_eval_set(spark, base, scratch_path(spark, f"distractor-set-{uuid.uuid4().hex}"))
