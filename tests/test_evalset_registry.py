"""The evaluation set registry, and the set with distractors, on rows written by hand."""

import json
import os

import pytest

from runlens.operators.evalsets import distractor_eval_set
from runlens.plans import evalset_registry as R
from runlens.sources.document_files import read_document_files, write_document_files


def inputs(spark):
    questions = [
        ("q1", " One? ", "en", "Fact ", "wiki", [" a ", "a", " "]), ("q2", "Two?", "en", "fact", "news", None),
        ("q3", "Three?", "en", "other", "wiki", ["c"]), ("q4", " ", "en", "fact", "wiki", []), ("q5", "Five?", "en", "fact", "wiki", ["e"]),
    ]
    judgements = [("q1", "0", "d2", "2"), ("q1", "0", "a/1", "1"), ("q1", "0", "d3", "0"), ("q2", "0", "d3", "1"), ("q3", "0", "d9", "1"), ("q5", "0", "blank", "1")]
    corpus = [(i, doc, None, text, "en", source) for i, (doc, text, source) in enumerate([
        ("d2", "old", "news/en"), ("d2", "two", "news/en"), ("a/1", "one", "wiki/en"), ("d3", "three", "news/en"), ("blank", " ", "wiki/en"),
        ("x1", "ex", "wiki/de"), ("x2", "why", "wiki"), ("x3", "", "wiki/en"), ("x4", "zed", "wikipedia/en"),
    ])]
    return (
        spark.createDataFrame(questions, "qid string, question string, lang string, category string, source string, answers array<string>"),
        spark.createDataFrame(judgements, "qid string, iteration string, doc_id string, relevance string"),
        spark.createDataFrame(corpus, "line_no long, doc_id string, title string, text string, lang string, source string"),
    )


def test_questions_keep_only_written_documents(spark):
    entries, documents, selected = distractor_eval_set(*inputs(spark))
    assert {r.qid: tuple(r)[1:] for r in entries.collect()} == {
        "q1": ("One?", ["a"], ["a%2F1.txt", "d2.txt"]), "q2": ("Two?", [], ["d3.txt"]), "q4": ("", [], []),
    }
    assert {r.doc_id: r.is_gold for r in documents.collect()} == {"a/1": True, "d2": True, "d3": True, "x1": False, "x2": False, "x4": False}
    assert selected.count() == 5


def test_source_and_category(spark):
    entries, documents, selected = distractor_eval_set(*inputs(spark), source="wiki", category=" FACT", distractors=9)
    assert {r.qid for r in entries.collect()} == {"q1", "q4"}
    assert {r.doc_id: r.is_gold for r in documents.collect()} == {"a/1": True, "d2": True, "x1": False, "x2": False}
    assert {r.qid for r in selected.collect()} == {"q1", "q4", "q5"}
    for seed in range(3):
        _, some, _ = distractor_eval_set(*inputs(spark), distractors=2, seed=seed)
        assert some.filter("not is_gold").count() == 2 and some.filter("is_gold").count() == 3


def test_only_wanted_files_are_opened(spark, tmp_path):
    folder = str(tmp_path / "docs")
    docs = spark.createDataFrame([("a/1", "é\n"), ("a%2F1", "two"), ("b", None)], "doc_id string, body string")
    index = write_document_files(docs, folder)
    assert sorted(os.listdir(folder)) == ["a%252F1.txt", "a%2F1.txt", "b.txt"]
    # The index names a file that isn't there; reading the others must not open it.
    index = index.unionByName(spark.createDataFrame([("gone", "gone.txt")], "doc_id string, file string"))
    wanted = spark.createDataFrame([("a/1",), ("a/1",), ("b",), ("unknown",)], "doc_id string")
    assert sorted(map(tuple, read_document_files(index, folder, wanted).collect())) == [("a/1", "é\n"), ("b", "")]


def test_sets_are_generated_by_name(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "EVAL_SETS", dict(R.EVAL_SETS))
    with pytest.raises(ValueError, match="nothing; known are binary_relevance"):
        R.write_eval_sets(spark, sf0001, str(tmp_path / "none"), ["extractive_qa", "nothing"])
    assert not (tmp_path / "none").exists()

    def numbers(session, base, count):
        return session.range(count), session.createDataFrame([("d",)] * count, "doc_id string")

    R.register_eval_set("numbers", numbers, count=3)
    report = lambda *args: {r.name: (r.n_documents, r.n_entries) for r in R.write_eval_sets(spark, sf0001, *args).collect()}
    assert report(str(tmp_path / "some"), ["numbers", "numbers"]) == {"numbers": (1, 3)}
    assert report(str(tmp_path / "more"), ["numbers"], {"numbers": {"count": 0}}) == {"numbers": (0, 0)}
    sizes = report(str(tmp_path / "all"))
    assert set(sizes) == {"binary_relevance", "graded_relevance", "extractive_qa", "web_page_qa", "numbers"}
    lines = [json.loads(x) for f in (tmp_path / "all/binary_relevance/entries").glob("*.json") for x in f.read_text().splitlines()]
    assert len(lines) == sizes["binary_relevance"][1] > 0
    assert len({d for x in lines for d in x["correct_answer_document_ids"]}) == sizes["binary_relevance"][0]
