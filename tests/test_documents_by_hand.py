"""Rendered documents, Q&A sets and leaderboard pages, with results written by hand."""

import json

from runlens.operators import evalsets as V
from runlens.operators.artifacts import parse_html_leaderboards
from runlens.operators.ledger import run_duration_quantiles


def test_html_and_markdown(spark):
    docs = spark.createDataFrame(
        [("a", 'Say "hi"', " one <b> \n\n\n\n\t\n\ntwo\nlines", "en", None), ("b", None, None, None, "s"), ("c", "", "", "de", "s")],
        "doc_id string, title string, text string, lang string, source string",
    )
    html = {r.doc_id: (r.html, r.n_paragraphs) for r in V.render_html(docs.filter("text is not null")).collect()}
    assert html == {"a": ("<p>one <b></p>\n<p>two\nlines</p>", 2), "c": ("", 0)}
    assert dict(map(tuple, V.render_markdown(docs).collect())) == {
        "a": '---\ndoc_id: "a"\ntitle: "Say \\"hi\\""\nlang: "en"\n---\n\n one <b> \n\n\n\n\t\n\ntwo\nlines',
        "b": '---\ndoc_id: "b"\nsource: "s"\n---\n\n',
        "c": '---\ndoc_id: "c"\ntitle: ""\nlang: "de"\nsource: "s"\n---\n\n',
    }


def test_entity_answers(spark):
    rows = [("1", " Who? ", "en", [" ", "Ada L ", "Ada", "Ada L"]), ("2", "Wer?", "de", ["ada l"]), ("3", "x", "en", [" "]), ("4", "x", "en", None), ("5", " ", "en", ["y"])]
    found = {r.qid: r for r in V.entity_qa_eval_set(spark.createDataFrame(rows, "qid string, question string, lang string, answers array<string>")).collect()}
    assert set(found) == {"1", "2"}
    assert (found["1"].question, found["1"].entity_text, found["1"].aliases) == ("Who?", "Ada L", ["Ada"])
    assert (found["2"].entity_text, found["2"].aliases) == ("ada l", [])
    assert found["1"].entity_id == found["2"].entity_id  # the same entity in another spelling


ARTICLE = """article_id long, title string, paragraphs array<struct<context:string,
    qas:array<struct<id:string, question:string, answers:array<struct<text:string, answer_start:int>>>>>>"""


def qa(name, text="Why?", answer="yes"):
    return (name, text, [(answer, 0)])


def test_slides_and_papers(spark):
    long, link = "A page with enough text to count as a paper, surely.", "data:image/png;base64,AAAA"  # made-up link
    rows = [
        (1, "t", [(long, [qa("q1"), qa("q2", " ")]), (link, []), (" ", [qa("q3")]), ("Short.", None)]),
        (2, "t", [("Too short.", [qa("q4"), qa("q5", answer=" ")])]),
        (3, "t", [(None, [qa("q6")])]),
    ]
    entries, documents = V.slide_and_paper_eval_sets(spark.createDataFrame(rows, ARTICLE))
    found = {(r["set"], r.qa_id): r.correct_answer_document_ids for r in entries.collect()}
    assert found == {
        ("slides", "q1"): ["deck-1/page-1"], ("slides", "q3"): ["deck-1/page-1", "deck-1/page-2", "deck-1/page-4"], ("slides", "q4"): ["deck-2/page-1"],
        ("papers", "q1"): ["paper-1"], ("papers", "q3"): ["paper-1"],
    }
    texts = {r.doc_id: r.page_text for r in documents.collect()}
    assert texts == {
        "deck-1/page-1": long, "deck-1/page-2": link, "deck-1/page-4": "Short.", "deck-2/page-1": "Too short.", "paper-1": f"{long}\n\n \n\nShort."
    }


def test_contexts_without_questions_are_documents(spark):
    rows = [(1, "t", [("asked", [qa("q1")]), ("alone", []), ("none", None), (None, []), ("asked", [qa("q2")])])]
    entries, knowledge = V.extractive_qa_eval_set(spark.createDataFrame(rows, ARTICLE))
    documents = {r.context: r.doc_id for r in knowledge.collect()}
    assert set(documents) == {"asked", "alone", "none"}
    assert {r.qa_id: r.correct_answer_document_ids for r in entries.collect()} == {"q1": [documents["asked"]], "q2": [documents["asked"]]}


def test_largest_table_of_a_page(spark):
    run = "0a1b2c3d-0000-4000-8000-00000000000a"
    small = "<table><tr><th>model</th></tr><tr><td>other</td></tr></table>"
    large = (
        "<TABLE class='x'><tr><th>rank</th><th>model</th><th>r2</th><th>note</th><th>Notebook</th></tr>"
        "<tr><td>1</td><td> <b>GBM</b> </td><td>-1.5e-1</td><td>7 days</td><td>3</td></tr><tr><td>2</td><td>RF</td><td>nan</td><td>8</td></tr></TABLE>"
    )
    again = large.replace("GBM", "later")
    pages = [(f"tabular-training-pipeline/{run}/board/e1/html_artifact", small + large + again), (f"{run}/board/e1/html_artifact", "<p>none</p>"), ("x/scores.json", large)]
    rows, problems = parse_html_leaderboards(spark.createDataFrame(pages, "object_key string, body string"))
    assert sorted((r.run_id, r.position, r.model, r.metrics) for r in rows.collect()) == [(run, 1, "GBM", {"r2": -0.15}), (run, 2, "RF", {"note": 8.0})]
    assert [tuple(r) for r in problems.collect()] == [(pages[1][0], "no_table")]


def test_duration_quantiles(spark):
    rows = [("t", "a", "SUCCEEDED", float(i)) for i in range(1, 201)] + [("t", None, "SUCCEEDED", 5.0), ("t", "a", "FAILED", 999.0), ("t", "a", "SUCCEEDED", None)]
    found = run_duration_quantiles(spark.createDataFrame(rows, "suite string, preset string, state string, duration_seconds double"))
    assert {r.preset: tuple(r)[2:] for r in found.collect()} == {"a": (200, 100.0, 180.0, 198.0), None: (1, 5.0, 5.0, 5.0)}
