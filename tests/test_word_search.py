"""Word search against its formula written out."""

import random
import re
from math import log

from runlens.operators import word_search as search
from runlens.operators.word_search import word_search, word_search_recall


def plain(question, docs, gold, k):
    found = {i: re.findall(r"\w+", x.lower()) for i, x in docs.items()}
    mean = sum(map(len, found.values())) / len(found)
    scores = {}
    for doc, own in found.items():
        for word in set(re.findall(r"\w+", question.lower())) & set(own):
            d, f = sum(word in x for x in found.values()), own.count(word)
            scores[doc] = scores.get(doc, 0) + log(1 + (len(found) - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * len(own) / mean)
    best = sorted(scores, key=lambda x: (-round(scores[x], 6), x))[:k]
    places = [i for i, x in enumerate(best, 1) if x in gold]
    return best, len(places), len(places) / len(gold), places[0] if places else None


def test_equals_the_formula(spark):
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice("Ärzte stone stone river RIVER the the the 42 naïve x".split()) for _ in range(n)) + ", ..."
    docs = {f"d{i}": text(pick.randint(1, 30)) for i in range(60)} | {"e1": "the end", "e2": "The, END!"}
    entries = [(f"q{i}", text(pick.randint(1, 5)), sorted(pick.sample(sorted(docs), 3))) for i in range(15)] + [("none", "unheard of", ["d1"]), ("no words", "?!", ["d1"])]
    found = word_search_recall(
        spark.createDataFrame(entries, "qid string, question string, correct_answer_document_ids array<string>"),
        spark.createDataFrame(list(docs.items()), "doc_id string, passage string"), k=7,
    )
    assert {r.qid: tuple(r)[1:] for r in found.collect()} == {q: plain(x, docs, gold, 7) for q, x, gold in entries}


def test_many_blocks_and_long_questions(spark, monkeypatch):
    monkeypatch.setattr(search, "WORDS_PER_BLOCK", 300)
    monkeypatch.setattr(search, "QUESTIONS_PER_BLOCK", 5)
    pick = random.Random(5)
    text = lambda n: " ".join(f"w{int(pick.paretovariate(0.5)) % 90}" for _ in range(n))
    docs = {f"d{i:03}": text(pick.randint(1, 40)) for i in range(150)}
    docs |= {f"copy{i}": docs["d007"] for i in range(9)}
    entries = [(f"q{i}", text(3 + 4 * i), sorted(pick.sample(sorted(docs), 2))) for i in range(14)] + [("copied", docs["d007"], ["copy3"])]
    found = word_search_recall(
        spark.createDataFrame(entries, "qid string, question string, correct_answer_document_ids array<string>"),
        spark.createDataFrame(list(docs.items()), "doc_id string, passage string"), k=6,
    )
    assert {r.qid: tuple(r)[1:] for r in found.collect()} == {q: plain(x, docs, gold, 6) for q, x, gold in entries}


def test_matches_never_become_rows(spark):
    questions = spark.createDataFrame([("q", "a stone")], "qid string, question string")
    found = word_search(questions, spark.createDataFrame([("d", "A river")], "doc_id string, passage string"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.doc_id, r.place) for r in found.collect()] == [("d", 1)]
    assert word_search(questions, spark.createDataFrame([], "doc_id string, passage string")).count() == 0
