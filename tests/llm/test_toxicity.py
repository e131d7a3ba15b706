"""Toxicity: held-out accuracy on made-up texts, odd rows and missing labels."""

import random
from collections import Counter
from math import exp, log

import numpy as np
import pytest

from runlens.llm.toxicity import (
    EXPECTED, UNSEEN, ToxicityModel, fit_toxicity, gather_evidence, gram_counts, grams, likelihood_ratios, logistic,
    score_toxicity, without_toxic
)
from tests.llm.rows import WORDS, documents

RUDE = ["blorkface", "blorkhead", "grunkwit"]  # made-up insults with shared stems


def labelled(spark, count=600):
    pick = random.Random(6)
    rows, toxic = [], []
    for i in range(count):
        words = [pick.choice(WORDS) for _ in range(pick.randint(5, 200))]
        if i % 4 == 0:
            words[pick.randrange(len(words))] = pick.choice(RUDE) + pick.choice(["", "s", "ed"])
        rows.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    return rows, toxic


@pytest.fixture(scope="module")
def fitted(spark):
    rows, toxic = labelled(spark)
    docs = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([*[(i, toxic[i]) for i in range(400)], (600, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    return docs, toxic, fit_toxicity(docs, labels)


def test_held_out_texts(fitted):
    docs, toxic, model = fitted
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    wrong = [i for i in range(400, 600) if (scores[i] >= 0.3) != toxic[i]]
    assert len(wrong) <= 4
    assert scores[600] == scores[601] < 0.3
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in scores.items() if x < 0.3}


def test_without_labels_all_texts_score_alike(spark):
    docs = documents(spark, ["a b", None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.filter("false"), model).count() == 0


def test_weights_minimise_the_loss_on_few_texts():
    """Features for which whole Newton steps lead ever further away."""
    pick = np.random.default_rng(0)
    for _ in range(30):
        labels = (np.arange(25) < 4).astype(int)
        x = np.c_[pick.normal(size=(25, 1)), pick.normal(3, 4, (25, 2)) * 3, pick.normal(size=(25, 1))]
        weights = logistic(x, labels)
        p = 1 / (1 + np.exp(-np.c_[x, np.ones(25)] @ weights))
        assert np.abs(np.c_[x, np.ones(25)].T @ (p - labels) + weights - EXPECTED).max() < 1e-3


def slow_ratio(toxic: Counter, ordinary: Counter):
    """The smoothed models written out: a function that gives any gram's log-likelihood ratio."""
    both = toxic + ordinary
    levels = {5: {g: n for g, n in both.items() if len(g) == 5}}
    for size in (4, 3, 2, 1):
        levels[size] = Counter(g[1:] for g in levels[size + 1]) + Counter({g: n for g, n in both.items() if len(g) == size})

    def following(counts, gram):
        return [n for g, n in counts.items() if g[:-1] == gram[:-1] and n]

    def shared(gram):
        if not gram:
            return 1 / len(levels[1])
        after = following(levels[len(gram)], gram)
        if not after:
            return shared(gram[1:])
        return (max(levels[len(gram)].get(gram, 0) - 0.75, 0) + 0.75 * len(after) * shared(gram[1:])) / sum(after)

    def likelihood(counts, gram):
        after = following(counts, gram)
        return (max(counts[gram] - 0.75, 0) + (0.75 * len(after) + 5) * shared(gram)) / (sum(after) + 5)

    return lambda gram: log(likelihood(toxic, gram) / likelihood(ordinary, gram))


def test_ratios_of_grams_words_and_texts(spark):
    texts = [(1, "blorkface 你好吗 river"), (1, "blorks, BLORKS river"), (0, "river rivers stone"), (0, "a stone's ñu 你好"), (0, "")]
    counts = (Counter(), Counter())
    for toxic, text in texts:
        for word in set(text.lower().replace(",", "").replace("'", " ").split()):
            counts[toxic].update(grams(word))
    expected = slow_ratio(counts[1], counts[0])
    for known in (1, 200_000):
        ratios = likelihood_ratios(gram_counts(spark.createDataFrame(texts, "toxic int, text string"), known))
        found = {r.gram: r.ratio for r in ratios.collect() if UNSEEN not in r.gram}
        assert found == pytest.approx({g: expected(g) for g in counts[0] | counts[1]})
    evidence = gather_evidence(ratios)
    word = lambda x: sum(map(expected, grams(x)))
    words = ["blorkface", "rivers", "你好吗", "unseen", "a", "blorkz", "stork", "rivet"]
    assert evidence.of(words) == pytest.approx([word(x) for x in words], abs=1e-5)
    assert abs(word("blorkz")) > 0.01 and "lorkz" not in counts[0] | counts[1]

    weights = np.array([2.0, 1.0, 0.5, -0.25, -3.0])
    text = "A rivet, a blorkz: stork? Blorkz 7"
    known = sorted(map(word, {"a", "rivet", "blorkz", "stork"}))
    mean = sum(map(word, ["a", "rivet", "a", "blorkz", "stork", "blorkz"])) / 6
    numbers = [mean, max(known[-1], 0), max(known[-2], 0), log(24 / 170), 1]
    score = score_toxicity(documents(spark, [text]), ToxicityModel(evidence, weights)).first().score
    assert score == pytest.approx(1 / (1 + exp(-(weights @ numbers))), abs=1e-6)


def test_rare_expressions_count_however_many_texts_are_labelled(spark):
    rows, toxic = labelled(spark, 1600)
    for i in range(1, 1600, 320):
        rows[i], toxic[i] = rows[i] + " zquvvix", 1  # a made-up insult
    docs = documents(spark, [*rows, "the river moves zquvvix stone by stone"])
    model = fit_toxicity(docs, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"), most=40)
    assert score_toxicity(docs.filter("doc_id = 1600"), model).first().score >= 0.3
