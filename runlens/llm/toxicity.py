"""Toxicity scores from two character language models.

Toxic expressions are rare, inflected and misspelt, so the models read
characters: one is fitted on toxic texts, one on ordinary ones, both with
Kneser-Ney discounts and both falling back on counts that they share. Where an
expression is too rare to tell the classes apart, the shared counts speak for
both, and only how readily each class falls back after the same beginning counts.

A text's score rests on four numbers: the log-likelihood ratio per word over
the whole text, those of its two most telling words, so a long text can't bury
an insult, and how many words these two were chosen from. A logistic function, fitted on labelled texts that the models
haven't counted, turns them into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.frames import saved
from runlens.llm.members import possible_members

ORDER = 5
DISCOUNT = 0.75
SHARED_WEIGHT = 5.0  # how many characters' worth the shared counts weigh in each context
WORDS = re.compile(r"[^\W\d_]+")
# Odd multipliers for a gram's last character, the one before it and so on.
MIX = np.random.default_rng(5).integers(1 << 63, size=ORDER, dtype="u8") * np.uint64(2) + np.uint64(1)


def grams(word: str) -> list[str]:
    """A word's characters, each with up to four before it; ^ and $ are its ends."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(marked))]


def gram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each character with up to four before it in its text, and where each text begins.

    Two of ten million grams share a key with a probability of about 1 in 100,000.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype("u8")
    sizes = np.array([len(x) for x in texts], "i8")
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    keys = codes * MIX[0]
    for back in range(1, ORDER):
        keys[back:] += np.where(place[back:] >= back, codes[:-back] * MIX[back], np.uint64(0))
    return keys, starts


@dataclass
class Evidence:
    """The log-likelihood ratios of grams, by ascending key: 12 bytes a gram."""

    keys: np.ndarray
    ratios: np.ndarray

    def at(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], np.nan)

    def of(self, words: list[str]) -> list[float]:
        """Each word's sum over its grams.

        An unknown gram weighs what its beginning does; after an unknown beginning
        both classes rest on the shared counts alone, and it weighs nothing.
        """
        if not len(self.keys) or not words:
            return [0.0] * len(words)
        marked = [f"^{x}$" for x in words]
        keys, starts = gram_keys(marked)
        ratios = self.at(keys)
        unknown = np.flatnonzero(np.isnan(ratios))
        last = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")[unknown].astype("u8") * MIX[0]
        ratios[unknown] = np.nan_to_num(self.at(keys[unknown] - last))
        ratios[starts] = 0.0  # every word begins alike
        return np.add.reduceat(ratios, starts).tolist()


# Stands for any character that doesn't follow a gram's beginning; its code is 0, so it adds nothing to a key.
UNSEEN = "\0"
NO_EVIDENCE = Evidence(np.zeros(0, "u8"), np.zeros(0, "f4"))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """gram, ratio: the log-likelihood ratio of each gram's last character after the others,
    and of each beginning with UNSEEN, for the characters that never follow it.

    ``counts`` has a row for each gram: gram, ordinary, toxic. Everything is
    worked out in tables, from single characters up to whole grams; a window
    holds the characters that follow one context, so an alphabet at most.
    """
    size, found, shorter = F.length("gram"), [], None
    for n in range(1, ORDER + 1):
        own = counts.filter(size == n).withColumn("n", F.col("ordinary") + F.col("toxic"))
        # A shorter gram counts the different characters that come before it, not how often it comes.
        longer = counts.filter(size > n).select(F.right("gram", F.lit(n + 1)).alias("gram")).distinct()
        inner = longer.groupBy(F.right("gram", F.lit(n)).alias("gram")).agg(F.count("*").alias("n"))
        level = own.unionByName(inner.withColumns({"ordinary": F.lit(0).cast("long"), "toxic": F.lit(0).cast("long")}))
        context = Window.partitionBy(F.left("gram", F.lit(n - 1)))
        sums = {f"{x}_total": F.sum(x).over(context) for x in ("n", "ordinary", "toxic")}
        kinds = {f"{x}_kinds": F.count_if(F.col(x) > 0).over(context) for x in ("n", "ordinary", "toxic")}
        level = level.withColumns(sums | kinds)
        if shorter is None:
            level = level.withColumn("below", 1 / F.col("n_kinds"))
        else:
            level = level.withColumn("rest", F.right("gram", F.lit(n - 1))).join(shorter, "rest")
        left = lambda x: F.greatest(F.col(x) - DISCOUNT, F.lit(0.0))
        level = level.withColumn("shared", (left("n") + DISCOUNT * F.col("n_kinds") * F.col("below")) / F.col("n_total"))
        likelihood = lambda x: (left(x) + (DISCOUNT * F.col(f"{x}_kinds") + SHARED_WEIGHT) * F.col("shared")) / (F.col(f"{x}_total") + SHARED_WEIGHT)
        ratio = F.when(F.col("ordinary") + F.col("toxic") > 0, F.log(likelihood("toxic") / likelihood("ordinary")))
        back = lambda x: (DISCOUNT * F.col(f"{x}_kinds") + SHARED_WEIGHT) / (F.col(f"{x}_total") + SHARED_WEIGHT)
        level = saved(level.select("gram", "shared", ratio.alias("ratio"), F.log(back("toxic") / back("ordinary")).alias("back")), "gram-likelihoods")
        shorter = level.select(F.col("gram").alias("rest"), F.col("shared").alias("below"))
        counted = level.filter("ratio is not null")
        beginnings = counted.groupBy(F.concat(F.left("gram", F.lit(n - 1)), F.lit(UNSEEN)).alias("gram")).agg(F.first("back").alias("ratio"))
        found += [counted.select("gram", "ratio"), beginnings]
    return reduce(DataFrame.unionByName, found)


def gather_evidence(ratios: DataFrame) -> Evidence:
    """All ratios, as keys and numbers only."""

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                texts = batch.column(0).to_pylist()
                keys, starts = gram_keys(texts)
                last = np.r_[starts[1:], len(keys)] - 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[last].view("i8")), batch.column(1).cast(pa.float32())], ["key", "ratio"])

    table = ratios.mapInArrow(pack, "key long, ratio float").toArrow()
    keys, numbers = table["key"].to_numpy().view("u8"), table["ratio"].to_numpy()
    order = np.argsort(keys)
    return Evidence(keys[order], numbers[order])


def chances(words: int) -> float:
    """How many different words a text has, as a logarithm that is 0 for 150 and falls little below 20."""
    return log((words + 20) / 170)


class WordScores:
    """Numbers of a text, from each word's log-likelihood ratio."""

    def __init__(self, evidence: Evidence, known: int = 200_000):
        self.evidence, self.words, self.known = evidence, {}, known

    def __call__(self, text: str) -> tuple[float, ...]:
        """The ratio per word, the highest and the second highest of different words, and the chances that these had."""
        words = WORDS.findall(text.lower())
        if not words:
            return 0.0, 0.0, 0.0, chances(0)
        if len(self.words) > self.known:
            self.words.clear()
        distinct = set(words)
        if new := list(distinct.difference(self.words)):
            self.words.update(zip(new, self.evidence.of(new)))
        score = self.words.__getitem__
        best = sorted(map(score, distinct))[-2:]
        return sum(map(score, words)) / len(words), max(best[-1], 0.0), max(best[0], 0.0) if len(best) > 1 else 0.0, chances(len(distinct))


# Weights that few labelled texts are held to: a word's evidence as it is, against long odds, which
# grow with the number of words that had a chance to look telling.
EXPECTED = np.array([0.0, 1.0, 0.5, -1.0, -6.0])
NUMBERS = ("mean", "best", "second", "words")


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last for a constant) by Newton's method, drawn towards the expected ones."""
    x = np.c_[features, np.ones(len(features))]
    loss = lambda w: np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)).sum() + ridge / 2 * ((w - EXPECTED) ** 2).sum()
    weights = EXPECTED.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * (weights - EXPECTED)
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:  # a whole step may lead too far
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: np.ndarray


def known_labels(labels: DataFrame, most: int) -> DataFrame:
    """doc_id, toxic and checks, which marks what the logistic function is fitted on.

    That is a quarter of each class, but about ``most`` at most, chosen by a hash of the ids.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").filter("doc_id is not null and toxic in (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = [min(0.25, most / max(1, sizes.get(x, 0))) for x in (0, 1)]
    draw = F.pmod(F.xxhash64(F.lit("checks"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.withColumn("checks", draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))


def gram_counts(texts: DataFrame, known: int = 200_000) -> DataFrame:
    """gram, ordinary, toxic: how often each gram comes in the different words of each of ``texts`` (toxic, text)."""

    def rows(words):
        found = (Counter(), Counter())
        for own, counted in zip(found, words):
            for word, n in counted.items():
                for gram in grams(word):
                    own[gram] += n
            counted.clear()
        both = list(found[0].keys() | found[1].keys())
        for at in range(0, len(both), 10_000):
            part = both[at : at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array([x.get(g, 0) for g in part], pa.int64()) for x in found)], ["gram", "ordinary", "toxic"]
            )

    def count(batches):
        words = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[toxic].update(set(WORDS.findall(text.lower())))
                if len(words[0]) + len(words[1]) > known:
                    yield from rows(words)
        yield from rows(words)

    counted = texts.select("toxic", "text").mapInArrow(count, "gram string, ordinary long, toxic long")
    return counted.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 6000) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    The models count every labelled text but those that the logistic function is
    fitted on, at most about ``most`` of each class. The driver gets these
    texts' numbers and 12 bytes for each gram. If a document has several labels,
    it counts for each; repeated rows count as often as they occur.
    Without labelled texts of both classes every text scores alike and low.
    """
    known = saved(known_labels(labels, most), "known-labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text is not null")
    counted = known.filter("not checks")
    # Only texts that may be labelled are sent to the join, which is the same at every size.
    labelled = texts.filter(possible_members(counted.select("doc_id"))("doc_id")).join(counted.hint("merge"), "doc_id")
    counts = saved(gram_counts(labelled), "gram-counts")
    if not all(counts.agg(F.sum("ordinary"), F.sum("toxic")).first()):
        return ToxicityModel(NO_EVIDENCE, np.r_[np.zeros(len(NUMBERS)), EXPECTED[-1]])
    evidence = gather_evidence(likelihood_ratios(counts))
    sample = texts.join(F.broadcast(known.filter("checks")), "doc_id")
    measured = measure(sample.select(F.col("toxic").cast("long").alias("doc_id"), "text"), evidence).toArrow()
    features = np.stack([measured[x].to_numpy() for x in NUMBERS], axis=1)
    toxic = measured["doc_id"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(evidence, EXPECTED)
    return ToxicityModel(evidence, logistic(features, toxic))


def measure(docs: DataFrame, evidence: Evidence) -> DataFrame:
    """doc_id and the NUMBERS of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def read(batches):
        scores = WordScores(shared.value)
        for batch in batches:
            found = np.array([scores(x or "") for x in batch.column(1).to_pylist()], "f8").reshape(-1, len(NUMBERS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *NUMBERS])

    schema = ", ".join(["doc_id long", *(f"{x} double" for x in NUMBERS)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 for each row of ``docs``; null and empty texts have no evidence."""
    *weights, constant = model.weights.tolist()
    sums = sum((F.col(x) * weight for x, weight in zip(NUMBERS, weights)), F.lit(constant))
    return measure(docs, model.evidence).select("doc_id", (1 / (1 + F.exp(-sums))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model.evidence)
    at, weights = docs.columns.index("text"), model.weights

    def keep(batches):
        scores = WordScores(shared.value)
        for batch in batches:
            found = np.array([scores(x or "") for x in batch.column(at).to_pylist()], "f8").reshape(-1, len(NUMBERS))
            sums = np.c_[found, np.ones(len(found))] @ weights
            yield batch.filter(pa.array(1 / (1 + np.exp(-sums)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
