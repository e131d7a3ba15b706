"""Plain word search over documents, as the bar that better retrieval has to beat.

Nearly every question shares some word with nearly every document, so matches
are never rows of a table: questions meet blocks of documents, and only each
block's best documents are sent on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.frames import saved

SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual parameters of BM25
WORDS_PER_BLOCK, QUESTIONS_PER_BLOCK = 8_000_000, 250_000
LEVELS = 4095  # 16 words of this level fit into 16 bits


def words(text: str) -> Column:
    """Lower-cased runs of letters, marks and numbers."""
    return F.transform(F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower)


class WordIndex:
    """What each word adds to the scores of a block of documents.

    ``docs`` has doc_id, length and words (joined by spaces), ``names`` are the words that
    can be asked for and ``weights`` their weights. Besides the exact parts of a score there are
    whole-number levels, rounded up: they are quick to add, and leave few documents to score exactly.
    """

    def __init__(self, docs: pa.Table, names: pa.Array, weights: np.ndarray, mean_length: float):
        docs = docs.take(pc.sort_indices(docs["doc_id"], null_placement="at_start"))  # equal scores go by id
        self.ids, self.count = docs["doc_id"], docs.num_rows
        found = pc.split_pattern(docs["words"].combine_chunks(), " ")
        doc = np.repeat(np.arange(self.count), pc.list_value_length(found).to_numpy())
        word = pc.fill_null(pc.index_in(found.flatten(), value_set=names), -1).to_numpy()
        held = word >= 0
        self.keys, f = np.unique(word[held].astype("i8") * self.count + doc[held], return_counts=True)
        word, self.docs = np.divmod(self.keys, self.count)
        spread = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * docs["length"].to_numpy() / mean_length)
        self.parts = weights[word] * f * (SATURATION + 1) / (f + spread[self.docs])
        self.levels = np.ceil(self.parts * (LEVELS / self.parts.max(initial=1e-9))).astype("u2")
        self.starts = np.searchsorted(word, np.arange(len(names) + 1))
        self.width = -(-self.count // 64) * 64
        self.frequent = {}  # words of many documents, with a level for each document
        for i in np.flatnonzero(np.diff(self.starts) * 16 >= self.count):
            own = slice(self.starts[i], self.starts[i + 1])
            self.frequent[i] = np.zeros(self.width, "u2")
            self.frequent[i][self.docs[own]] = self.levels[own]

    def best(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for some words, and their scores."""
        near = self.near(asked, k)
        wanted = asked[:, None] * self.count + near
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        scores = np.where(self.keys[at] == wanted, self.parts[at], 0).sum(0).round(6)
        first = np.lexsort((near, -scores))[:k]
        return near[first], scores[first]

    def near(self, asked: np.ndarray, k: int) -> np.ndarray:
        """All documents that may be among the ``k`` best: a sum of levels is too high by less than one for each word."""
        sums = np.zeros(self.width, "u2" if len(asked) * LEVELS < 1 << 16 else "i8")
        for i in asked.tolist():
            if i in self.frequent:
                sums += self.frequent[i]
            else:
                own = slice(self.starts[i], self.starts[i + 1])
                sums[self.docs[own]] += self.levels[own]
        reached = lambda some: max(1, int(np.partition(some, -k)[-k]) - len(asked)) if len(some) >= k else 1
        near = np.flatnonzero(sums >= reached(sums.reshape(64, -1).max(0)))
        return near[sums[near] >= reached(sums[near])]


def search_block(docs: pa.Table, asked: pa.Table, mean_length: float, k: int) -> pa.Table:
    """The ``k`` best of ``docs`` for each row of ``asked``: qid, doc_id, score."""
    if not (docs.num_rows and asked.num_rows):
        return pa.table({"qid": asked["qid"][:0], "doc_id": docs["doc_id"][:0], "score": pa.array([], "f8")})
    split = pc.split_pattern(asked["words"].combine_chunks(), " ")
    coded = split.flatten().dictionary_encode()
    word, weights = coded.indices.to_numpy().astype("i8"), np.zeros(len(coded.dictionary))
    weights[word] = asked["weights"].combine_chunks().flatten().to_numpy()
    index = WordIndex(docs, coded.dictionary, weights, mean_length)
    found = [index.best(x, k) for x in np.split(word, np.cumsum(pc.list_value_length(split).to_numpy())[:-1])]
    best, scores = (np.concatenate(x) for x in zip(*found))
    return pa.table({"qid": asked["qid"].take(np.repeat(np.arange(len(found)), [len(x) for x, _ in found])), "doc_id": index.ids.take(best), "score": scores})


def word_search(questions: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each question by BM25: qid, doc_id, score, place (from 1).

    ``questions`` has qid and question, ``docs`` doc_id (each once) and passage. Both sides' words
    are saved once, as several steps need them. Every question is compared with every
    document, in blocks of bounded size: each document is sent once per block of
    questions, each question once per block of documents.
    Documents that share no word with a question are left out.
    """
    split = saved(docs.select("doc_id", words("passage").alias("words")), "document-words").withColumn("length", F.size("words"))
    corpus = split.agg(F.count("*").alias("n"), F.avg("length").alias("mean_length"), F.sum("length").alias("words")).first()
    held = split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("d"))
    weight = F.log(1 + (corpus["n"] - F.col("d") + 0.5) / (F.col("d") + 0.5))
    asked = questions.select("qid", F.explode(F.array_distinct(words("question"))).alias("word")).join(held, "word")
    asked = asked.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "word"))).alias("w"))
    asked = saved(asked.select("qid", F.array_join("w.word", " ").alias("words"), F.col("w.weight").alias("weights")), "question-words")

    doc_blocks, question_blocks = -(-(corpus["words"] or 1) // WORDS_PER_BLOCK), -(-asked.count() // QUESTIONS_PER_BLOCK) or 1
    dealt = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = split.filter("length > 0").withColumn("words", F.array_join("words", " "))
    left = left.withColumn("doc_block", dealt("doc_id", doc_blocks)).withColumn("question_block", each(question_blocks))
    right = asked.withColumn("question_block", dealt("qid", question_blocks)).withColumn("doc_block", each(doc_blocks))
    keys, mean_length = ["doc_block", "question_block"], corpus["mean_length"]
    kind = lambda df, column: f"{column} {df.schema[column].dataType.simpleString()}"
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: search_block(a, b, mean_length, k), f"{kind(asked, 'qid')}, {kind(split, 'doc_id')}, score double"
    )
    place = F.row_number().over(Window.partitionBy("qid").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("place", place).filter(F.col("place") <= k)


def word_search_recall(entries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """For each entry of an evaluation set, the documents found and how many of its gold ones are among them."""
    found = word_search(entries, docs, k).groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"].alias("retrieved_ids"))
    gold = F.col("correct_answer_document_ids")
    places = F.filter(F.transform("retrieved_ids", lambda x, i: F.when(F.array_contains(gold, x), i + 1)), lambda x: x.isNotNull())
    joined = entries.join(found, "qid", "left").withColumn("retrieved_ids", F.coalesce("retrieved_ids", F.array().cast("array<string>")))
    return joined.withColumn("places", places).select(
        "qid", "retrieved_ids", F.size("places").alias("n_hits"), (F.size("places") / F.size(gold)).alias("recall"),
        F.array_min("places").alias("first_hit"),
    )
