"""The operators applied to a folder of tables, one job each.

Tokenizer and piece files are taken from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.alignment import align_tokenizers
from runlens.llm.best_products import largest_products
from runlens.llm.chat import describe, format_conversations
from runlens.llm.clusters import cluster_vectors, starting_vectors
from runlens.llm.frames import saved
from runlens.llm.nearest import nearest_neighbours
from runlens.llm.packing import pack_documents
from runlens.llm.pieces import decode_pieces, encode_pieces
from runlens.llm.pii import find_pii, fit_pii
from runlens.llm.sharding import write_shards
from runlens.llm.simhash import near_duplicates
from runlens.llm.token_files import read_token_files, with_checksum, write_token_files
from runlens.llm.toxicity import fit_toxicity, score_toxicity
from runlens.llm.vectors import finite
from runlens.llm.warc import read_archives, write_archives
from runlens.session import scratch_path
from runlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth vector id."""
    rows = read_table(spark, base, "embeddings")
    return nearest_neighbours(rows, rows.filter("vec_id % 100 = 0"), k=10)


def whole_numbers(vector: str) -> Column:
    """A vector's components times 256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def best_matching_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector id, on whole-number vectors."""
    rows = read_table(spark, base, "embeddings")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.filter(F.forall("embedding", number)).select("vec_id", whole_numbers("embedding").alias("embedding"))
    return largest_products(rows, rows.filter("vec_id % 50 = 0"), k=5)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids to packed files and list what the files hold."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return with_checksum(read_token_files(spark, path))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Write conversations as masked training text and describe what was written."""
    return describe(saved(format_conversations(turns, tokenizer_file("byte_bpe_50k.json")), "chats"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's piece ids and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(read_table(spark, base, "documents"), model), model)


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, by the CRC-32 of the id as text; their labels are for measuring only."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels that aren't held out."""
    docs, labels = (read_table(spark, base, x) for x in ("documents", "labels"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = near_duplicates(read_table(spark, base, "documents"), words_per_shingle=4, most_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path, date="2026-01-01T00:00:00Z")
    found = read_archives(spark, path, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, base, "documents")
    return find_pii(docs, fit_pii(docs))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to 40 shards of near-equal size and list what each shard holds."""
    found = write_shards(read_table(spark, base, "documents"), new_folder(spark, "shards"), shards=40)
    return found.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """16 clusters of all vectors with 64 components, on whole-number vectors, and how tight they are."""
    rows = read_table(spark, base, "embeddings").filter(finite("embedding") & (F.size("embedding") == 64))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("embedding"))
    found = cluster_vectors(rows, starting_vectors(rows, 16), rounds=3)
    inertia = {r["cluster"]: r["inertia"] for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [
        (i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for i, centroid in enumerate(found.centroids.tolist())
    ]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens in two vocabularies, grouped where both end, and how usual their links are."""
    docs = read_table(spark, base, "documents")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.documents.select(
        "doc_id", F.col("first_tokens").alias("n_a"), F.col("second_tokens").alias("n_b"), F.col("groups").alias("n_groups"),
        F.col("links").alias("n_links"), F.col("best_links").alias("n_best"), F.col("link_documents").alias("count_sum"),
        "groups_sha256",
    )
