"""Evaluation sets for retrieval-augmented generation: corpus loading,
relevance judgements, question selection, gold / distractor knowledge bases,
document rendering and chunking, and Q&A sets from nested articles.

An evaluation set row is (id, question, correct_answers, correct_answer_document_ids);
its knowledge base is the set of documents the ids point to. Knowledge bases
are semi-joins of the corpus with the kept gold ids, never side effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.exprs import is_blank, md5_order, ordered_distinct_stripped, split_paragraphs, strip
from runlens.sources.document_files import file_name

EVAL_COLUMNS = ["question", "correct_answers", "correct_answer_document_ids"]

# Paragraphs that carry no readable text: data links, image URLs, base64 runs.
IMAGE_URL = r"(?i)^https?://\S+\.(png|jpg|jpeg|gif|svg|webp)$"
BASE64_RUN = r"^[A-Za-z0-9+/=]+$"

CHUNK_LIMIT = 500


def passage(title: Column, text: Column) -> Column:
    """title + blank line + text when both are non-empty, else whichever is."""
    return (
        F.when((title != "") & (text != ""), F.concat(title, F.lit("\n\n"), text))
        .when(title != "", title)
        .otherwise(F.coalesce(text, F.lit("")))
    )


def load_corpus_last_wins(corpus: DataFrame) -> DataFrame:
    """One row per doc_id: the line with the greatest line_no (partial
    aggregation with max_by, so a repeated id never gathers in one task)."""
    last = corpus.groupBy("doc_id").agg(
        F.max_by(F.struct("title", "text", "lang", "source"), F.col("line_no")).alias("d")
    )
    title = F.coalesce(strip("d.title"), F.lit(""))
    text = F.coalesce(strip("d.text"), F.lit(""))
    return last.select(
        "doc_id", title.alias("title"), text.alias("text"), passage(title, text).alias("passage"),
        F.col("d.lang").alias("lang"), F.col("d.source").alias("source"),
    )


def ids_with_text(corpus: DataFrame) -> DataFrame:
    """The doc_ids of ``load_corpus_last_wins`` rows with a non-empty passage; no text is shuffled for them."""
    lines = corpus.select("doc_id", "line_no", (~is_blank("title") | ~is_blank("text")).alias("has_text"))
    return lines.groupBy("doc_id").agg(F.max_by("has_text", "line_no").alias("has_text")).filter("has_text").select("doc_id")


def parse_judgements(judgements: DataFrame) -> DataFrame:
    rel = strip("relevance")
    grade = F.when(rel.rlike(r"^[+-]?\d+$"), rel.try_cast("int"))
    agg = judgements.groupBy("qid", "doc_id").agg(
        F.max(grade).alias("grade"), F.count(F.lit(1)).cast("int").alias("n_rows")
    )
    return agg.select("qid", "doc_id", "grade", F.coalesce(F.col("grade") > 0, F.lit(False)).alias("relevant"), "n_rows")


def _questions(questions: DataFrame) -> DataFrame:
    q = strip("question")
    return questions.filter(q != "").select(
        "qid", q.alias("question"),
        ordered_distinct_stripped(F.coalesce("answers", F.array().cast("array<string>"))).alias("correct_answers"),
    )


def _gold_lists(pairs: DataFrame) -> DataFrame:
    """(qid, doc_id) -> qid with sorted doc id list (per-question lists are
    bounded by the judged documents of one question)."""
    return pairs.groupBy("qid").agg(F.array_sort(F.collect_set("doc_id")).alias("correct_answer_document_ids"))


def binary_relevance_eval_set(questions: DataFrame, judgements: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(eval set, knowledge base): grade-1 judgements; missing or empty
    documents are skipped; a question is dropped only if none remain."""
    docs = load_corpus_last_wins(corpus).filter(F.col("passage") != "")
    pairs = parse_judgements(judgements).filter(F.col("grade") == 1).select("qid", "doc_id")
    present = pairs.join(ids_with_text(corpus), "doc_id", "left_semi")
    gold = _gold_lists(present)
    ev = _questions(questions).join(gold, "qid").select("qid", *EVAL_COLUMNS)
    kb_ids = ev.select(F.explode("correct_answer_document_ids").alias("doc_id")).distinct()
    kb = docs.join(kb_ids, "doc_id", "left_semi")
    return ev, kb


def graded_relevance_eval_set(questions: DataFrame, judgements: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(eval set, knowledge base): graded judgements (> 0 is relevant); a
    question is dropped entirely if any gold document is missing or empty."""
    docs = load_corpus_last_wins(corpus)
    pairs = parse_judgements(judgements).filter("relevant").select("qid", "doc_id")
    ok_doc = pairs.join(docs.select("doc_id", (F.col("passage") != "").alias("ok")), "doc_id", "left")
    per_q = ok_doc.groupBy("qid").agg(
        F.bool_and(F.coalesce("ok", F.lit(False))).alias("all_ok"),
        F.array_sort(F.collect_set("doc_id")).alias("correct_answer_document_ids"),
    ).filter("all_ok")
    ev = _questions(questions).join(per_q, "qid").select("qid", *EVAL_COLUMNS)
    kb_ids = ev.select(F.explode("correct_answer_document_ids").alias("doc_id")).distinct()
    return ev, docs.join(kb_ids, "doc_id", "left_semi")


def select_questions(
    questions: DataFrame,
    categories: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    n: int = 100,
    seed: int = 42,
    include_all: bool = False,
) -> DataFrame:
    """Filtered questions; unless include_all, min(n, count) of them in a
    seeded pseudo-random order (md5 of seed and qid: repeatable, top-k only)."""
    cat = F.lower(strip("category"))
    q = questions
    if categories:
        q = q.filter(cat.isin(*[c.strip().lower() for c in categories]))
    if sources:
        q = q.filter(F.col("source").isin(*sources))
    out = q.select("qid", strip("question").alias("question"), cat.alias("category"), "source")
    if include_all:
        return out
    return out.orderBy(md5_order(seed, "qid"), "qid").limit(n)


def distractor_eval_set(
    questions: DataFrame, judgements: DataFrame, corpus: DataFrame,
    source: str | None = None, category: str | None = None, distractors: int = 500, seed: int = 42,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(eval set, knowledge base, selected questions): questions over their gold documents among distractors.

    The knowledge base holds the relevant documents of the selected questions and
    ``distractors`` others with text, chosen by ``seed``; with a ``source`` only from
    that collection. A question is dropped if it expects documents and none of them
    has text; one that expects none stays. Documents are named by their files.
    """
    ids = select_questions(questions, [category] if category else None, [source] if source else None, include_all=True)
    selected = questions.join(ids.select("qid"), "qid", "left_semi")
    expected = parse_judgements(judgements).filter("relevant").join(selected.select("qid"), "qid", "left_semi").select("qid", "doc_id")
    docs = load_corpus_last_wins(corpus).filter(F.col("passage") != "")
    gold = docs.join(expected.select("doc_id"), "doc_id", "left_semi")
    others = docs.join(expected.select("doc_id"), "doc_id", "left_anti")
    if source:
        others = others.filter(F.substring_index("source", "/", 1) == source)
    chosen = others.select("doc_id").orderBy(md5_order(seed, "doc_id"), "doc_id").limit(distractors)
    knowledge = gold.withColumn("is_gold", F.lit(True)).unionByName(others.join(chosen, "doc_id", "left_semi").withColumn("is_gold", F.lit(False)))

    written = expected.join(gold.select("doc_id", file_name(F.col("doc_id")).alias("file")), "doc_id", "left")
    files = written.groupBy("qid").agg(F.array_sort(F.collect_set("file")).alias("correct_answer_document_ids"))
    none = F.array().cast("array<string>")
    entries = selected.join(files, "qid", "left").filter("correct_answer_document_ids is null or size(correct_answer_document_ids) > 0")
    return (
        entries.select(
            "qid", strip("question").alias("question"), ordered_distinct_stripped(F.coalesce("answers", none)).alias("correct_answers"),
            F.coalesce("correct_answer_document_ids", none).alias("correct_answer_document_ids"),
        ),
        knowledge,
        selected,
    )


def add_distractors(kb: DataFrame, corpus_docs: DataFrame, k: int = 50, seed: int = 42) -> DataFrame:
    """Gold documents plus min(k, candidates) seeded non-gold documents whose
    collection (source before '/') is that of some gold document."""
    prefix = F.substring_index("source", "/", 1)
    gold = kb.select("doc_id", "source")
    prefixes = gold.select(prefix.alias("p")).distinct()
    cands = (
        corpus_docs.select("doc_id", "source")
        .join(gold.select("doc_id"), "doc_id", "left_anti")
        .join(prefixes, prefix == F.col("p"), "left_semi")
    )
    chosen = cands.orderBy(md5_order(seed, "doc_id"), "doc_id").limit(k)
    return gold.select("doc_id", F.lit(True).alias("is_gold"), "source").unionByName(
        chosen.select("doc_id", F.lit(False).alias("is_gold"), "source")
    )


def _drop_paragraph(p: Column) -> Column:
    s = strip(p)
    return (
        s.startswith("data:")
        | s.rlike(IMAGE_URL)
        | ((F.length(s) > 100) & s.rlike(BASE64_RUN))
    )


def clean_document_text(docs: DataFrame) -> DataFrame:
    parts = F.split(F.col("text"), "\n\n")
    kept = F.filter(parts, lambda p: ~_drop_paragraph(p))
    joined = F.array_join(kept, "\n\n")
    squeezed = F.regexp_replace(F.regexp_replace(joined, r"\n{3,}", "\n\n"), r"[ \t]+", " ")
    return docs.select(
        "doc_id", strip(squeezed).alias("clean_text"), (F.size(parts) - F.size(kept)).cast("int").alias("n_removed")
    )


def render_html(docs: DataFrame) -> DataFrame:
    paras = split_paragraphs("text")
    html = F.array_join(F.transform(paras, lambda p: F.concat(F.lit("<p>"), p, F.lit("</p>"))), "\n")
    return docs.select("doc_id", html.alias("html"), F.size(paras).cast("int").alias("n_paragraphs"))


def _md_line(key: str, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.concat(F.lit(f'{key}: "'), F.replace(value, F.lit('"'), F.lit('\\"')), F.lit('"'))
    )


def render_markdown(docs: DataFrame) -> DataFrame:
    lines = F.array_compact(
        F.array(
            F.lit("---"),
            _md_line("doc_id", F.col("doc_id")),
            _md_line("title", F.col("title")),
            _md_line("lang", F.col("lang")),
            _md_line("source", F.col("source")),
            F.lit("---"),
            F.lit(""),
            F.coalesce(F.col("text"), F.lit("")),
        )
    )
    return docs.select("doc_id", F.array_join(lines, "\n").alias("markdown"))


def pack_paragraphs(cleaned: DataFrame, limit: int = CHUNK_LIMIT) -> DataFrame:
    """Greedy packing of each document's paragraphs into chunks of at most
    ``limit`` characters (a longer paragraph is a chunk of its own)."""
    paras = split_paragraphs("clean_text")
    empty = F.array().cast("array<string>")

    def step(acc: Column, p: Column) -> Column:
        n = F.size(acc)
        last = F.element_at(acc, F.greatest(n, F.lit(1)))
        fits = (n > 0) & (F.length(last) + 2 + F.length(p) <= limit)
        merged = F.concat(F.slice(acc, 1, F.greatest(n - 1, F.lit(0))), F.array(F.concat(last, F.lit("\n\n"), p)))
        return F.when(fits, merged).otherwise(F.concat(acc, F.array(p)))

    chunks = F.aggregate(paras, empty, step)
    out = cleaned.select("doc_id", F.posexplode(chunks).alias("pos", "chunk_text"))
    return out.select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("chunk_no"), "chunk_text",
        F.length("chunk_text").cast("int").alias("n_chars"),
    )


def filter_questions_by_written_docs(questions: DataFrame, judgements: DataFrame, corpus: DataFrame) -> DataFrame:
    written = load_corpus_last_wins(corpus).filter(F.col("passage") != "").select("doc_id", F.lit(True).alias("w"))
    expected = parse_judgements(judgements).filter("relevant").select("qid", "doc_id")
    per_q = expected.join(written, "doc_id", "left").groupBy("qid").agg(
        F.array_sort(F.collect_set("doc_id")).alias("expected_ids"),
        F.array_sort(F.collect_set(F.when(F.col("w"), F.col("doc_id")))).alias("written_ids"),
    )
    empty = F.array().cast("array<string>")
    j = questions.select("qid").join(per_q, "qid", "left").select(
        "qid", F.coalesce("expected_ids", empty).alias("expected_ids"), F.coalesce("written_ids", empty).alias("written_ids")
    )
    return j.filter((F.size("expected_ids") == 0) | (F.size("written_ids") > 0))


def qa_flatten(articles: DataFrame) -> DataFrame:
    """Nested articles -> one row per question occurrence with its context."""
    paras = articles.select("article_id", F.posexplode("paragraphs").alias("p_pos", "p"))
    qas = paras.select(
        "article_id", "p_pos", F.col("p.context").alias("context"), F.posexplode("p.qas").alias("q_pos", "qa")
    )
    return qas.select(
        "article_id", "p_pos", "q_pos", "context",
        F.col("qa.id").alias("qa_id"), F.col("qa.question").alias("question_raw"),
        F.transform(F.coalesce(F.col("qa.answers"), F.array().cast("array<struct<text:string,answer_start:int>>")), lambda a: a["text"]).alias("answer_texts"),
    )


def context_doc_id(context: Column) -> Column:
    """First 16 hex characters of the MD5 of the context text."""
    return F.substring(F.md5(context), 1, 16)


def extractive_qa_eval_set(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(eval set, knowledge base): questions of nested Q&A articles; documents
    are the distinct contexts of all paragraphs, with or without questions; id =
    md5 prefix of the context."""
    flat = qa_flatten(articles)
    first = flat.groupBy("qa_id").agg(
        F.min_by(F.struct("question_raw", "answer_texts", "context"), F.struct("article_id", "p_pos", "q_pos")).alias("f")
    )
    q = strip("f.question_raw")
    answers = ordered_distinct_stripped("f.answer_texts")
    ev = first.select(
        "qa_id", q.alias("question"), answers.alias("correct_answers"),
        F.array(context_doc_id(F.col("f.context"))).alias("correct_answer_document_ids"),
    ).filter((F.col("question") != "") & (F.size("correct_answers") > 0))
    contexts = articles.select(F.explode("paragraphs.context").alias("context")).filter("context is not null")
    kb = contexts.select(context_doc_id(F.col("context")).alias("doc_id"), "context").dropDuplicates(["doc_id"])
    return ev, kb


def page_file_name(title: Column, url: Column) -> Column:
    """File name of a web page: its title in file-name characters and a short hash of its address."""
    kept = strip(F.regexp_replace(title, r"(?U)[^\p{L}\p{N}_\-\s]", ""))
    short = F.substring(F.regexp_replace(kept, r"(?U)\s+", "_"), 1, 120)
    name = F.when(F.coalesce(title, F.lit("")) == "", F.lit("nq_doc")).when(short == "", F.lit("untitled")).otherwise(short)
    return F.concat(F.lit("nq_"), name, F.lit("_"), F.substring(F.md5(url), 1, 8), F.lit(".html"))


def web_page_qa_eval_set(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(eval set, pages): questions with short answers from a web page.

    Questions on one address share its document: the page and title of the
    first usable row. Rows without a page, a question or an answer are left out.
    """
    none = F.array().cast("array<string>")
    texts = F.flatten(F.transform("short_answers", lambda a: F.coalesce(a["text"], none)))
    used = rows.select(
        "row_no", strip("question").alias("question"), ordered_distinct_stripped(F.coalesce(texts, none)).alias("correct_answers"),
        F.coalesce("url", F.lit("")).alias("url"), "title", "html",
    ).filter((F.col("html") != "") & (F.col("question") != "") & (F.size("correct_answers") > 0))

    def first(*columns: str) -> DataFrame:
        chosen = used.groupBy("url").agg(F.min_by(F.struct(*columns), "row_no").alias("p")).select("url", "p.*")
        return chosen.withColumn("doc_id", page_file_name(F.col("title"), F.col("url")))

    ev = used.select("row_no", "question", "correct_answers", "url").join(first("title").select("url", "doc_id"), "url")
    return (
        ev.select("row_no", "question", "correct_answers", F.array("doc_id").alias("correct_answer_document_ids")),
        first("title", "html").select("doc_id", "url", "html"),
    )


def entity_qa_eval_set(questions: DataFrame) -> DataFrame:
    """Entity-style answers: the first non-blank answer is the entity text,
    the other distinct answers its aliases; the entity id is a stable key of
    the normalised entity text, so equal entities across questions share it."""
    answers = ordered_distinct_stripped(F.coalesce("answers", F.array().cast("array<string>")))
    q = questions.select("qid", strip("question").alias("question"), "lang", answers.alias("a")).filter(
        (F.col("question") != "") & (F.size("a") > 0)
    )
    entity = F.element_at("a", 1)
    return q.select(
        "qid", "question", "lang",
        F.concat(F.lit("E"), F.substring(F.md5(F.lower(entity)), 1, 12)).alias("entity_id"),
        entity.alias("entity_text"),
        F.slice("a", 2, F.greatest(F.size("a") - 1, F.lit(0))).alias("aliases"),
        F.col("a").alias("correct_answers"),
    )


def slide_and_paper_eval_sets(articles: DataFrame, min_chars: int = 50) -> tuple[DataFrame, DataFrame]:
    """(eval rows, documents) for two set kinds built from nested articles:

    * slides: every paragraph is a page of the article's deck (pages
      unpivoted to (deck, page_no, text)); a question's evidence page is
      the page holding its context, or every page of the deck if that one
      has no text;
    * papers: the article's pages joined as one document, cleaned of data
      links, image URLs and base64 runs; documents under ``min_chars`` are
      dropped with their questions.
    """
    pages = articles.select("article_id", "title", F.posexplode("paragraphs").alias("p_pos", "p")).select(
        F.concat(F.lit("deck-"), F.col("article_id").cast("string")).alias("deck_id"),
        "article_id", (F.col("p_pos") + 1).cast("int").alias("page_no"), F.col("p.context").alias("page_text"),
    )
    page_docs = pages.select(
        F.lit("slides").alias("set"),
        F.concat("deck_id", F.lit("/page-"), F.col("page_no").cast("string")).alias("doc_id"),
        "article_id", "page_no", "page_text",
    ).filter(strip("page_text") != "")
    kept_pages = F.filter(
        F.transform(F.sort_array(F.collect_list(F.struct("page_no", "page_text"))), lambda s: s["page_text"]),
        lambda t: ~_drop_paragraph(t),
    )
    papers = pages.groupBy("article_id").agg(kept_pages.alias("pp")).select(
        F.lit("papers").alias("set"),
        F.concat(F.lit("paper-"), F.col("article_id").cast("string")).alias("doc_id"),
        "article_id",
        strip(F.regexp_replace(F.array_join("pp", "\n\n"), r"\n{3,}", "\n\n")).alias("page_text"),
    ).filter(F.length("page_text") >= min_chars)
    docs = page_docs.drop("page_no").unionByName(papers)
    flat = qa_flatten(articles)
    q = strip("question_raw")
    answers = ordered_distinct_stripped("answer_texts")
    base = flat.select(
        "qa_id", "article_id", (F.col("p_pos") + 1).cast("int").alias("page_no"),
        q.alias("question"), answers.alias("correct_answers"),
    ).filter((F.col("question") != "") & (F.size("correct_answers") > 0))
    deck = page_docs.groupBy("article_id").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("page_no", "doc_id")))).alias("pages"))
    own_page = F.try_element_at("pages", F.col("page_no"))
    slides = base.join(deck, "article_id").select(
        F.lit("slides").alias("set"), "qa_id", "question", "correct_answers",
        F.when(own_page.isNotNull(), F.array(own_page)).otherwise(F.map_values("pages")).alias("correct_answer_document_ids"),
    )
    paper_q = base.join(papers.select("article_id"), "article_id", "left_semi").select(
        F.lit("papers").alias("set"), "qa_id", "question", "correct_answers",
        F.array(F.concat(F.lit("paper-"), F.col("article_id").cast("string"))).alias("correct_answer_document_ids"),
    )
    return slides.unionByName(paper_q), docs


def eval_set_statistics(ev: DataFrame, questions: DataFrame) -> DataFrame:
    meta = questions.select("qid", "source", F.lower(strip("category")).alias("category"))
    j = ev.join(meta, "qid")
    per = j.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg(F.size("correct_answer_document_ids")).alias("mean_gold"),
        F.count_if(F.size("correct_answers") == 0).alias("n_without_answers"),
    )
    docs = j.select("source", "category", F.explode("correct_answer_document_ids").alias("d")).groupBy("source", "category").agg(
        F.count_distinct("d").alias("n_documents")
    )
    same = per.source.eqNullSafe(docs.source) & per.category.eqNullSafe(docs.category)
    return per.join(docs, same, "left").select(
        per.source, per.category, "n_questions", F.coalesce("n_documents", F.lit(0)).alias("n_documents"), "mean_gold", "n_without_answers"
    )
