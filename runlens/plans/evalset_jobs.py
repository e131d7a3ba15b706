"""Evaluation-set jobs over corpus, questions, judgements and Q&A articles.

``outputs.write_evaluation_sets`` stores them with their knowledge bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import evalsets as V
from runlens.operators.word_search import word_search_recall
from runlens.plans.common import table
from runlens.plans.ledger_jobs import strip_sql


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return table(spark, base, "questions"), table(spark, base, "judgements"), table(spark, base, "corpus")


def load_corpus_last_wins(spark: SparkSession, base: str) -> DataFrame:
    """Documents keyed by doc id, the last line of a repeated id winning."""
    return V.load_corpus_last_wins(table(spark, base, "corpus"))


def parse_judgements(spark: SparkSession, base: str) -> DataFrame:
    """Graded (query, document) pairs with a relevance flag."""
    return V.parse_judgements(table(spark, base, "judgements"))


def build_binary_relevance_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Evaluation set from grade-1 judgements (knowledge base: second output of the operator)."""
    ev, _ = V.binary_relevance_eval_set(*_inputs(spark, base))
    return ev


def build_graded_relevance_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Evaluation set from graded judgements, dropping queries with a missing gold document."""
    ev, _ = V.graded_relevance_eval_set(*_inputs(spark, base))
    return ev


def select_questions(spark: SparkSession, base: str) -> DataFrame:
    """A seeded subset of 100 questions (all categories and sources)."""
    return V.select_questions(table(spark, base, "questions"))


def add_distractor_documents(spark: SparkSession, base: str) -> DataFrame:
    """Gold knowledge base plus 50 seeded distractors from the same collections."""
    q, j, c = _inputs(spark, base)
    _, kb = V.binary_relevance_eval_set(q, j, c)
    return V.add_distractors(kb, V.load_corpus_last_wins(c))


def clean_document_text(spark: SparkSession, base: str) -> DataFrame:
    """Readable text of each document without images, data links or base64 runs."""
    return V.clean_document_text(V.load_corpus_last_wins(table(spark, base, "corpus")))


def render_html_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document as simple HTML paragraphs."""
    return V.render_html(V.load_corpus_last_wins(table(spark, base, "corpus")))


def render_markdown_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document as markdown with a metadata front-matter header."""
    return V.render_markdown(V.load_corpus_last_wins(table(spark, base, "corpus")))


def pack_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned documents packed into chunks of at most 500 characters."""
    cleaned = V.clean_document_text(V.load_corpus_last_wins(table(spark, base, "corpus")))
    return V.pack_paragraphs(cleaned)


def filter_questions_by_written_docs(spark: SparkSession, base: str) -> DataFrame:
    """Questions whose expected documents were written (or that expect none)."""
    return V.filter_questions_by_written_docs(*_inputs(spark, base))


def build_extractive_qa_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Evaluation set from nested Q&A articles; documents are distinct contexts."""
    ev, _ = V.extractive_qa_eval_set(table(spark, base, "qa_articles"))
    return ev


def build_web_page_qa_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Questions answered by web pages, one document per address."""
    ev, _ = V.web_page_qa_eval_set(table(spark, base, "web_questions"))
    return ev


def build_entity_qa_eval_set(spark: SparkSession, base: str) -> DataFrame:
    """Questions with an entity answer (id, text, aliases)."""
    return V.entity_qa_eval_set(table(spark, base, "questions"))


def build_slide_and_paper_qa_eval_sets(spark: SparkSession, base: str) -> DataFrame:
    """Slide-deck and paper evaluation rows built from nested articles."""
    ev, _ = V.slide_and_paper_eval_sets(table(spark, base, "qa_articles"))
    return ev


def retrieval_baseline(spark: SparkSession, base: str) -> DataFrame:
    """How well plain word search finds the gold documents of the binary-relevance set."""
    q, j, c = _inputs(spark, base)
    entries, _ = V.binary_relevance_eval_set(q, j, c)
    return word_search_recall(entries, V.load_corpus_last_wins(c).filter("passage <> ''"))


def eval_set_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Size and make-up of the binary-relevance set per question source and category."""
    q, j, c = _inputs(spark, base)
    ev, _ = V.binary_relevance_eval_set(q, j, c)
    return V.eval_set_statistics(ev, q)


def rendered_documents(spark: SparkSession, base: str) -> DataFrame:
    """HTML and markdown renderings side by side as (format, doc_id, body),
    ready for ``write_text_by(df, path, "body", "format")``."""
    docs = V.load_corpus_last_wins(table(spark, base, "corpus"))
    html = V.render_html(docs).select(F.lit("html").alias("format"), "doc_id", F.col("html").alias("body"))
    md = V.render_markdown(docs).select(F.lit("md").alias("format"), "doc_id", F.col("markdown").alias("body"))
    return html.unionByName(md)


# DuckDB statement of the corpus load (tables registered as views).
_TITLE = strip_sql("coalesce(title, '')")
_TEXT = strip_sql("coalesce(text, '')")
CORPUS_LAST_WINS_SQL = f"""
SELECT doc_id, {_TITLE} AS title, {_TEXT} AS text,
       CASE WHEN {_TITLE} <> '' AND {_TEXT} <> '' THEN {_TITLE} || chr(10) || chr(10) || {_TEXT}
            WHEN {_TITLE} <> '' THEN {_TITLE} ELSE {_TEXT} END AS passage,
       lang, source
FROM (SELECT * FROM corpus QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY line_no DESC) = 1)
"""

_RELEVANCE = strip_sql("relevance")
PARSE_JUDGEMENTS_SQL = f"""
SELECT qid, doc_id, grade, coalesce(grade > 0, false) AS relevant, n_rows
FROM (
  SELECT qid, doc_id,
         max(CASE WHEN regexp_full_match({_RELEVANCE}, '[+-]?\\d+') THEN TRY_CAST({_RELEVANCE} AS INTEGER) END) AS grade,
         CAST(count(*) AS INTEGER) AS n_rows
  FROM judgements GROUP BY qid, doc_id
)
"""

_QUESTIONS_CTES = f"""
docs AS ({CORPUS_LAST_WINS_SQL}),
graded AS (
  SELECT qid, doc_id,
         max(CASE WHEN regexp_full_match({_RELEVANCE}, '[+-]?\\d+') THEN TRY_CAST({_RELEVANCE} AS INTEGER) END) AS grade
  FROM judgements GROUP BY qid, doc_id
),
stripped AS (
  SELECT qid, {strip_sql('question')} AS question,
         list_filter(list_transform(coalesce(answers, []), lambda x: {strip_sql('x')}), lambda x: x <> '') AS ans
  FROM questions
),
q AS (
  SELECT qid, question, list_filter(ans, lambda x, i: list_position(ans, x) = i) AS correct_answers
  FROM stripped WHERE question <> ''
)
"""

GRADED_RELEVANCE_EVAL_SET_SQL = f"""
WITH {_QUESTIONS_CTES},
gold AS (
  SELECT g.qid, list(g.doc_id ORDER BY g.doc_id) AS ids,
         bool_and(coalesce(d.passage, '') <> '') AS complete
  FROM graded g LEFT JOIN docs d USING (doc_id) WHERE g.grade > 0 GROUP BY g.qid
)
SELECT q.qid, q.question, q.correct_answers, gold.ids AS correct_answer_document_ids
FROM q JOIN gold USING (qid) WHERE gold.complete
"""

BINARY_RELEVANCE_EVAL_SET_SQL = f"""
WITH {_QUESTIONS_CTES},
gold AS (
  SELECT g.qid, list(g.doc_id ORDER BY g.doc_id) AS ids
  FROM graded g JOIN docs d USING (doc_id) WHERE g.grade = 1 AND d.passage <> '' GROUP BY g.qid
)
SELECT q.qid, q.question, q.correct_answers, gold.ids AS correct_answer_document_ids
FROM q JOIN gold USING (qid)
"""

FILTER_QUESTIONS_BY_WRITTEN_DOCS_SQL = f"""
WITH {_QUESTIONS_CTES},
expected AS (SELECT qid, doc_id FROM graded WHERE coalesce(grade > 0, false)),
per_q AS (
  SELECT qs.qid,
         coalesce(list(e.doc_id ORDER BY e.doc_id) FILTER (WHERE e.doc_id IS NOT NULL), []) AS expected_ids,
         coalesce(list(e.doc_id ORDER BY e.doc_id) FILTER (WHERE d.passage <> ''), []) AS written_ids
  FROM questions qs
  LEFT JOIN expected e USING (qid)
  LEFT JOIN docs d ON d.doc_id = e.doc_id
  GROUP BY qs.qid
)
SELECT qid, expected_ids, written_ids FROM per_q
WHERE len(expected_ids) = 0 OR len(written_ids) > 0
"""

EVAL_SET_STATISTICS_SQL = f"""
WITH ev AS ({BINARY_RELEVANCE_EVAL_SET_SQL}),
j AS (
  SELECT lower({strip_sql('qs.source')}) AS source, lower({strip_sql('qs.category')}) AS category, ev.*
  FROM ev JOIN questions qs USING (qid)
)
SELECT source, category, count(*) AS n_questions,
       (SELECT count(DISTINCT d) FROM (SELECT unnest(j2.correct_answer_document_ids) AS d FROM j j2
          WHERE j2.source IS NOT DISTINCT FROM j.source AND j2.category IS NOT DISTINCT FROM j.category)) AS n_documents,
       avg(len(correct_answer_document_ids)) AS mean_gold,
       count(*) FILTER (WHERE len(correct_answers) = 0) AS n_without_answers
FROM j GROUP BY source, category
"""

ADD_DISTRACTOR_DOCUMENTS_SQL = f"""
WITH ev AS ({BINARY_RELEVANCE_EVAL_SET_SQL}),
docs AS ({CORPUS_LAST_WINS_SQL}),
gold AS (SELECT DISTINCT d.doc_id, d.source FROM (SELECT unnest(correct_answer_document_ids) AS doc_id FROM ev) g
         JOIN docs d USING (doc_id)),
cands AS (
  SELECT d.doc_id, d.source FROM docs d
  WHERE d.doc_id NOT IN (SELECT doc_id FROM gold)
    AND split_part(d.source, '/', 1) IN (SELECT split_part(source, '/', 1) FROM gold)
)
SELECT doc_id, true AS is_gold, source FROM gold
UNION ALL
SELECT doc_id, false AS is_gold, source FROM (
  SELECT * FROM cands ORDER BY md5('42:' || doc_id), doc_id LIMIT 50
)
"""

# Seeded choice: the 100 questions first in md5('42:' || qid) order, ties by qid.
SELECT_QUESTIONS_SQL = f"""
SELECT qid, {strip_sql('question')} AS question, lower({strip_sql('category')}) AS category, source
FROM questions
ORDER BY md5('42:' || CAST(qid AS VARCHAR)), qid
LIMIT 100
"""

EXTRACTIVE_QA_EVAL_SET_SQL = f"""
WITH p AS (
  SELECT article_id, u.p AS para, u.i AS p_pos
  FROM (SELECT article_id, unnest(list_transform(paragraphs, lambda x, i: {{'p': x, 'i': i}})) AS u FROM qa_articles)
),
q AS (
  SELECT article_id, p_pos, para.context AS context, u.q AS qa, u.i AS q_pos
  FROM (SELECT article_id, p_pos, para, unnest(list_transform(para.qas, lambda x, i: {{'q': x, 'i': i}})) AS u FROM p)
),
first AS (
  SELECT qa.id AS qa_id, arg_min_null(qa, (article_id, p_pos, q_pos)) AS qa,
         arg_min_null(context, (article_id, p_pos, q_pos)) AS context
  FROM q GROUP BY qa.id
),
a AS (
  SELECT qa_id, {strip_sql('qa.question')} AS question, context,
         list_filter(list_transform(qa.answers, lambda x: {strip_sql('x.text')}), lambda t: t IS NOT NULL AND t <> '') AS texts
  FROM first
)
SELECT qa_id, question,
       list_filter(texts, lambda t, i: list_position(texts, t) = i) AS correct_answers,
       [substr(md5(context), 1, 16)] AS correct_answer_document_ids
FROM a WHERE question <> '' AND len(texts) > 0
"""
