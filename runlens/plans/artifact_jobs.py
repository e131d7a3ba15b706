"""Jobs over the object-store listing of run outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import artifacts as A
from runlens.operators import indexing_reports as R
from runlens.plans.common import table
from runlens.plans.ledger_jobs import strip_sql


def classify_artifact_keys(spark: SparkSession, base: str) -> DataFrame:
    """Artifact classes of every stored object and its run id."""
    return A.classify_keys(table(spark, base, "artifact_objects"))


def models_artifact_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per-model metric files of each run's first task folder that has any."""
    return A.models_artifact_scores(table(spark, base, "artifact_objects"))


def discover_html_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """The HTML leaderboard page to use for each run."""
    return A.discover_html_leaderboards(table(spark, base, "artifact_objects"))


def parse_html_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Model rows of each HTML leaderboard page's largest table."""
    rows, _ = A.parse_html_leaderboards(table(spark, base, "artifact_objects"))
    return rows


def html_leaderboard_problems(spark: SparkSession, base: str) -> DataFrame:
    """HTML leaderboard pages with no usable table."""
    _, problems = A.parse_html_leaderboards(table(spark, base, "artifact_objects"))
    return problems


def parse_scores_documents(spark: SparkSession, base: str) -> DataFrame:
    """Model rows of scores.json documents; unreadable or empty ones noted."""
    return A.parse_scores_documents(table(spark, base, "artifact_objects"))


def predictor_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Stored predictor size per run and model, with run totals."""
    return A.predictor_sizes(table(spark, base, "artifact_objects"))


def model_artifact_links(spark: SparkSession, base: str) -> DataFrame:
    """Each leaderboard model linked to its predictor size and notebook."""
    return A.model_artifact_links(table(spark, base, "leaderboard_rows"), table(spark, base, "artifact_objects"))


def indexing_report_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every indexing run's report, checked against the settings that the run asked for."""
    return R.indexing_report_checks(table(spark, base, "indexing_runs"), table(spark, base, "stored_objects"))


# DuckDB statement of the key classification (tables registered as views).
CLASSIFY_ARTIFACT_KEYS_SQL = """
SELECT object_key,
       list_filter(string_split(object_key, '/'),
                   lambda s: regexp_full_match(s, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'))[1] AS run_id,
       ends_with(object_key, '/pattern.json') AS is_pattern,
       ends_with(object_key, '.ipynb') AS is_notebook,
       ends_with(object_key, '/html_artifact') AS is_html_leaderboard,
       ends_with(object_key, '/scores.json') AS is_scores,
       ends_with(object_key, '/metrics/metrics.json') AS is_model_metrics,
       contains(object_key, '/predictor/') AS is_predictor
FROM artifact_objects
"""

# Predictor objects: <run_id>/<folder>/<exec>/models_artifact/<model>/predictor/...
# (an optional pipeline folder in front).
PREDICTOR_SIZES_SQL = f"""
WITH p AS (
  SELECT regexp_extract(object_key, '{A.PREDICTOR_KEY}', 1) AS run_id,
         regexp_extract(object_key, '{A.PREDICTOR_KEY}', 4) AS model, size_bytes
  FROM artifact_objects WHERE regexp_matches(object_key, '{A.PREDICTOR_KEY}')
),
m AS (SELECT run_id, model, sum(size_bytes) AS size_bytes FROM p GROUP BY ALL)
SELECT run_id, model, CAST(size_bytes AS BIGINT) AS size_bytes,
       round(size_bytes / 1048576.0, 2) AS size_mb,
       CAST(sum(size_bytes) OVER (PARTITION BY run_id) AS BIGINT) AS run_total_bytes
FROM m
"""

_HTML_FOLDER_RANK = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(A.HTML_FOLDER_ORDER))

DISCOVER_HTML_LEADERBOARDS_SQL = f"""
WITH c AS (
  SELECT object_key,
         regexp_extract(object_key, '{A.HTML_KEY}', 1) AS run_id,
         regexp_extract(object_key, '{A.HTML_KEY}', 2) AS folder
  FROM artifact_objects WHERE regexp_matches(object_key, '{A.HTML_KEY}')
),
r AS (SELECT *, CASE folder {_HTML_FOLDER_RANK} ELSE {len(A.HTML_FOLDER_ORDER)} END AS pref FROM c)
SELECT run_id, arg_min(object_key, (pref, object_key)) AS object_key,
       arg_min(folder, (pref, object_key)) AS folder,
       starts_with(arg_min(object_key, (pref, object_key)), '{A.PIPELINE_ROOT}') AS with_root
FROM r GROUP BY run_id
"""

_METRICS_FOLDER_RANK = " ".join(f"WHEN '{f}' THEN {i}" for i, f in enumerate(A.METRICS_FOLDER_ORDER))

# A file counts when its body is one JSON object without repeated keys.
MODELS_ARTIFACT_SCORES_SQL = f"""
WITH f AS (
  SELECT regexp_extract(object_key, '{A.METRICS_KEY}', 1) AS run_id,
         regexp_extract(object_key, '{A.METRICS_KEY}', 2) AS folder,
         regexp_extract(object_key, '{A.METRICS_KEY}', 3) AS exec,
         regexp_extract(object_key, '{A.METRICS_KEY}', 4) AS model, body
  FROM artifact_objects
  WHERE regexp_matches(object_key, '{A.METRICS_KEY}') AND coalesce(json_valid(body), false)
    AND json_type(body) = 'OBJECT' AND len(json_keys(body)) = len(list_distinct(json_keys(body)))
),
r AS (SELECT *, CASE folder {_METRICS_FOLDER_RANK} ELSE {len(A.METRICS_FOLDER_ORDER)} END AS pref FROM f),
best AS (SELECT run_id, min((pref, folder, exec)) AS b FROM r GROUP BY run_id),
chosen AS (SELECT r.* FROM r JOIN best ON r.run_id = best.run_id AND (r.pref, r.folder, r.exec) = best.b)
SELECT run_id, folder, model,
       (SELECT map_from_entries(coalesce(
                 list({{'key': j.key, 'value': TRY_CAST(j.value AS DOUBLE)}}) FILTER (WHERE j.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
                 []))
        FROM json_each(chosen.body) j) AS metrics
FROM chosen
"""

MODEL_ARTIFACT_LINKS_SQL = f"""
WITH m AS (SELECT DISTINCT run_id, {strip_sql('model')} AS model FROM leaderboard_rows),
p AS (
  SELECT regexp_extract(object_key, '{A.PREDICTOR_KEY}', 1) AS run_id,
         regexp_extract(object_key, '{A.PREDICTOR_KEY}', 4) AS model, sum(size_bytes) AS predictor_bytes
  FROM artifact_objects WHERE regexp_matches(object_key, '{A.PREDICTOR_KEY}') GROUP BY ALL
),
nb AS (
  SELECT regexp_extract(object_key, '{A.NOTEBOOK_KEY}', 1) AS run_id,
         regexp_extract(object_key, '{A.NOTEBOOK_KEY}', 4) AS model, min(object_key) AS notebook_key
  FROM artifact_objects WHERE regexp_matches(object_key, '{A.NOTEBOOK_KEY}') GROUP BY ALL
)
SELECT m.run_id, m.model, CAST(p.predictor_bytes AS BIGINT) AS predictor_bytes, nb.notebook_key
FROM m LEFT JOIN p ON m.run_id = p.run_id AND m.model = p.model
       LEFT JOIN nb ON m.run_id = nb.run_id AND m.model = nb.model
"""

PARSE_SCORES_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT object_key, nullif(regexp_extract(object_key, '{A.SCORES_KEY}', 1), '') AS key_run_id, body,
         coalesce(json_valid(body), false) AND coalesce(try(json_type(body)) = 'OBJECT', false)
           AND coalesce(try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS is_obj
  FROM artifact_objects WHERE ends_with(object_key, '/scores.json')
),
r AS (
  SELECT object_key, key_run_id,
         CASE WHEN is_obj THEN try(json_extract_string(body, '$.run_id')) END AS doc_run_id,
         CASE WHEN is_obj AND try(json_type(body, '$.leaderboard')) = 'ARRAY' THEN try(json_extract(body, '$.leaderboard[*]')) END AS items
  FROM d
),
noted AS (
  SELECT object_key, key_run_id, doc_run_id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS model,
         CAST(NULL AS INTEGER) AS rank, CAST(NULL AS MAP(VARCHAR, DOUBLE)) AS metrics,
         CASE WHEN items IS NULL THEN 'unreadable' ELSE 'empty' END AS note
  FROM r WHERE items IS NULL OR len(items) = 0
),
u AS (
  SELECT object_key, key_run_id, doc_run_id, unnest(list_transform(items, lambda x, i: {{'x': x, 'i': i}})) AS u
  FROM r WHERE len(items) > 0
),
lines AS (
  SELECT object_key, key_run_id, doc_run_id, CAST(u.i AS INTEGER) AS position,
         {strip_sql("json_extract_string(u.x, '$.model')")} AS model,
         CASE WHEN json_type(u.x, '$.rank') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(u.x, '$.rank') AS INTEGER) END AS rank,
         (SELECT map_from_entries(coalesce(
                   list({{'key': j.key, 'value': TRY_CAST(j.value AS DOUBLE)}})
                     FILTER (WHERE j.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND j.key NOT IN ('model', 'rank')),
                   []))
          FROM json_each(u.x) j) AS metrics,
         CAST(NULL AS VARCHAR) AS note
  FROM u
  WHERE json_type(u.x) = 'OBJECT' AND json_type(u.x, '$.model') = 'VARCHAR'
    AND {strip_sql("json_extract_string(u.x, '$.model')")} <> ''
)
SELECT * FROM lines UNION ALL SELECT * FROM noted
"""
