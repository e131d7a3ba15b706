"""Jobs over the run ledger joined to leaderboard documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import leaderboard as LB
from runlens.plans.common import ledger, long_lb, table
from runlens.plans.ledger_jobs import TYPED_LEDGER_SQL, blank_null_sql, strip_sql

WIDE_METRICS = ["accuracy", "f1", "roc_auc", "r2", "score_val"]


def merge_long_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger run joined to the ranked lines of its preferred document.

    ``outputs.write_leaderboards`` stores it by batch.
    """
    return LB.long_leaderboard_table(long_lb(spark, base))


def rank_leaderboard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's lines ranked by the document's ranking metric."""
    ranked = LB.rank_documents(table(spark, base, "leaderboard_rows"))
    return ranked.select("entry_id", "run_id", "source", "folder", "model", "rank_metric", "value", ranked["rank"].cast("int").alias("rank"))


def top_n_models_per_run(spark: SparkSession, base: str) -> DataFrame:
    """The run's top_n best models (3 when unset) of its chosen leaderboard."""
    return LB.top_n_models(long_lb(spark, base))


def best_model_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Best model and rounded metrics flattened onto every ledger row."""
    return LB.best_model_per_run(long_lb(spark, base))


def widen_leaderboard_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Long leaderboard with accuracy, f1, roc_auc, r2, score_val as columns.

    ``outputs.write_leaderboards`` exports it as CSV.
    """
    return LB.widen_metrics(long_lb(spark, base), WIDE_METRICS)


def model_win_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each model ranks first per task type."""
    return LB.model_win_counts(long_lb(spark, base))


def run_acceptance_checks(spark: SparkSession, base: str) -> DataFrame:
    """Models, primary metric and leaderboard present for successful tabular runs."""
    return LB.run_acceptance_checks(ledger(spark, base), table(spark, base, "leaderboard_rows"))


def dataset_run_health(spark: SparkSession, base: str) -> DataFrame:
    """Run counts, success share, last finish and best score per suite and dataset."""
    return LB.dataset_run_health(ledger(spark, base), long_lb(spark, base))


# DuckDB statement of the long leaderboard (tables registered as views).
_LB_RANK_METRICS = "['accuracy', 'r2', 'roc_auc', 'f1', 'score_test', 'score_val', 'MASE', 'WQL', 'root_mean_squared_error', 'mean_absolute_error']"

LONG_LEADERBOARD_BODY_SQL = f"""
WITH led AS ({TYPED_LEDGER_SQL}),
docs AS (
  SELECT run_id, source, folder,
         CASE source WHEN 'scores_json' THEN 0 WHEN 'html' THEN 1 WHEN 'models_artifact' THEN 2 ELSE 3 END AS s,
         CASE folder WHEN 'models-training' THEN 0 WHEN 'models-training-2' THEN 1
                     WHEN 'leaderboard-evaluation' THEN 2 ELSE 3 END AS f
  FROM leaderboard_rows GROUP BY ALL
),
chosen AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY s, f, folder, source) = 1),
lines AS (SELECT l.* FROM leaderboard_rows l JOIN chosen c USING (run_id, source, folder)),
first_line AS (
  SELECT run_id, source, folder, metrics AS first_metrics FROM lines
  QUALIFY row_number() OVER (PARTITION BY run_id, source, folder ORDER BY position, entry_id) = 1
),
doc_metric AS (
  SELECT run_id, source, folder,
         coalesce(
           list_filter({_LB_RANK_METRICS}, lambda k: list_contains(map_keys(first_metrics), k))[1],
           list_min(map_keys(first_metrics))) AS rank_metric
  FROM first_line
),
valued AS (
  SELECT l.*, d.rank_metric,
         CASE WHEN isfinite(l.metrics[d.rank_metric]) THEN l.metrics[d.rank_metric] END AS value
  FROM lines l JOIN doc_metric d USING (run_id, source, folder)
),
ranked AS (
  SELECT run_id, source AS leaderboard_source, {strip_sql('model')} AS model,
         CAST(row_number() OVER (PARTITION BY run_id, source, folder
                                 ORDER BY value DESC NULLS LAST, position, entry_id) AS INTEGER) AS rank,
         rank_metric, value AS rank_value,
         map_from_entries(list_filter(map_entries(metrics), lambda e: isfinite(e.value))) AS metrics
  FROM valued
)
SELECT led.source_file, led.row_seq, led.batch_id, led.run_id, led.dataset_name, led.state,
       coalesce(r.leaderboard_source, 'no_file') AS leaderboard_source,
       r.model, r.rank, r.rank_metric, r.metrics, r.rank_value,
       led.finished_at, led.task_type, led.suite, led.top_n
FROM led LEFT JOIN ranked r USING (run_id)
WHERE led.run_id IS NOT NULL
"""

LONG_LEADERBOARD_SQL = f"""
SELECT source_file, row_seq, batch_id, run_id, dataset_name, state, leaderboard_source,
       model, rank, rank_metric, metrics
FROM ({LONG_LEADERBOARD_BODY_SQL})
"""

MODEL_WIN_COUNTS_SQL = f"""
WITH lb AS ({LONG_LEADERBOARD_BODY_SQL}),
d AS (SELECT *, lower({strip_sql('task_type')}) AS tt FROM lb WHERE leaderboard_source <> 'no_file'),
runs AS (SELECT tt, count(DISTINCT (source_file, row_seq)) AS runs FROM d GROUP BY tt),
wins AS (SELECT tt, model, count(*) AS wins FROM d WHERE rank = 1 AND model IS NOT NULL GROUP BY ALL)
SELECT wins.tt AS task_type, model, wins, runs, wins / runs AS win_share
FROM wins JOIN runs ON wins.tt IS NOT DISTINCT FROM runs.tt
"""

DATASET_RUN_HEALTH_SQL = f"""
WITH led AS ({TYPED_LEDGER_SQL}),
lb AS ({LONG_LEADERBOARD_BODY_SQL}),
counts AS (
  SELECT suite, dataset_name, count(*) AS n_runs, count(*) FILTER (WHERE is_success) AS n_success,
         count(DISTINCT batch_id) AS n_batches, max(finished_at) AS last_finished_at
  FROM led WHERE dataset_name IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT suite, dataset_name, rank_value AS best_score, model AS best_model FROM lb
  WHERE rank = 1 AND rank_value IS NOT NULL AND dataset_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY suite, dataset_name
                             ORDER BY rank_value DESC, batch_id, source_file, row_seq) = 1
)
SELECT suite, dataset_name, n_runs, n_success, n_success / n_runs AS success_share, n_batches,
       last_finished_at, best_score, best_model
FROM counts LEFT JOIN best USING (suite, dataset_name)
"""

TOP_N_MODELS_PER_RUN_SQL = f"""
SELECT source_file, row_seq, run_id, model, rank, top_n FROM (
  SELECT *, CAST(CASE WHEN top_n >= 1 THEN top_n ELSE 3 END AS INTEGER) AS n
  FROM ({LONG_LEADERBOARD_BODY_SQL}) WHERE model IS NOT NULL
) WHERE rank <= n
""".replace("rank, top_n FROM (", "rank, n AS top_n FROM (")

BEST_MODEL_PER_RUN_SQL = f"""
WITH lb AS ({LONG_LEADERBOARD_BODY_SQL}),
per_row AS (
  SELECT source_file, row_seq, any_value(run_id) AS run_id,
         any_value(leaderboard_source) AS leaderboard_source, CAST(count(model) AS INTEGER) AS n_models
  FROM lb GROUP BY source_file, row_seq
),
best AS (SELECT source_file, row_seq, model, metrics FROM lb WHERE rank = 1)
SELECT p.source_file, p.row_seq, p.run_id, p.leaderboard_source, b.model AS best_model,
       CASE WHEN b.model IS NOT NULL THEN map_from_entries(list_transform(map_entries(b.metrics), lambda e: {{
           'key': e.key,
           'value': coalesce(CAST(round_even(TRY_CAST(e.value AS DECIMAL(38, 18)), 4) AS DOUBLE), e.value)}}))
       END AS best_metrics,
       p.n_models
FROM per_row p LEFT JOIN best b USING (source_file, row_seq)
"""

_RANK_METRIC_CASE = " ".join(f"WHEN map_contains(first_metrics, '{k}') THEN '{k}'" for k in LB.RANK_METRICS)
_FINITE_RAW = "CASE WHEN isnan(raw) OR isinf(raw) THEN NULL ELSE raw END"

RANK_LEADERBOARD_DOCUMENTS_SQL = f"""
WITH f AS (
  SELECT *, arg_min_null(metrics, (position, entry_id)) OVER (PARTITION BY run_id, source, folder) AS first_metrics
  FROM leaderboard_rows
),
m AS (SELECT *, CASE {_RANK_METRIC_CASE} ELSE list_min(map_keys(first_metrics)) END AS rank_metric FROM f),
v AS (SELECT *, CASE WHEN rank_metric IS NOT NULL THEN metrics[rank_metric] END AS raw FROM m)
SELECT entry_id, run_id, source, folder, model, rank_metric, {_FINITE_RAW} AS value,
       CAST(row_number() OVER (
         PARTITION BY run_id, source, folder ORDER BY {_FINITE_RAW} DESC NULLS LAST, position, entry_id
       ) AS INTEGER) AS rank
FROM v
"""

WIDEN_LEADERBOARD_METRICS_SQL = f"""
SELECT source_file, row_seq, rank, run_id, model,
       {", ".join(f"metrics['{m}'] AS {m}" for m in WIDE_METRICS)}
FROM ({LONG_LEADERBOARD_SQL})
"""

RUN_ACCEPTANCE_CHECKS_SQL = f"""
WITH r AS (
  SELECT source_file, row_seq, {blank_null_sql('run_id')} AS run_id, task_type,
         CASE WHEN lower({strip_sql('task_type')}) IN ('binary', 'multiclass') THEN 'accuracy'
              WHEN lower({strip_sql('task_type')}) = 'regression' THEN 'r2'
              WHEN lower({strip_sql('task_type')}) = 'timeseries' THEN 'MASE' END AS primary_metric,
         coalesce({strip_sql('leaderboard_html_path')} <> '', false)
           OR coalesce({strip_sql('leaderboard_scores_path')} <> '', false) AS has_leaderboard
  FROM (SELECT DISTINCT ON (source_file, row_seq) * FROM run_ledger)
  WHERE suite = 'tabular'
    AND upper(regexp_replace({strip_sql('state')}, '^RunState\\.', '')) IN ('SUCCEEDED', 'COMPLETED')
),
lines AS (SELECT run_id, count(*) AS n_lines FROM leaderboard_rows GROUP BY run_id),
finite AS (
  SELECT DISTINCT run_id, e.key AS metric
  FROM (SELECT run_id, unnest(map_entries(metrics)) AS e FROM leaderboard_rows)
  WHERE e.value IS NOT NULL AND NOT isnan(e.value) AND NOT isinf(e.value)
),
c AS (
  SELECT r.*, coalesce(l.n_lines > 0, false) AS has_models,
         EXISTS (SELECT 1 FROM finite f WHERE f.run_id = r.run_id AND f.metric = r.primary_metric) AS has_primary_metric
  FROM r LEFT JOIN lines l ON r.run_id = l.run_id
)
SELECT source_file, row_seq, run_id, task_type, has_models, has_primary_metric, has_leaderboard,
       has_models AND has_primary_metric AND has_leaderboard AS passed
FROM c
"""
