"""Baseline-vs-candidate comparison jobs. Default parameters: the two newest
well-formed tabular batches (older = baseline) and metric accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import compare as C
from runlens.plans.common import baseline_and_candidate, long_lb
from runlens.plans.leaderboard_jobs import LONG_LEADERBOARD_BODY_SQL

METRIC = "accuracy"


def compare_batches(spark: SparkSession, base: str) -> DataFrame:
    """Candidate vs baseline scores per dataset and model, with deltas."""
    b, c = baseline_and_candidate(spark, base)
    return C.compare_batches(long_lb(spark, base, [b, c]), b, c, METRIC).drop("candidate_task_type")


def compare_batches_metric_by_task(spark: SparkSession, base: str) -> DataFrame:
    """The same pairs, each scored by its own task's primary metric."""
    b, c = baseline_and_candidate(spark, base)
    return C.compare_batches_metric_by_task(long_lb(spark, base, [b, c]), b, c)


def latest_run_per_dataset(spark: SparkSession, base: str) -> DataFrame:
    """The candidate batch collapsed to the latest run of each dataset (ties kept)."""
    _, c = baseline_and_candidate(spark, base)
    rows = C.latest_per_dataset(C.batch_rows(long_lb(spark, base, [c]), c))
    return rows.select("source_file", "row_seq", "rank", "dataset_name", "run_id", "model", "finished_at")


def dedupe_dataset_model(spark: SparkSession, base: str) -> DataFrame:
    """One score row per dataset and model of the candidate batch, first delivered."""
    _, c = baseline_and_candidate(spark, base)
    return C.dedupe_side(long_lb(spark, base, [c]), c, METRIC).select("dataset_name", "model", "run_id", "score", "n_dropped")


def unmatched_compare_keys(spark: SparkSession, base: str) -> DataFrame:
    """(dataset, model) keys present in only one of the two batches."""
    b, c = baseline_and_candidate(spark, base)
    return C.unmatched_keys(long_lb(spark, base, [b, c]), b, c, METRIC)


def comparison_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Matched pairs and dataset coverage of the comparison (one row)."""
    b, c = baseline_and_candidate(spark, base)
    return C.comparison_coverage(long_lb(spark, base, [b, c]), b, c)


def changed_scores(spark: SparkSession, base: str) -> DataFrame:
    """Compared pairs whose score changed (all task types)."""
    b, c = baseline_and_candidate(spark, base)
    return C.changed_scores(C.compare_batches(long_lb(spark, base, [b, c]), b, c, METRIC), "all")


def score_matrix_dataset_model(spark: SparkSession, base: str) -> DataFrame:
    """Dataset x model score cells of the candidate batch (latest runs only)."""
    _, c = baseline_and_candidate(spark, base)
    return C.score_matrix(long_lb(spark, base, [c]), c, METRIC, latest=True, task_type="all")


def aligned_score_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The candidate batch's scores laid over the baseline batch's grid of datasets and models."""
    b, c = baseline_and_candidate(spark, base)
    return C.aligned_score_matrix(long_lb(spark, base, [b, c]), b, c, METRIC)


def consecutive_batch_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Score change of each dataset and model from the previous batch that scored it."""
    return C.consecutive_batch_deltas(C.batch_entries(long_lb(spark, base), METRIC))


def tabular_score_history(spark: SparkSession, base: str) -> DataFrame:
    """Last ten batch scores per dataset and model, right-aligned."""
    return C.tabular_score_history(C.batch_entries(long_lb(spark, base), METRIC))


# DuckDB statements of the comparison jobs with the same default parameters
# (the two newest well-formed tabular batches, metric accuracy).
_COMPARE_PRELUDE = f"""
WITH lb AS ({LONG_LEADERBOARD_BODY_SQL}),
newest AS (
  SELECT DISTINCT batch_id FROM run_ledger
  WHERE suite = 'tabular' AND regexp_full_match(batch_id, '\\d{{8}}T\\d{{6}}Z')
  ORDER BY batch_id DESC LIMIT 2
),
params AS (SELECT min(batch_id) AS b, max(batch_id) AS c FROM newest),
-- latest collapse of all rows of a batch, then the first row per (dataset, model)
latest_all AS (
  SELECT lb.* FROM lb
  JOIN (SELECT batch_id, dataset_name, max(finished_at) AS mx FROM lb GROUP BY ALL) m
    ON lb.batch_id = m.batch_id AND lb.dataset_name IS NOT DISTINCT FROM m.dataset_name
  WHERE m.mx IS NULL OR lb.finished_at = m.mx
),
dedupe AS (
  SELECT batch_id, dataset_name, model,
         arg_min(run_id, (source_file, row_seq, rank)) AS run_id,
         arg_min(metrics['accuracy'], (source_file, row_seq, rank)) AS score,
         count(*) - 1 AS n_dropped
  FROM latest_all WHERE model IS NOT NULL GROUP BY ALL
),
-- rows with a model first, then the latest collapse and the first row per key
modelled AS (SELECT * FROM lb WHERE model IS NOT NULL),
latest_modelled AS (
  SELECT modelled.* FROM modelled
  JOIN (SELECT batch_id, dataset_name, max(finished_at) AS mx FROM modelled GROUP BY ALL) m
    ON modelled.batch_id = m.batch_id AND modelled.dataset_name IS NOT DISTINCT FROM m.dataset_name
  WHERE m.mx IS NULL OR modelled.finished_at = m.mx
),
side AS (
  SELECT batch_id, dataset_name, model,
         arg_min(metrics['accuracy'], (source_file, row_seq, rank)) AS score
  FROM latest_modelled GROUP BY ALL
),
compared AS (
  SELECT b.dataset_name, b.model, b.score AS baseline_score, c.score AS candidate_score,
         c.score - b.score AS delta,
         CASE WHEN b.score <> 0 THEN (c.score - b.score) / b.score * 100 END AS pct_change,
         false AS lower_is_better,
         CASE WHEN c.score - b.score IS NOT NULL THEN c.score - b.score > 0 END AS improved,
         p.b AS baseline_batch_id, p.c AS candidate_batch_id
  FROM params p
  JOIN side b ON b.batch_id = p.b
  JOIN side c ON c.batch_id = p.c AND b.dataset_name IS NOT DISTINCT FROM c.dataset_name AND b.model = c.model
),
-- one scored entry per (well-formed batch, dataset, model)
entries AS (
  SELECT batch_id, dataset_name, model, score FROM dedupe
  WHERE score IS NOT NULL AND dataset_name IS NOT NULL
    AND regexp_full_match(batch_id, '\\d{{8}}T\\d{{6}}Z')
    AND try_strptime(batch_id, '%Y%m%dT%H%M%SZ') IS NOT NULL
)
"""

LATEST_RUN_PER_DATASET_SQL = _COMPARE_PRELUDE + """
SELECT source_file, row_seq, rank, dataset_name, run_id, model, finished_at
FROM latest_all, params WHERE latest_all.batch_id = params.c
"""

DEDUPE_DATASET_MODEL_SQL = _COMPARE_PRELUDE + """
SELECT dataset_name, model, run_id, score, n_dropped FROM dedupe, params WHERE dedupe.batch_id = params.c
"""

COMPARE_BATCHES_SQL = _COMPARE_PRELUDE + "SELECT * FROM compared"

UNMATCHED_COMPARE_KEYS_SQL = _COMPARE_PRELUDE + """
, b AS (SELECT d.* FROM dedupe d, params p WHERE d.batch_id = p.b),
c AS (SELECT d.* FROM dedupe d, params p WHERE d.batch_id = p.c)
SELECT 'baseline_only' AS side, dataset_name, model, score FROM b
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.dataset_name IS NOT DISTINCT FROM b.dataset_name AND c.model = b.model)
UNION ALL
SELECT 'candidate_only' AS side, dataset_name, model, score FROM c
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.dataset_name IS NOT DISTINCT FROM c.dataset_name AND b.model = c.model)
"""

COMPARISON_COVERAGE_SQL = _COMPARE_PRELUDE + """
, counts AS (
  SELECT (SELECT count(*) FROM compared) AS matched_pairs,
         (SELECT count(DISTINCT coalesce(dataset_name, '<null>')) FROM side, params WHERE batch_id = params.b) AS baseline_datasets,
         (SELECT count(DISTINCT coalesce(dataset_name, '<null>')) FROM side, params WHERE batch_id = params.c) AS candidate_datasets,
         (SELECT count(DISTINCT coalesce(dataset_name, '<null>')) FROM compared) AS matched_datasets
)
SELECT matched_pairs, baseline_datasets, candidate_datasets, matched_datasets,
       CASE WHEN baseline_datasets > 0 THEN matched_datasets / baseline_datasets * 100 END AS pct_baseline_matched
FROM counts
"""

CHANGED_SCORES_SQL = _COMPARE_PRELUDE + """
SELECT dataset_name, model, baseline_score, candidate_score, delta, pct_change
FROM compared WHERE coalesce(delta, 0) <> 0
"""

SCORE_MATRIX_DATASET_MODEL_SQL = _COMPARE_PRELUDE + """
, cells AS (
  SELECT dataset_name, model, arg_min(metrics['accuracy'], (source_file, row_seq, rank)) AS score
  FROM latest_all, params
  WHERE latest_all.batch_id = params.c AND dataset_name IS NOT NULL AND model IS NOT NULL
    AND metrics['accuracy'] IS NOT NULL
  GROUP BY ALL
),
rng AS (SELECT min(score) AS value_min, max(score) AS mx FROM cells)
SELECT dataset_name, model, score, value_min,
       CASE WHEN value_min = mx THEN mx + 0.000001 ELSE mx END AS value_max
FROM cells, rng
"""

CONSECUTIVE_BATCH_DELTAS_SQL = _COMPARE_PRELUDE + """
SELECT dataset_name, model, batch_id, previous_batch_id, score, previous_score,
       score - previous_score AS delta,
       CASE WHEN previous_score <> 0 THEN (score - previous_score) / previous_score * 100 END AS pct_change
FROM (
  SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(score) OVER w AS previous_score
  FROM entries WINDOW w AS (PARTITION BY dataset_name, model ORDER BY batch_id)
)
WHERE previous_batch_id IS NOT NULL
"""

TABULAR_SCORE_HISTORY_SQL = _COMPARE_PRELUDE + """
SELECT dataset_name, model, CAST(11 - rn AS INTEGER) AS run_index, batch_id,
       strptime(batch_id, '%Y%m%dT%H%M%SZ') AS run_time, score
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_name, model ORDER BY batch_id DESC) AS rn FROM entries)
WHERE rn <= 10
"""
