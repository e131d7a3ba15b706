"""Jobs over the experiment index (cache of finished runs by fingerprint)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import experiments as X
from runlens.plans.common import ledger, table
from runlens.plans.ledger_jobs import TYPED_LEDGER_SQL, strip_sql


def experiment_index_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current index: latest successful write per fingerprint.

    Stored indexes are merged with ``operators.experiments.merge_index``.
    """
    return X.current_index(table(spark, base, "experiment_index")).select(*X.INDEX_COLUMNS)


def experiment_cache_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Reusable earlier result of each planned tabular run, via its fingerprint."""
    return X.cache_lookup(ledger(spark, base), X.current_index(table(spark, base, "experiment_index")))


# DuckDB statement of the current index (tables registered as views).
EXPERIMENT_INDEX_UPSERT_SQL = f"""
SELECT experiment_fingerprint, written_at, prior_batch_id, run AS prior_run_id, results_csv_key,
       schema_version, n_writes
FROM (
  SELECT *, {strip_sql('prior_run_id')} AS run, upper({strip_sql('state')}) AS st,
         count(*) OVER (PARTITION BY experiment_fingerprint) AS n_writes
  FROM experiment_index
)
WHERE run <> '' AND st IN ('SUCCEEDED', 'COMPLETED')
QUALIFY row_number() OVER (PARTITION BY experiment_fingerprint
                           ORDER BY written_at DESC, prior_batch_id DESC, run DESC) = 1
"""

EXPERIMENT_CACHE_LOOKUP_SQL = f"""
WITH led AS (
  SELECT t.*, r.experiment_fingerprint AS fp_raw
  FROM ({TYPED_LEDGER_SQL}) t
  JOIN (SELECT DISTINCT ON (source_file, row_seq) source_file, row_seq, experiment_fingerprint FROM run_ledger) r
    USING (source_file, row_seq)
),
idx AS ({EXPERIMENT_INDEX_UPSERT_SQL}),
requests AS (
  SELECT source_file, row_seq, {strip_sql('fp_raw')} AS experiment_fingerprint
  FROM led WHERE suite = 'tabular' AND coalesce({strip_sql('fp_raw')}, '') <> ''
),
done AS (
  SELECT run_id, arg_min(batch_id, (source_file, row_seq)) AS batch_id,
         arg_min(state, (source_file, row_seq)) AS state
  FROM led WHERE is_success AND run_id IS NOT NULL GROUP BY run_id
)
SELECT r.source_file, r.row_seq, r.experiment_fingerprint,
       d.run_id IS NOT NULL AS cache_hit,
       d.run_id AS cached_run_id, d.batch_id AS cached_batch_id, d.state AS cached_state,
       CASE WHEN d.run_id IS NOT NULL THEN i.written_at END AS cached_written_at
FROM requests r
LEFT JOIN idx i USING (experiment_fingerprint)
LEFT JOIN done d ON d.run_id = i.prior_run_id
"""
