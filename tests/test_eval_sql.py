"""Top-N, best-model, experiment index and evaluation-set jobs against their
DuckDB statements on the sf0.01 tables."""

import pytest

from runlens.plans import evalset_jobs, experiment_jobs, leaderboard_jobs
from tests.frames import assert_same, duck_rows, spark_rows

CASES = [
    (leaderboard_jobs, "top_n_models_per_run", leaderboard_jobs.TOP_N_MODELS_PER_RUN_SQL),
    (leaderboard_jobs, "best_model_per_run", leaderboard_jobs.BEST_MODEL_PER_RUN_SQL),
    (experiment_jobs, "experiment_index_upsert", experiment_jobs.EXPERIMENT_INDEX_UPSERT_SQL),
    (evalset_jobs, "build_graded_relevance_eval_set", evalset_jobs.GRADED_RELEVANCE_EVAL_SET_SQL),
    (evalset_jobs, "build_binary_relevance_eval_set", evalset_jobs.BINARY_RELEVANCE_EVAL_SET_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, module, name, sql):
    df = getattr(module, name)(spark, sf001)
    expected = duck_rows(duck001, sql, df.columns)
    assert expected, f"{name}: the statement returns no rows, nothing is compared"
    assert_same(spark_rows(df), expected, name)
