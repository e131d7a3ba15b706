"""History, matrix, win-count, health and corpus jobs against their DuckDB
statements on the sf0.01 tables."""

import pytest

from runlens.plans import compare_jobs, evalset_jobs, leaderboard_jobs
from tests.frames import assert_same, duck_rows, spark_rows

CASES = [
    (compare_jobs, "changed_scores", compare_jobs.CHANGED_SCORES_SQL, False),
    (compare_jobs, "score_matrix_dataset_model", compare_jobs.SCORE_MATRIX_DATASET_MODEL_SQL, True),
    (compare_jobs, "consecutive_batch_deltas", compare_jobs.CONSECUTIVE_BATCH_DELTAS_SQL, True),
    (compare_jobs, "tabular_score_history", compare_jobs.TABULAR_SCORE_HISTORY_SQL, True),
    (leaderboard_jobs, "model_win_counts", leaderboard_jobs.MODEL_WIN_COUNTS_SQL, True),
    (leaderboard_jobs, "dataset_run_health", leaderboard_jobs.DATASET_RUN_HEALTH_SQL, True),
    (evalset_jobs, "load_corpus_last_wins", evalset_jobs.CORPUS_LAST_WINS_SQL, True),
]


@pytest.mark.parametrize("module,name,sql,nonempty", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, module, name, sql, nonempty):
    df = getattr(module, name)(spark, sf001)
    expected = duck_rows(duck001, sql, df.columns)
    if nonempty:
        assert expected, f"{name}: the statement returns no rows, nothing is compared"
    assert_same(spark_rows(df), expected, name)
