"""Comparison jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from runlens.plans import compare_jobs
from tests.frames import assert_same, duck_rows, spark_rows

CASES = [
    ("latest_run_per_dataset", compare_jobs.LATEST_RUN_PER_DATASET_SQL),
    ("dedupe_dataset_model", compare_jobs.DEDUPE_DATASET_MODEL_SQL),
    ("compare_batches", compare_jobs.COMPARE_BATCHES_SQL),
    ("unmatched_compare_keys", compare_jobs.UNMATCHED_COMPARE_KEYS_SQL),
    ("comparison_coverage", compare_jobs.COMPARISON_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_comparison_matches_sql(spark, sf001, duck001, name, sql):
    df = getattr(compare_jobs, name)(spark, sf001)
    expected = duck_rows(duck001, sql, df.columns)
    assert expected, f"{name}: the statement returns no rows, nothing is compared"
    assert_same(spark_rows(df), expected, name)
