"""The long leaderboard, its wide form and document ranking against their
DuckDB statements on the sf0.01 tables."""

from runlens.plans import leaderboard_jobs
from tests.frames import assert_same, duck_rows, spark_rows


def test_merge_long_leaderboard_matches_sql(spark, sf001, duck001):
    df = leaderboard_jobs.merge_long_leaderboard(spark, sf001)
    expected = duck_rows(duck001, leaderboard_jobs.LONG_LEADERBOARD_SQL, df.columns)
    assert_same(spark_rows(df), expected, "merge_long_leaderboard")


def test_rank_leaderboard_documents_matches_sql(spark, sf001, duck001):
    df = leaderboard_jobs.rank_leaderboard_documents(spark, sf001)
    expected = duck_rows(duck001, leaderboard_jobs.RANK_LEADERBOARD_DOCUMENTS_SQL, df.columns)
    assert expected
    assert_same(spark_rows(df), expected, "rank_leaderboard_documents")


def test_widen_leaderboard_metrics_matches_sql(spark, sf001, duck001):
    df = leaderboard_jobs.widen_leaderboard_metrics(spark, sf001)
    expected = duck_rows(duck001, leaderboard_jobs.WIDEN_LEADERBOARD_METRICS_SQL, df.columns)
    assert expected
    assert_same(spark_rows(df), expected, "widen_leaderboard_metrics")
