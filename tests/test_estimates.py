"""Test that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tonearm.plans import estimates, features
from tonearm.plans.sql import CURRENT_PLAYS, CURRENT_TRACKS, union_for_tables
from tonearm.reports.estimates import (
    heavy_keys,
    listeners_between,
    monthly_listener_sketches,
)
from tonearm.star import NIGHTLY_FEEDS, FeedStar

_LISTENERS_SQL = f"""
SELECT artist_id, date_trunc('month', stream_timestamp)::DATE AS month, user_id
FROM {CURRENT_PLAYS} p JOIN {CURRENT_TRACKS} t USING (track_id)
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
"""


@pytest.fixture(params=["medium_feeds", "odd_feeds"])
def feeds(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_quantile(value, sorted_values: list, quantile: float) -> None:
    """Assert that ``value`` is the given quantile of ``sorted_values`` within 0.1% rank error."""
    size = len(sorted_values)
    assert bisect_left(sorted_values, value) <= (quantile + 0.001) * size + 1
    assert size - bisect_right(sorted_values, value) <= (1.001 - quantile) * size + 1


def assert_approx_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the count in the last column to differ by 5% or by 2."""
    estimated = {row[:-1]: row[-1] for row in actual}
    assert len(actual) == len(expected)
    for *key, count in expected:
        assert estimated[tuple(key)] == pytest.approx(count, rel=0.05, abs=2)


def test_approx_listeners_per_artist_and_month(spark, feeds):
    exact_sql = f"""
        SELECT artist_id, month, count(*), count(DISTINCT user_id) FROM ({_LISTENERS_SQL})
        GROUP BY GROUPING SETS ((artist_id, month), (artist_id))"""
    actual_df = estimates.approx_artist_listeners(spark, feeds)
    assert_approx_counts(
        collect_sorted_rows(actual_df), run_duckdb_query(feeds, exact_sql)
    )


def test_merges_sketches_over_month_range(spark, feeds):
    exact_sql = f"""
        SELECT artist_id, count(*), count(DISTINCT user_id) FROM ({_LISTENERS_SQL})
        WHERE month BETWEEN '2024-03-01' AND '2024-08-01' GROUP BY artist_id"""
    sketches_df = monthly_listener_sketches(FeedStar.in_folder(spark, feeds))
    actual_df = listeners_between(sketches_df, date(2024, 3, 1), date(2024, 8, 1))
    assert_approx_counts(
        collect_sorted_rows(actual_df), run_duckdb_query(feeds, exact_sql)
    )


def test_approx_arrival_lag_percentiles(spark, feeds):
    exact_sql = union_for_tables(
        NIGHTLY_FEEDS,
        """SELECT '{name}', date_trunc('month', arrived_at)::DATE,
            list(epoch_us(arrived_at) - epoch_us({time}))
        FROM {name} WHERE {time} IS NOT NULL GROUP BY ALL""",
    )
    exact = {
        (name, month): sorted(lag // 1_000_000 for lag in lags_us)
        for name, month, lags_us in run_duckdb_query(feeds, exact_sql)
    }

    actual = collect_sorted_rows(estimates.approx_arrival_lag(spark, feeds))

    assert [row[:3] for row in actual] == sorted(
        (*key, p) for key in exact for p in (50, 90, 99)
    )
    for name, month, percentile, row_count, max_lag, lag in actual:
        lags = exact[name, month]
        assert (row_count, max_lag) == (len(lags), lags[-1])
        assert lag in lags
        assert_approx_quantile(lag, lags, percentile / 100)


def test_finds_heavy_hitters_in_fact_stream(spark, feeds):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{name}', {name}, count(*) AS n, (SELECT count(*) FROM fact_stream) AS total
        FROM fact_stream WHERE {name} IS NOT NULL GROUP BY {name} HAVING n * 200 >= total"""
        for name in ("track_id", "user_id")
    )
    assert_same_rows(
        estimates.approx_heavy_keys(spark, feeds), run_duckdb_query(feeds, exact_sql)
    )


def test_finds_heavy_hitter_at_threshold_in_long_tail(spark):
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 ELSE id END AS key"
    )
    assert collect_sorted_rows(heavy_keys(df, ["key"])) == [("key", -1, 500, 100_000)]


def test_hit_labels_use_approx_median_threshold(spark, feeds):
    exact_sql = (
        f"SELECT track_id, total_streams FROM ({features.HIT_TRAINING_TABLE_SQL})"
    )
    exact = run_duckdb_query(feeds, exact_sql)

    labels_df = features.hit_label_approx(spark, feeds)

    threshold = labels_df.first().threshold
    assert_approx_quantile(threshold, sorted(plays for _, plays in exact), 0.5)
    assert_same_rows(
        labels_df, [(*row, threshold, int(row[1] > threshold)) for row in exact]
    )
