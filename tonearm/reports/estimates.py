"""Metrics based on fixed-size sketches, which avoid the full shuffle of an exact aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.times import month_start, seconds_between
from tonearm.operators.versions import all_not_null
from tonearm.reports.listening import play_month
from tonearm.star import ARRIVED_AT, PLAYS, TRACKS, FeedStar, Star, StarTable

# 2^14 registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def monthly_listener_sketches(star: Star) -> DataFrame:
    """Count signed-in plays and build a HyperLogLog ``sketch`` of users per artist and month."""
    return (
        star.facts(PLAYS, "stream_timestamp", "user_id", "track_id")
        .lookup(star.current(TRACKS, "artist_id"), "track_id", "inner")
        .rows.filter(all_not_null("user_id", "artist_id"))
        .groupBy("artist_id", play_month())
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def listeners_between(
    sketches: DataFrame, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Sum plays and estimate listeners per artist for the months from ``start`` through ``end``."""
    in_range = sketches.filter(
        F.col("month_start").between(start.isoformat(), end.isoformat())
    )
    return in_range.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), _estimate_listeners(F.hll_union_agg("sketch"))
    )


def artist_listeners(sketches: DataFrame) -> DataFrame:
    """Return plays and estimated listeners per artist and month; a null month means all time."""
    monthly = sketches.select(
        "artist_id", "month_start", "plays", _estimate_listeners(F.col("sketch"))
    )
    return monthly.unionByName(listeners_between(sketches), allowMissingColumns=True)


def _estimate_listeners(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).alias("listeners")


def arrival_lag(
    feeds: FeedStar, table: StarTable, percent_points: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of a feed's arrival lag, in whole seconds, per arrival month."""
    lag = F.floor(seconds_between(F.col(table.sequence), F.col(ARRIVED_AT))).cast(
        "long"
    )
    quantiles = [percentile / 100 for percentile in percent_points]
    monthly_stats = (
        feeds.feed(table)
        .filter(all_not_null(table.sequence))
        .select(month_start(F.col(ARRIVED_AT)).alias("month_start"), lag.alias("lag"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.max("lag").alias("max_lag_seconds"),
            F.percentile_approx("lag", quantiles, _PERCENTILE_ACCURACY).alias("lags"),
        )
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(percent_points)), "lags")
    return monthly_stats.select(
        "*", F.explode(lag_by_percentile).alias("percent_point", "lag_seconds")
    ).select(
        "month_start", "percent_point", "row_count", "max_lag_seconds", "lag_seconds"
    )


def heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the non-null values in each column that occur in at least ``min_share`` of the rows.

    A frequent-items sketch with 2 / ``min_share`` counters per column finds every such value but
    may include false positives. A second scan counts only these candidates, so the long tail of
    values is never shuffled.
    """
    frequent_items = df.freqItems(list(columns), min_share / 2).first()
    candidates = [
        F.when(
            F.col(name).isin([v for v in values if v is not None]), F.col(name)
        ).alias(name)
        for name, values in zip(columns, frequent_items, strict=True)
    ]
    counts = (
        df.select(*candidates)
        .unpivot([], list(columns), "key_name", "key_id")
        .groupBy("key_name", "key_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("key_name"))
    return counts.withColumn("total_rows", total_rows).filter(
        all_not_null("key_id")
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
