"""Approximate metrics with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans.replay import Replay
from tonearm.reports import estimates
from tonearm.star import NIGHTLY_FEEDS, PLAYS, FeedStar, union_table_reports


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly listener sketches per artist and estimate monthly and overall listeners."""
    replay = Replay(spark, data_dir)
    sketches_df = estimates.monthly_listener_sketches(replay.feeds)
    sketch_table = replay.lake.gold("listener_sketches").replace(sketches_df)
    return estimates.artist_listeners(sketch_table.read())


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per feed, for sizing lookback and late-data windows."""
    return union_table_reports(
        estimates.arrival_lag, FeedStar.in_folder(spark, data_dir), NIGHTLY_FEEDS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: tracks and users that account for at least 0.5% of raw play rows."""
    plays_df = FeedStar.in_folder(spark, data_dir).feed(PLAYS)
    return estimates.heavy_keys(plays_df, ["track_id", "user_id"])
