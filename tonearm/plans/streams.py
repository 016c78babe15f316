"""Streaming jobs that incrementally update derived tables as plays and changes arrive.

Each run creates a new job instance that relies only on state persisted by earlier runs.
"""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans.replay import APRIL, JULY, OCTOBER, Replay
from tonearm.plans.sql import (
    CURRENT_ARTISTS,
    CURRENT_PLAYS,
    CURRENT_TRACKS,
    CURRENT_USERS,
    LISTEN_SECONDS,
    first_arrivals,
    union_for_tables,
)
from tonearm.star import ARTISTS, PLAYS, TRACKS, USERS
from tonearm.streaming.enrich import PlayTrackViewJob, enriched_plays
from tonearm.streaming.horizon import HorizonDedupJob, HourlyListeningJob
from tonearm.streaming.monitor import validate_feeds, validation_metrics
from tonearm.streaming.popularity import TrackPopularityJob
from tonearm.streaming.silver import refresh_silver

_ON_TIME_PLAYS_SQL = (
    "(FROM fact_stream WHERE arrived_at <= stream_timestamp + INTERVAL 7 DAY)"
)


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays that arrive up to a week late, retaining at most a week of state."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.bronze, [PLAYS], JULY):
        job = HorizonDedupJob(replay.lake)
        job.run()
    return job.plays.read()


STREAM_DEDUP_HORIZON_SQL = "SELECT * FROM " + first_arrivals(
    PLAYS, "stream_id, stream_timestamp", _ON_TIME_PLAYS_SQL
)


def stream_hourly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows and listening time by event hour and device, allowing a week of lateness."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.bronze, [PLAYS], JULY):
        job = HourlyListeningJob(replay.lake)
        job.run()
    return job.hours.read()


STREAM_HOURLY_LISTENING_SQL = f"""
SELECT date_trunc('hour', stream_timestamp) AS hour_start, device_type, count(*) AS row_count,
    {LISTEN_SECONDS}
FROM {_ON_TIME_PLAYS_SQL} GROUP BY ALL
"""


def stream_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain play counts and listening time per track, applying corrections over three runs."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.silver, [PLAYS], APRIL, OCTOBER):
        job = TrackPopularityJob(replay.lake)
        job.run()
    return job.totals.read()


STREAM_TRACK_POPULARITY_SQL = f"""
SELECT track_id, count(*) AS total_streams, {LISTEN_SECONDS}
FROM {CURRENT_PLAYS} WHERE track_id IS NOT NULL GROUP BY track_id
"""


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming play row with the user's plan, track details and artist's genre."""
    replay = Replay(spark, data_dir)
    spec = enriched_plays(replay.feeds)
    for _ in replay.deliver(replay.lake.bronze, [PLAYS], JULY):
        refresh_silver(replay.lake, [spec])
    return spark.table(replay.lake.silver_name(spec.name))


STREAM_ENRICH_PLAYS_SQL = f"""
SELECT stream_id, stream_timestamp, user_id, track_id, listen_duration, subscription_type,
    track_name, artist_id, genre
FROM fact_stream
LEFT JOIN {CURRENT_USERS} u USING (user_id)
LEFT JOIN {CURRENT_TRACKS} t USING (track_id)
LEFT JOIN {CURRENT_ARTISTS} a USING (artist_id)
"""

_MONITORED_TABLES = (USERS, ARTISTS, PLAYS)


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by streaming validation, per feed and arrival date."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.bronze, _MONITORED_TABLES, JULY):
        validate_feeds(replay.lake, _MONITORED_TABLES)
    return validation_metrics(replay.lake)


STREAM_EXPECTATION_METRICS_SQL = union_for_tables(
    _MONITORED_TABLES,
    """
    SELECT '{name}' AS table_name, arrived_at::DATE AS arrival_date, count(*) AS rows_read,
        count(*) - count({key}) AS null_id, count(*) - count({time}) AS null_time,
        count(*) FILTER ({key} IS NULL OR {time} IS NULL) AS dropped_rows,
        dropped_rows / rows_read AS drop_rate
    FROM {name} GROUP BY arrival_date
    """,
)


def stream_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to tracks over three runs, backfilling late-arriving tracks and track updates."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.silver, [PLAYS, TRACKS], APRIL, OCTOBER):
        job = PlayTrackViewJob(replay.lake)
        job.run()
    return job.view.read().select(
        "stream_id",
        "track_id",
        "track_name",
        "artist_id",
        "track_version",
        "match_kind",
    )


STREAM_LATE_DIMENSION_REPAIR_SQL = f"""
SELECT stream_id, track_id, track_name, artist_id, t.updated_at AS track_version,
    CASE WHEN t.track_id IS NULL THEN 'unmatched'
         WHEN t.arrived_at > p.arrived_at THEN 'repaired' ELSE 'direct' END AS match_kind
FROM {CURRENT_PLAYS} p LEFT JOIN {CURRENT_TRACKS} t USING (track_id)
"""
