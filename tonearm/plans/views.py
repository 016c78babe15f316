"""Denormalized current and point-in-time views of the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans.replay import JULY, Replay
from tonearm.plans.sql import (
    CURRENT_ARTISTS,
    CURRENT_DAYS,
    CURRENT_PLAYS,
    CURRENT_TRACKS,
    CURRENT_USERS,
    current_rows,
    history_rows,
)
from tonearm.reports import catalogue, views
from tonearm.star import ARTISTS, TRACKS, USERS, FeedStar


def star_view_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every play with the current attributes of its user, track, artist and date."""
    replay = Replay(spark, data_dir)
    return replay.lake.publish("plays_wide", views.current_view(replay.feeds))


STAR_VIEW_CURRENT_SQL = f"""
SELECT stream_id, stream_timestamp, listen_duration, user_name, subscription_type, track_name,
    artist_name, genre, cal_date, weekday_name
FROM {CURRENT_PLAYS} p
LEFT JOIN {CURRENT_USERS} u USING (user_id)
LEFT JOIN {CURRENT_TRACKS} t USING (track_id)
LEFT JOIN {CURRENT_ARTISTS} a USING (artist_id)
LEFT JOIN {CURRENT_DAYS} d USING (date_key)
"""


def star_view_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the user, track and artist versions that were valid at play time."""
    return views.point_in_time_view(FeedStar.in_folder(spark, data_dir))


STAR_VIEW_POINT_IN_TIME_SQL = f"""
SELECT stream_id, stream_timestamp, p.user_id, p.track_id, subscription_type,
    u.country AS user_country, duration_sec, t.artist_id, genre
FROM {CURRENT_PLAYS} p
ASOF LEFT JOIN {history_rows(USERS)} u
    ON p.user_id = u.user_id AND stream_timestamp >= u.start_date
ASOF LEFT JOIN {history_rows(TRACKS)} t
    ON p.track_id = t.track_id AND stream_timestamp >= t.start_date
ASOF LEFT JOIN {history_rows(ARTISTS)} a
    ON t.artist_id = a.artist_id AND stream_timestamp >= a.start_date
"""


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = JULY
) -> DataFrame:
    """Return a snapshot of tracks and their artists at ``as_of`` (1 July 2024 by default)."""
    return catalogue.catalogue_as_of(FeedStar.in_folder(spark, data_dir), as_of)


CATALOG_AS_OF_SQL = f"""
SELECT track_id, track_name, duration_sec, artist_id, t.updated_at AS track_since, artist_name,
    genre, a.updated_at AS artist_since
FROM {current_rows(TRACKS, "(FROM dim_track WHERE updated_at <= '2024-07-01')")} t
LEFT JOIN {current_rows(ARTISTS, "(FROM dim_artist WHERE updated_at <= '2024-07-01')")} a
    USING (artist_id)
"""


def genre_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays change genre when history is restated with the current catalogue."""
    return catalogue.genre_restatement(FeedStar.in_folder(spark, data_dir))


GENRE_RESTATEMENT_SQL = f"""
SELECT p.genre AS genre_then, a.genre AS genre_now, count(*) AS plays,
    count(DISTINCT p.track_id) AS tracks
FROM ({STAR_VIEW_POINT_IN_TIME_SQL}) p
LEFT JOIN {CURRENT_TRACKS} t ON p.track_id = t.track_id
LEFT JOIN {CURRENT_ARTISTS} a ON t.artist_id = a.artist_id
GROUP BY ALL
"""
