"""Subscriber reports, listening reports and music charts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans.replay import Replay
from tonearm.plans.sql import (
    CURRENT_ARTISTS,
    CURRENT_DAYS,
    CURRENT_PLAYS,
    CURRENT_TRACKS,
    CURRENT_USERS,
    DURATION_FLAG,
    LISTEN_SECONDS,
    history_rows,
)
from tonearm.reports import charts, listening, subscribers
from tonearm.star import USERS, FeedStar


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between subscription plans per month."""
    return subscribers.plan_transitions(FeedStar.in_folder(spark, data_dir))


PLAN_TRANSITIONS_SQL = f"""
WITH versions AS {history_rows(USERS)}
SELECT date_trunc('month', n.start_date)::DATE AS month_start, o.subscription_type AS from_plan,
    n.subscription_type AS to_plan, count(*) AS transitions, count(DISTINCT n.user_id) AS users
FROM versions o JOIN versions n ON o.user_id = n.user_id AND o.end_date = n.start_date
WHERE o.subscription_type IS DISTINCT FROM n.subscription_type
GROUP BY ALL
"""


def monthly_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new users per country and plan at the end of each month."""
    return subscribers.monthly_subscribers(FeedStar.in_folder(spark, data_dir))


MONTHLY_SUBSCRIBERS_SQL = f"""
WITH versions AS (
    SELECT *, min(start_date) OVER (PARTITION BY user_id) AS joined FROM {history_rows(USERS)}
),
months AS (SELECT DISTINCT date_trunc('month', start_date)::DATE AS month_start FROM versions)
SELECT month_start, country, subscription_type, count(*) AS users,
    count(*) FILTER (joined >= month_start) AS new_users
FROM months JOIN versions ON start_date < month_start + INTERVAL 1 MONTH
    AND coalesce(end_date, 'infinity') >= month_start + INTERVAL 1 MONTH
GROUP BY month_start, country, subscription_type
"""


def monthly_listening_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly plays, listeners and listening time by the user's plan as of each play."""
    return listening.monthly_by_plan(FeedStar.in_folder(spark, data_dir))


MONTHLY_LISTENING_BY_PLAN_SQL = f"""
SELECT date_trunc('month', stream_timestamp)::DATE AS month_start, subscription_type,
    count(*) AS plays, count(DISTINCT p.user_id) AS listeners, {LISTEN_SECONDS}
FROM {CURRENT_PLAYS} p
ASOF LEFT JOIN {history_rows(USERS)} u ON p.user_id = u.user_id AND stream_timestamp >= start_date
GROUP BY ALL
"""


def daily_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plays, listeners, tracks and listening time for every day in the date dimension."""
    replay = Replay(spark, data_dir)
    return replay.lake.publish("daily_listening", listening.daily_summary(replay.feeds))


DAILY_LISTENING_SUMMARY_SQL = f"""
SELECT date_key, cal_date, weekday_name, count(stream_id) AS plays,
    count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks, {LISTEN_SECONDS}
FROM {CURRENT_DAYS} d LEFT JOIN {CURRENT_PLAYS} p USING (date_key)
GROUP BY ALL
"""


def duration_band_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play completion rates by track duration band and device type."""
    return listening.completion_by_band(FeedStar.in_folder(spark, data_dir))


DURATION_BAND_COMPLETION_SQL = f"""
SELECT {DURATION_FLAG} AS duration_flag, device_type, count(*) AS plays,
    count(*) FILTER (measured) AS measured_plays,
    count(*) FILTER (measured AND listen_duration >= duration_sec) AS full_plays,
    avg(least(listen_duration / duration_sec, 1)) FILTER (measured) AS avg_completion
FROM (
    SELECT device_type, listen_duration, duration_sec,
        listen_duration >= 0 AND duration_sec > 0 AS measured
    FROM {CURRENT_PLAYS} p JOIN {CURRENT_TRACKS} t USING (track_id)
)
GROUP BY ALL
"""


def listening_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of listening totals by genre, listener country and plan."""
    replay = Replay(spark, data_dir)
    return replay.lake.publish("listening_subtotals", listening.subtotals(replay.feeds))


LISTENING_SUBTOTALS_SQL = f"""
SELECT grouping(genre, u.country, subscription_type)::INT AS total_level, genre, u.country,
    subscription_type, count(*) AS plays, count(DISTINCT user_id) AS listeners, {LISTEN_SECONDS}
FROM {CURRENT_PLAYS} p
LEFT JOIN {CURRENT_USERS} u USING (user_id)
LEFT JOIN {CURRENT_TRACKS} t USING (track_id)
LEFT JOIN {CURRENT_ARTISTS} a USING (artist_id)
GROUP BY CUBE (genre, u.country, subscription_type) HAVING plays > 0
"""


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per genre, with each track's share of the genre's plays."""
    return charts.top_tracks_per_genre(FeedStar.in_folder(spark, data_dir))


TOP_TRACKS_PER_GENRE_SQL = f"""
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, track_id)::INT AS rank_no,
    track_id, track_name, artist_name, count(*) AS total_streams,
    count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM {CURRENT_PLAYS} p
JOIN {CURRENT_TRACKS} t USING (track_id)
JOIN {CURRENT_ARTISTS} a USING (artist_id)
GROUP BY genre, track_id, track_name, artist_name QUALIFY rank_no <= 10
"""


def country_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists per listener country and month, with their prior-month rank."""
    return charts.country_artist_chart(FeedStar.in_folder(spark, data_dir))


COUNTRY_ARTIST_CHART_SQL = f"""
WITH totals AS (
    SELECT u.country, date_trunc('month', stream_timestamp)::DATE AS month_start, artist_id,
        artist_name, count(*) AS total_streams
    FROM {CURRENT_PLAYS} p
    JOIN {CURRENT_USERS} u USING (user_id)
    JOIN {CURRENT_TRACKS} t USING (track_id)
    JOIN {CURRENT_ARTISTS} a USING (artist_id)
    GROUP BY ALL
),
ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, month_start ORDER BY total_streams DESC, artist_id
    )::INT AS rank_no
    FROM totals
)
SELECT n.country, n.month_start, n.rank_no, n.artist_id, n.artist_name, n.total_streams,
    o.rank_no AS previous_rank
FROM ranks n LEFT JOIN ranks o ON n.country IS NOT DISTINCT FROM o.country
    AND n.artist_id = o.artist_id AND n.month_start = o.month_start + INTERVAL 1 MONTH
WHERE n.rank_no <= 3
"""


def listening_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's plays with ``gap`` as the inactivity timeout and publish the result."""
    replay = Replay(spark, data_dir)
    return replay.lake.publish(
        "listening_sessions", listening.sessions(replay.feeds, gap)
    )


LISTENING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, stream_timestamp > INTERVAL 30 MINUTE
        + lag(stream_timestamp) OVER (PARTITION BY user_id ORDER BY stream_timestamp) AS opens
    FROM {CURRENT_PLAYS} WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY stream_timestamp) AS n
    FROM marked
)
SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS session_end,
    count(*) AS plays, count(DISTINCT track_id) AS tracks, {LISTEN_SECONDS}
FROM numbered GROUP BY user_id, n
"""


def listener_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listener retention for each signup cohort, starting from its signup month."""
    return subscribers.cohort_retention(FeedStar.in_folder(spark, data_dir))


LISTENER_COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT user_id, date_trunc('month', min(updated_at))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM dim_user WHERE user_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, stream_timestamp)::INT AS month_no,
    cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM {CURRENT_PLAYS} JOIN members USING (user_id)
WHERE stream_timestamp >= cohort_month GROUP BY cohort_month, month_no, cohort_users
"""
