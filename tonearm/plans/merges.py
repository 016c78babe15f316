"""Incremental merges into gold tables, with reports of the changes each batch made."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import moment
from tonearm.operators.frames import union_with_label
from tonearm.operators.merge import (
    get_scd2_merge_actions,
    merge_history,
    merge_latest,
    get_scd1_merge_actions,
)
from tonearm.operators.versions import END_DATE, START_DATE, collapse_history
from tonearm.plans.replay import APRIL, DECEMBER, OCTOBER, Replay, split_by_arrival
from tonearm.plans.sql import CURRENT_PLAYS, current_rows, history_rows
from tonearm.sources.versioned_table import MicroBatch
from tonearm.star import PLAYS, TRACKS, USERS, FeedStar


def scd2_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge track changes that arrived after 1 October as SCD2 and return the merge actions."""
    replay = Replay(spark, data_dir)
    keys = [TRACKS.key]
    sequence_col = TRACKS.sequence
    initial_df, batch_df = split_by_arrival(replay.feeds.changes(TRACKS), OCTOBER)
    target = merge_history(
        replay.lake.gold(TRACKS.name).version(), initial_df, keys, sequence_col
    )
    actions_df = get_scd2_merge_actions(
        merge_history(target, batch_df, keys, sequence_col), keys
    )
    attribute_cols = ["track_name", "artist_id", "duration_sec", "release_date"]
    return actions_df.select(
        *keys, START_DATE, "merge_action", "old_end_date", END_DATE, *attribute_cols
    )


SCD2_MERGE_CHANGES_SQL = f"""
SELECT track_id, start_date,
    CASE WHEN o.track_id IS NULL THEN 'inserted'
         WHEN o.end_date IS NULL AND n.end_date IS NOT NULL THEN 'closed'
         WHEN n.end_date < o.end_date THEN 'shortened'
         WHEN n.arrived_at <> o.arrived_at THEN 'replaced' END AS merge_action,
    o.end_date AS old_end_date, n.end_date,
    n.track_name, n.artist_id, n.duration_sec, n.release_date
FROM {history_rows(TRACKS)} n
LEFT JOIN {history_rows(TRACKS, "(FROM dim_track WHERE arrived_at <= '2024-10-01')")} o
    USING (track_id, start_date)
WHERE merge_action IS NOT NULL
"""


def scd2_out_of_order_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user history after each of four merges: newest, oldest, remaining, newest again."""
    replay = Replay(spark, data_dir)
    changes_df = replay.feeds.changes(USERS)
    table = replay.lake.gold(USERS.name)
    is_newest = F.col("updated_at") >= moment(OCTOBER)
    is_oldest = F.col("updated_at") < moment(APRIL)
    snapshots = {}
    for batch_no, batch_filter in enumerate(
        [is_newest, is_oldest, ~is_newest & ~is_oldest, is_newest], 1
    ):
        merge_history(
            table.version(),
            changes_df.filter(batch_filter),
            [USERS.key],
            USERS.sequence,
        )
        snapshots[batch_no] = table.read().select(
            USERS.key, START_DATE, END_DATE, "country", "subscription_type"
        )
    return union_with_label("after_batch", snapshots)


SCD2_OUT_OF_ORDER_REPLAY_SQL = " UNION ALL ".join(
    f"""
    SELECT {batch_no} AS after_batch, user_id, start_date, end_date, country, subscription_type
    FROM {history_rows(USERS, f"(FROM dim_user WHERE {predicate})")}
    """
    for batch_no, predicate in (
        (1, "updated_at >= '2024-10-01'"),
        (2, "updated_at >= '2024-10-01' OR updated_at < '2024-04-01'"),
        (3, "true"),
        (4, "true"),
    )
)


def scd2_tracked_columns(
    spark: SparkSession,
    data_dir: str,
    tracked_cols: tuple[str, ...] = ("country", "subscription_type"),
) -> DataFrame:
    """Return SCD2 user history in which only changes to ``tracked_cols`` start a new version."""
    history_df = FeedStar.in_folder(spark, data_dir).history(USERS, *tracked_cols)
    return collapse_history(history_df, [USERS.key], tracked_cols)


SCD2_TRACKED_COLUMNS_SQL = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date)
        - row_number() OVER (PARTITION BY user_id, country, subscription_type ORDER BY start_date)
        AS island
    FROM {history_rows(USERS)}
)
SELECT user_id, min(updated_at) AS start_date,
    lead(min(updated_at)) OVER (PARTITION BY user_id ORDER BY min(updated_at)) AS end_date,
    country, subscription_type, count(*) AS versions
FROM islands GROUP BY user_id, country, subscription_type, island
"""


def scd1_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plays that arrived after 1 December and label each as inserted, updated or ignored.

    The batch is submitted twice to simulate a retry, and the report is built from the final table.
    """
    replay = Replay(spark, data_dir)
    keys = [PLAYS.key]
    sequence_col = PLAYS.sequence
    initial_df, batch_df = split_by_arrival(replay.feeds.changes(PLAYS), DECEMBER)
    table = replay.lake.gold(PLAYS.name)
    target = merge_latest(table.version(), initial_df, keys, sequence_col)
    for _ in range(2):
        merge_latest(
            table.version(), batch_df, keys, sequence_col, MicroBatch("deliveries", 1)
        )
    actions_df = get_scd1_merge_actions(
        target, table.version(), batch_df, keys, sequence_col
    )
    return actions_df.withColumnRenamed("old_sequence", "old_timestamp")


SCD1_MERGE_CHANGES_SQL = f"""
SELECT n.*,
    CASE WHEN o.stream_id IS NULL THEN 'inserted'
         WHEN n.arrived_at > '2024-12-01' THEN 'updated' ELSE 'ignored' END AS merge_action,
    o.stream_timestamp AS old_timestamp
FROM {CURRENT_PLAYS} n
LEFT JOIN {current_rows(PLAYS, "(FROM fact_stream WHERE arrived_at <= '2024-12-01')")} o
    ON n.stream_id = o.stream_id
WHERE n.stream_id IN (
    SELECT stream_id FROM fact_stream
    WHERE arrived_at > '2024-12-01' AND stream_timestamp IS NOT NULL
)
"""
