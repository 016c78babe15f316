"""Silver-to-gold streaming jobs for SCD Type 1 and Type 2 tables, and the end-to-end pipeline."""

from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tonearm.ingest.loader import raise_failures
from tonearm.operators.frames import union_with_label
from tonearm.operators.versions import END_DATE
from tonearm.plans.replay import APRIL, JULY, OCTOBER, Replay
from tonearm.plans.sql import (
    CURRENT_PLAYS,
    LISTEN_SECONDS,
    WIDE_USER_COLUMNS,
    cleaned_tracks,
    cleaned_users,
    current_rows,
    first_arrivals,
    union_for_tables,
    history_rows,
)
from tonearm.reports.listening import monthly_by_genre_and_plan, plays_per_version
from tonearm.session import materialize
from tonearm.star import ARTISTS, DAYS, PLAYS, STAR_TABLES, TRACKS, USERS, StarTable
from tonearm.streaming.gold import refresh_gold, row_accounts
from tonearm.streaming.job import Mode
from tonearm.warehouse import GOLD_SPECS, build_bronze_to_gold_chain, refresh_warehouse


def _stream_in_two_runs(
    spark: SparkSession, data_dir: str, table: StarTable
) -> DataFrame:
    """Stage and merge a feed up to 1 July, then in full, and return the gold table."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.silver, [table], JULY):
        refresh_gold(replay.lake, [GOLD_SPECS[table]])
    return replay.lake.gold(table.name).read()


def gold_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user dimension."""
    return _stream_in_two_runs(spark, data_dir, USERS)


GOLD_DIM_USER_SQL = f"SELECT * FROM {history_rows(USERS)}"


def gold_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 artist dimension."""
    return _stream_in_two_runs(spark, data_dir, ARTISTS)


GOLD_DIM_ARTIST_SQL = f"SELECT * FROM {history_rows(ARTISTS)}"


def gold_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 track dimension."""
    return _stream_in_two_runs(spark, data_dir, TRACKS)


GOLD_DIM_TRACK_SQL = f"SELECT * FROM {history_rows(TRACKS)}"


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 date dimension, ordering each key's versions by calendar date."""
    return _stream_in_two_runs(spark, data_dir, DAYS)


GOLD_DIM_DATE_SQL = f"SELECT * FROM {history_rows(DAYS)}"


def gold_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each play, however late its corrections arrived."""
    return _stream_in_two_runs(spark, data_dir, PLAYS)


GOLD_FACT_STREAM_SQL = f"SELECT * FROM {CURRENT_PLAYS}"


def gold_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five gold tables in two runs and reconcile their row counts."""
    replay = Replay(spark, data_dir)
    specs = list(GOLD_SPECS.values())
    for _ in replay.deliver(replay.lake.silver, STAR_TABLES, JULY):
        refresh_gold(replay.lake, specs)
    column_renames = {"dropped": "dropped_null_id", "rejected": "rejected_null_time"}
    return row_accounts(replay.lake, specs).withColumnsRenamed(column_renames)


_ROW_RECONCILIATION_SQL = """
WITH counts AS (
    SELECT count(*) AS rows_read, count(*) - count({key}) AS dropped_null_id,
        count({key}) FILTER ({time} IS NULL) AS rejected_null_time,
        count(DISTINCT {key}) FILTER ({time} IS NOT NULL) AS current_rows,
        if('{name}' = 'fact_stream', current_rows, count(DISTINCT ({key}, {time}))
            FILTER ({key} IS NOT NULL AND {time} IS NOT NULL)) AS rows_stored
    FROM {name}
)
SELECT '{name}' AS table_name, rows_read, dropped_null_id, rejected_null_time,
    rows_read - dropped_null_id - rejected_null_time - rows_stored AS rows_absorbed,
    rows_stored, current_rows
FROM counts
"""
GOLD_REFRESH_ALL_SQL = union_for_tables(STAR_TABLES, _ROW_RECONCILIATION_SQL)


def gold_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the gold tables by name for monthly row counts after each of two refreshes."""
    replay = Replay(spark, data_dir)
    counts_by_run = {}

    def count_by_month(table: StarTable) -> DataFrame:
        is_current = "true" if table is PLAYS else f"{END_DATE} IS NULL"
        return spark.sql(
            f"SELECT trunc(date({table.sequence}), 'month') AS month_start,"
            f" count(*) AS rows_stored, count_if({is_current}) AS current_rows"
            f" FROM {replay.lake.gold_name(table.name)} GROUP BY month_start"
        )

    for run_no in replay.deliver(replay.lake.silver, STAR_TABLES, JULY):
        refresh_gold(replay.lake, list(GOLD_SPECS.values()))
        counts_by_run[run_no] = materialize(
            union_with_label(
                "table_name", {t.name: count_by_month(t) for t in STAR_TABLES}
            )
        )
    return union_with_label("run_no", counts_by_run)


GOLD_NAMED_TABLES_SQL = union_for_tables(
    STAR_TABLES,
    """
    WITH versions AS (
        SELECT run_no, {time} AS changed,
            {time} = max({time}) OVER (PARTITION BY run_no, {key}) AS is_current
        FROM {name} JOIN (VALUES (1), (2)) runs(run_no) ON run_no = 2 OR arrived_at <= '2024-07-01'
        WHERE {key} IS NOT NULL AND {time} IS NOT NULL GROUP BY run_no, {key}, {time}
    )
    SELECT run_no, '{name}' AS table_name, date_trunc('month', changed)::DATE AS month_start,
        count(*) AS rows_stored, count(*) FILTER (is_current) AS current_rows
    FROM versions WHERE is_current OR '{name}' <> 'fact_stream' GROUP BY run_no, month_start
    """,
)


def gold_continuous_tracks(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.CONTINUOUS
) -> DataFrame:
    """Build the cleaned track history with long-running silver and gold streams.

    Three batches land while the streams run. The streams are then restarted to process a fourth.
    """
    replay = Replay(spark, data_dir)
    batches = replay.deliver(replay.lake.bronze, [TRACKS], APRIL, JULY, OCTOBER)
    for num_batches in (3, 1):
        with build_bronze_to_gold_chain(
            replay.lake, (TRACKS,), mode, timedelta(milliseconds=50)
        ) as chain:
            for _ in islice(batches, num_batches):
                chain.settle()
    return replay.lake.gold(TRACKS.name).read()


GOLD_CONTINUOUS_TRACKS_SQL = (
    f"SELECT * FROM {history_rows(TRACKS, cleaned_tracks('dim_track'))}"
)


def scd2_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user history with schema evolution: the source adds two columns between runs."""
    replay = Replay(spark, data_dir)
    batches = [replay.feeds.feed(USERS), replay.table("dim_user_wide")]
    for _ in replay.land({replay.lake.silver(USERS.name): batches}):
        refresh_gold(replay.lake, [GOLD_SPECS[USERS]])
    return replay.lake.gold(USERS.name).read()


SCD2_SCHEMA_CHANGE_SQL = "SELECT * FROM " + history_rows(
    USERS, "(FROM dim_user UNION ALL BY NAME FROM dim_user_wide)", WIDE_USER_COLUMNS
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse as of 1 July, then with all data; report monthly plays from gold."""
    replay = Replay(spark, data_dir)
    for cutoff in (JULY, None):
        raise_failures(refresh_warehouse(replay.lake, replay.source(cutoff)))
    return monthly_by_genre_and_plan(replay.lake.gold_star())


_LOADED_TWICE_SQL = {table: f"""(
        SELECT * FROM {table.name}
        WHERE {table.sequence} IS NOT NULL AND arrived_at <= '2024-07-01' OR {table.sequence} > (
            SELECT coalesce(max({table.sequence}), '-infinity')
            FROM {table.name} WHERE arrived_at <= '2024-07-01'
        )
    )""" for table in STAR_TABLES}
MEDALLION_END_TO_END_SQL = f"""
SELECT cal_year, cal_month, genre, subscription_type, count(*) AS plays, {LISTEN_SECONDS}
FROM {current_rows(PLAYS, _LOADED_TWICE_SQL[PLAYS])} p
LEFT JOIN {current_rows(TRACKS, cleaned_tracks(_LOADED_TWICE_SQL[TRACKS]))} t USING (track_id)
LEFT JOIN {first_arrivals(ARTISTS, "artist_id", _LOADED_TWICE_SQL[ARTISTS])} a USING (artist_id)
LEFT JOIN {first_arrivals(USERS, "user_id", _LOADED_TWICE_SQL[USERS])} u USING (user_id)
LEFT JOIN {current_rows(DAYS, _LOADED_TWICE_SQL[DAYS])} d USING (date_key)
GROUP BY ALL
"""


def medallion_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse twice with full history and count plays per user and artist version."""
    replay = Replay(spark, data_dir)
    for cutoff in (JULY, None):
        raise_failures(
            refresh_warehouse(replay.lake, replay.source(cutoff), keep_changes=True)
        )
    return plays_per_version(replay.lake.gold_star())


_FULL_HISTORY_SQL = {
    t: history_rows(t, first_arrivals(t, f"{t.key}, updated_at", _LOADED_TWICE_SQL[t]))
    for t in (USERS, ARTISTS)
}
_VALID_AT_PLAY_TIME_SQL = "stream_timestamp >= v.start_date AND stream_timestamp < coalesce(v.end_date, 'infinity')"
MEDALLION_FULL_HISTORY_SQL = f"""
WITH plays AS (
    SELECT stream_id, stream_timestamp, user_id, artist_id
    FROM {current_rows(PLAYS, _LOADED_TWICE_SQL[PLAYS])} p
    LEFT JOIN {history_rows(TRACKS, cleaned_tracks(_LOADED_TWICE_SQL[TRACKS]))} v
        ON p.track_id = v.track_id AND {_VALID_AT_PLAY_TIME_SQL}
)
SELECT 'dim_user' AS table_name, v.user_id AS key_id, start_date, end_date,
    user_name AS display_name, country, subscription_type, NULL::VARCHAR AS genre,
    count(stream_id) AS plays
FROM {cleaned_users(_FULL_HISTORY_SQL[USERS])} v
LEFT JOIN plays p ON p.user_id = v.user_id AND {_VALID_AT_PLAY_TIME_SQL} GROUP BY ALL
UNION ALL
SELECT 'dim_artist', v.artist_id, start_date, end_date, artist_name, country, NULL, genre,
    count(stream_id)
FROM {_FULL_HISTORY_SQL[ARTISTS]} v
LEFT JOIN plays p ON p.artist_id = v.artist_id AND {_VALID_AT_PLAY_TIME_SQL} GROUP BY ALL
"""
