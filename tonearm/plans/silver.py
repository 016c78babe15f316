"""Bronze-to-silver streaming jobs: cleaning, deduplication and schema drift handling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tonearm.functions.times import moment
from tonearm.operators.conform import RESCUED_COLUMNS, RESCUED_DATA
from tonearm.operators.frames import union_with_label
from tonearm.operators.versions import earliest
from tonearm.plans.replay import JULY, Replay
from tonearm.plans.sql import (
    WIDE_USER_COLUMNS,
    cleaned_tracks,
    cleaned_users,
    first_arrivals,
    union_for_tables,
    cast_drifted_columns,
)
from tonearm.reports.audits import schema_drift
from tonearm.reports.views import business_view
from tonearm.session import parallel_map, summary_frame
from tonearm.sources.records import RecordLog
from tonearm.sources.schemas import TrackedFolder
from tonearm.star import (
    ARRIVED_AT,
    ARTISTS,
    DAYS,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    FeedStar,
    StarTable,
)
from tonearm.streaming.silver import SchemaDriftPolicy, SilverSpec, refresh_silver
from tonearm.warehouse import clean_tracks, clean_users, build_silver_spec


def _stream_in_two_runs(
    spark: SparkSession, data_dir: str, table: StarTable, keep_changes: bool = False
) -> DataFrame:
    """Return a feed's silver table after two runs split at 1 July and a third with no new data."""
    replay = Replay(spark, data_dir)
    spec = build_silver_spec(table, keep_changes)
    for _ in replay.deliver(replay.lake.bronze, [table], JULY):
        refresh_silver(replay.lake, [spec])
    refresh_silver(replay.lake, [spec])
    return spark.table(replay.lake.silver_name(table.name))


def _stream_across_schema_change(
    replay: Replay, spec: SilverSpec, drifted_table: str
) -> DataFrame:
    """Stream a feed, then ``drifted_table``, through one bronze folder; return the silver table."""
    lake = replay.lake
    batches = [replay.table(spec.name), replay.table(drifted_table)]
    for _ in replay.land({lake.bronze(spec.name): batches}):
        refresh_silver(lake, [spec])
    return lake.spark.table(lake.silver_name(spec.name))


def silver_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver users, keeping the first arrival per ID and uppercasing names."""
    return _stream_in_two_runs(spark, data_dir, USERS)


SILVER_DIM_USER_SQL = f"SELECT * FROM {cleaned_users(first_arrivals(USERS, 'user_id'))}"


def silver_dedup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver users, deduplicating on ID and update time to retain every version."""
    return _stream_in_two_runs(spark, data_dir, USERS, keep_changes=True)


SILVER_DEDUP_VERSIONS_SQL = (
    f"SELECT * FROM {cleaned_users(first_arrivals(USERS, 'user_id, updated_at'))}"
)


def silver_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver artists, keeping the first arrival per ID."""
    return _stream_in_two_runs(spark, data_dir, ARTISTS)


SILVER_DIM_ARTIST_SQL = f"SELECT * FROM {first_arrivals(ARTISTS, 'artist_id')}"


def silver_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver tracks: keep all rows, replace title hyphens with spaces, add a duration band."""
    return _stream_in_two_runs(spark, data_dir, TRACKS)


SILVER_DIM_TRACK_SQL = f"SELECT * FROM {cleaned_tracks('dim_track')}"


def silver_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver date dimension, writing every bronze row exactly once."""
    return _stream_in_two_runs(spark, data_dir, DAYS)


SILVER_DIM_DATE_SQL = "SELECT * FROM dim_date"


def silver_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver plays, writing every bronze row exactly once across stream restarts."""
    return _stream_in_two_runs(spark, data_dir, PLAYS)


SILVER_FACT_STREAM_SQL = "SELECT * FROM fact_stream"


def silver_plain_source(
    spark: SparkSession, data_dir: str, key: str = "event_id", order_col: str = "ts"
) -> DataFrame:
    """Deduplicate events with no arrival column into silver: rows before 16 January, then all."""
    replay = Replay(spark, data_dir)
    spec = SilverSpec("events", identity=(key,), order=order_col)
    events_df = replay.table(spec.name)
    initial_df = events_df.filter(events_df[order_col] < moment(datetime(2024, 1, 16)))
    for _ in replay.land({replay.lake.bronze(spec.name): [initial_df, events_df]}):
        refresh_silver(replay.lake, [spec])
    return spark.table(replay.lake.silver_name(spec.name))


SILVER_PLAIN_SOURCE_SQL = """
SELECT * FROM events QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY coalesce(ts >= '2024-01-16', true), ts NULLS FIRST, user_id NULLS FIRST,
        event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST
)
"""


def silver_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five silver tables three times and report the rows read and written per run."""
    replay = Replay(spark, data_dir)
    lake = replay.lake
    specs = [build_silver_spec(table) for table in STAR_TABLES]

    def refresh(run_no: int) -> list[tuple]:
        runs = refresh_silver(lake, specs)
        row_counts = parallel_map(
            spark, lambda r: spark.table(lake.silver_name(r.table)).count(), runs
        )
        return [
            (run.table, run_no, run.rows_read, run.rows_written, row_count)
            for run, row_count in zip(runs, row_counts, strict=True)
        ]

    run_metrics = [
        row
        for n in replay.deliver(lake.bronze, STAR_TABLES, JULY)
        for row in refresh(n)
    ]
    return summary_frame(
        spark,
        run_metrics + refresh(3),
        "table_name string, run_no int, rows_read bigint, rows_written bigint, total_rows bigint",
    )


_SILVER_RUNS_SQL = """
WITH arrivals AS (SELECT {key} AS id, 1 + (arrived_at > '2024-07-01')::INT AS run FROM {name}),
written AS (
    SELECT run FROM arrivals
    QUALIFY '{name}' NOT IN ('dim_user', 'dim_artist')
        OR row_number() OVER (PARTITION BY id ORDER BY run) = 1
)
SELECT '{name}' AS table_name, n::INT AS run_no,
    (SELECT count(*) FROM arrivals WHERE run = n) AS rows_read,
    (SELECT count(*) FROM written WHERE run = n) AS rows_written,
    (SELECT count(*) FROM written WHERE run <= n) AS total_rows
FROM range(1, 4) runs(n)
"""
SILVER_REFRESH_ALL_SQL = union_for_tables(STAR_TABLES, _SILVER_RUNS_SQL)


def silver_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every play row with the silver user and track names."""
    feeds = FeedStar.in_folder(spark, data_dir)
    users_df = clean_users(earliest(feeds.feed(USERS), [USERS.key], ARRIVED_AT))
    return business_view(
        spark, feeds.feed(PLAYS), users_df, clean_tracks(feeds.feed(TRACKS))
    )


SILVER_STAR_VIEW_SQL = f"""
SELECT p.stream_id, p.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name
FROM fact_stream p
LEFT JOIN ({SILVER_DIM_USER_SQL}) u ON p.user_id = u.user_id
LEFT JOIN ({SILVER_DIM_TRACK_SQL}) t ON p.track_id = t.track_id
"""


def schema_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial user and track schemas, then report schema drift in later files."""
    replay = Replay(spark, data_dir)
    folders = {
        "users": ("dim_user", "dim_user_wide"),
        "tracks": ("dim_track", "dim_track_drift"),
    }

    def detect_drift(name: str) -> DataFrame:
        bronze = replay.lake.bronze(name)
        tracked_folder = TrackedFolder(
            bronze.folder, RecordLog(bronze.folder / "_schema")
        )
        for _ in replay.land(
            {bronze: [replay.table(table) for table in folders[name]]}
        ):
            tracked_folder.first_schema()
        return schema_drift(tracked_folder)

    return union_with_label(
        "folder",
        dict(zip(folders, parallel_map(spark, detect_drift, folders), strict=True)),
    )


_COLUMN_COUNTS_SQL = """(
    SELECT column_name, filled, CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS type
    FROM (DESCRIBE {0})
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE filled
    ) USING (column_name)
)"""
SCHEMA_TRACKING_SQL = " UNION ALL ".join(
    f"""
    SELECT '{folder}' AS folder, column_name, s.type AS stored_type, i.type AS incoming_type,
        CASE WHEN s.type IS NULL THEN 'added' WHEN i.type IS NULL THEN 'missing'
             WHEN s.type = i.type THEN 'same' ELSE 'retyped' END AS change_kind,
        coalesce(s.filled, 0) AS stored_values, coalesce(i.filled, 0) AS incoming_values
    FROM {_COLUMN_COUNTS_SQL.format(baseline_table)} s
    FULL JOIN {_COLUMN_COUNTS_SQL.format(drifted_table)} i USING (column_name)
    """
    for folder, baseline_table, drifted_table in (
        ("users", "dim_user", "dim_user_wide"),
        ("tracks", "dim_track", "dim_track_drift"),
    )
)


def schema_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver users, evolving the schema when the source adds two columns between runs."""
    return _stream_across_schema_change(
        Replay(spark, data_dir), build_silver_spec(USERS), "dim_user_wide"
    )


_NARROW_THEN_NEW_USERS_SQL = """(
    SELECT * FROM dim_user
    UNION ALL BY NAME
    SELECT * FROM dim_user_wide w ANTI JOIN dim_user u ON w.user_id IS NOT DISTINCT FROM u.user_id
)"""
SCHEMA_ADD_COLUMNS_SQL = "SELECT * FROM " + cleaned_users(
    first_arrivals(USERS, "user_id", _NARROW_THEN_NEW_USERS_SQL, WIDE_USER_COLUMNS)
)


def schema_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver tracks across source type changes, saving mismatched values as rescued data."""
    spec = SilverSpec(TRACKS.name, on_drift=SchemaDriftPolicy.RESCUE)
    return _stream_across_schema_change(
        Replay(spark, data_dir), spec, "dim_track_drift"
    )


_STRICT_DRIFT_SQL = cast_drifted_columns(r"([+-]?\d+)")
SCHEMA_RESCUE_SQL = f"""
WITH drifted AS (
    SELECT *, json_merge_patch('{{}}', json_object(
        'artist_id', CASE WHEN new_artist_id IS NULL THEN artist_id END,
        'duration_sec', CASE WHEN new_duration_sec IS NULL THEN duration_sec END,
        'is_explicit', is_explicit,
        'label_name', label_name,
        'release_date', CASE WHEN new_release_date IS NULL THEN release_date END,
        'updated_at', CASE WHEN new_updated_at IS NULL THEN updated_at END
    )) AS rescued
    FROM {_STRICT_DRIFT_SQL}
)
SELECT *, NULL::VARCHAR AS rescued_columns, NULL::VARCHAR AS rescued_data FROM dim_track
UNION ALL
SELECT track_id, new_updated_at, arrived_at, track_name, new_artist_id, new_duration_sec,
    new_release_date, nullif(array_to_string(json_keys(rescued), ','), ''),
    nullif(rescued::VARCHAR, '{{}}')
FROM drifted
"""


def schema_add_and_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver tracks, adding new source columns and rescuing values that fail to cast."""
    spec = SilverSpec(TRACKS.name, on_drift=SchemaDriftPolicy.ADD_AND_RESCUE)
    df = _stream_across_schema_change(Replay(spark, data_dir), spec, "dim_track_drift")
    rescue_cols = [RESCUED_COLUMNS, RESCUED_DATA]
    return df.select(*df.drop(*rescue_cols).columns, *rescue_cols)


SCHEMA_ADD_AND_RESCUE_SQL = f"""
SELECT * EXCLUDE (rescued_columns, rescued_data, unfit),
    (r.rescued_data ->> 'is_explicit')::BOOLEAN AS is_explicit,
    r.rescued_data ->> 'label_name' AS label_name,
    nullif(array_to_string(json_keys(unfit), ','), '') AS rescued_columns,
    nullif(unfit::VARCHAR, '{{}}') AS rescued_data
FROM (
    SELECT *, json_merge_patch(
        coalesce(rescued_data, '{{}}'), '{{"is_explicit": null, "label_name": null}}'
    ) AS unfit
    FROM ({SCHEMA_RESCUE_SQL})
) r
"""
