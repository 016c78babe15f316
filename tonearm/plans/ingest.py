"""Source-to-bronze jobs: incremental loads, backfills, crash recovery and late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.ingest.loader import (
    LoadResult,
    LoadSpec,
    TableLoader,
    listed_loads,
    load_all,
    load_table,
)
from tonearm.ingest.marks import Marks
from tonearm.operators.conform import conform_to_schema
from tonearm.plans.replay import APRIL, JULY, OCTOBER, Replay, with_run_numbers
from tonearm.plans.sql import union_for_tables, cast_drifted_columns
from tonearm.reports.audits import missed_rows
from tonearm.session import summary_frame
from tonearm.sources.systems import ParquetExport, SourceTable, watermark_literal
from tonearm.star import (
    ARRIVED_AT,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    FeedStar,
    StarTable,
)
from tonearm.streaming.silver import SilverSpec, refresh_silver
from tonearm.warehouse import SOURCE_SCHEMA, build_source_table

TYPED_TRACK_DDL = (
    "track_id bigint, updated_at timestamp_ntz, arrived_at timestamp_ntz, track_name varchar(200),"
    " artist_id bigint, duration_sec int, release_date date, is_explicit boolean, label_name string"
)

_FIRST_RUN_SQL = (
    "(1 + (arrived_at > '2024-04-01')::INT + (arrived_at > '2024-10-01')::INT)"
)


def _read_bronze_by_run(
    replay: Replay,
    table: StarTable,
    runs: list[LoadResult],
    mark_type: str = "timestamp_ntz",
) -> DataFrame:
    """Read all bronze rows, adding each row's ``run_no`` and the current watermark as ``mark``."""
    run_no_by_batch = {
        run.batch: run_no for run_no, run in enumerate(runs, 1) if run.batch
    }
    bronze_df = with_run_numbers(
        replay.lake.bronze(table.name), StructType.fromDDL(table.ddl), run_no_by_batch
    )
    watermark = Marks(replay.lake, table.name).current()
    watermark_col = F.lit(None) if watermark is None else watermark_literal(watermark)
    return bronze_df.withColumn("mark", watermark_col.cast(mark_type))


def ingest_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays twice from a 1 April 2024 watermark; return bronze with the final watermark."""
    replay = Replay(spark, data_dir)
    Marks(replay.lake, PLAYS.name).take_over(APRIL.isoformat())
    runs = [
        load_table(
            replay.lake, replay.source(), SOURCE_SCHEMA, PLAYS.name, PLAYS.sequence
        )
        for _ in range(2)
    ]
    return _read_bronze_by_run(replay, PLAYS, runs).drop("run_no")


INGEST_TABLE_INCREMENTAL_SQL = """
SELECT *, max(stream_timestamp) OVER () AS mark
FROM fact_stream WHERE stream_timestamp > '2024-04-01'
"""


def ingest_integer_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays three times with their ID as the watermark column; return bronze rows by run."""
    replay = Replay(spark, data_dir)
    runs = [
        load_table(
            replay.lake, replay.source(cutoff), SOURCE_SCHEMA, PLAYS.name, PLAYS.key
        )
        for cutoff in (JULY, None, None)
    ]
    return _read_bronze_by_run(replay, PLAYS, runs, mark_type="long")


INGEST_INTEGER_MARK_SQL = """
WITH first_run AS (SELECT * FROM fact_stream WHERE arrived_at <= '2024-07-01')
SELECT *, max(stream_id) OVER () AS mark FROM (
    SELECT *, 1 AS run_no FROM first_run
    UNION ALL
    SELECT *, 2 FROM fact_stream
    WHERE coalesce(stream_id > (SELECT max(stream_id) FROM first_run), true)
)
"""


def ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each load listed in ``load_control`` from its own watermark and report the results."""
    replay = Replay(spark, data_dir)
    cdc_columns = {table.name: table.sequence for table in STAR_TABLES}
    specs = listed_loads(replay.table("load_control"))
    results = load_all(replay.lake, ParquetExport(spark, data_dir, cdc_columns), specs)
    return summary_frame(
        spark,
        ((r.table, r.status, r.rows_copied, r.old_mark, r.new_mark) for r in results),
        "table_name string, status string, rows_copied bigint,"
        " old_mark timestamp_ntz, new_mark timestamp_ntz",
    )


INGEST_ALL_TABLES_SQL = rf"""
WITH offered AS ({union_for_tables(STAR_TABLES, "SELECT '{name}' AS table_name, '{time}' AS expected")}),
changes AS (
    {union_for_tables(STAR_TABLES, "SELECT '{name}' AS source, {time}::TIMESTAMP AS changed FROM {name}")}
),
texts AS (
    SELECT *, coalesce(nullif(from_date, ''), nullif(cdc, '')) AS text
    FROM load_control LEFT JOIN offered USING (table_name)
),
marks AS (
    SELECT *, CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
        text, '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?'
    ) THEN TRY_CAST(text AS TIMESTAMP) END AS mark,
    coalesce(cdc_col = expected AND (text IS NULL OR mark IS NOT NULL), false) AS runs
    FROM texts
)
SELECT table_name,
    CASE WHEN NOT runs THEN 'failed' WHEN count(changed) > 0 THEN 'loaded' ELSE 'empty' END
        AS status,
    count(changed) AS rows_copied, CASE WHEN runs THEN mark END AS old_mark,
    max(changed) AS new_mark
FROM marks
LEFT JOIN changes ON runs AND source = table_name AND changed > coalesce(mark, '-infinity')
GROUP BY table_name, runs, mark
"""


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tracks, backfill from 1 July 2024, then load incrementally; return bronze by run."""
    replay = Replay(spark, data_dir)
    runs = [
        load_table(
            replay.lake,
            replay.source(),
            SOURCE_SCHEMA,
            TRACKS.name,
            TRACKS.sequence,
            from_date,
        )
        for from_date in ("", "2024-07-01", "")
    ]
    return _read_bronze_by_run(replay, TRACKS, runs).drop("mark")


INGEST_BACKFILL_SQL = """
SELECT *, 1 AS run_no FROM dim_track WHERE updated_at IS NOT NULL
UNION ALL
SELECT *, 2 FROM dim_track WHERE updated_at > '2024-07-01'
"""


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays and users four times as the source grows and report each run's watermarks."""
    replay = Replay(spark, data_dir)
    specs = [LoadSpec(build_source_table(table)) for table in (PLAYS, USERS)]
    run_log = [
        (r.table, run_no, r.status, r.rows_copied, r.old_mark, r.new_mark or r.old_mark)
        for run_no, cutoff in enumerate((APRIL, OCTOBER, None, None), 1)
        for r in load_all(replay.lake, replay.source(cutoff), specs)
    ]
    return summary_frame(
        spark,
        run_log,
        "table_name string, run_no int, status string, rows_copied bigint,"
        " old_mark timestamp_ntz, new_mark timestamp_ntz",
    )


INGEST_SCHEDULED_RUNS_SQL = union_for_tables(
    (PLAYS, USERS),
    f"""
    WITH changes AS (SELECT {{time}} AS changed, {_FIRST_RUN_SQL} AS seen FROM {{name}}),
    marks AS (
        SELECT run_no::INT AS run_no,
            (SELECT max(changed) FROM changes WHERE seen < run_no) AS old_mark,
            (SELECT max(changed) FROM changes WHERE seen <= run_no) AS new_mark
        FROM range(1, 5) runs(run_no)
    )
    SELECT '{{name}}' AS table_name, run_no, if(count(changed) > 0, 'loaded', 'empty') AS status,
        count(changed) AS rows_copied, old_mark, new_mark
    FROM marks LEFT JOIN changes ON seen <= run_no AND changed > coalesce(old_mark, '-infinity')
    GROUP BY run_no, old_mark, new_mark
    """,
)


def ingest_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the second load of plays before its watermark commit, retry, and return bronze."""
    replay = Replay(spark, data_dir)
    spec = LoadSpec(build_source_table(PLAYS))
    first_run = TableLoader(replay.lake, replay.source(JULY), spec).run()
    interrupted_run = TableLoader(replay.lake, replay.source(), spec).copy()
    TableLoader(replay.lake, replay.source(), spec).run()
    return _read_bronze_by_run(replay, PLAYS, [first_run, interrupted_run])


INGEST_CRASH_RECOVERY_SQL = """
WITH first_run AS (
    SELECT * FROM fact_stream WHERE arrived_at <= '2024-07-01' AND stream_timestamp IS NOT NULL
)
SELECT *, max(stream_timestamp) OVER () AS mark FROM (
    SELECT *, 1 AS run_no FROM first_run
    UNION ALL
    SELECT *, 2 FROM fact_stream
    WHERE stream_timestamp > (SELECT coalesce(max(stream_timestamp), '-infinity') FROM first_run)
)
"""


def ingest_overlap_load(
    spark: SparkSession, data_dir: str, overlap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Load plays three times with a lookback window and return the deduplicated silver rows."""
    replay = Replay(spark, data_dir)
    spec = LoadSpec(build_source_table(PLAYS), overlap=overlap)
    dedup_spec = SilverSpec(
        PLAYS.name, identity=tuple(PLAYS.columns), identity_time=PLAYS.sequence
    )
    silver = replay.lake.silver(PLAYS.name)
    run_no_by_batch = {}
    for run_no, cutoff in enumerate((APRIL, OCTOBER, None), 1):
        TableLoader(replay.lake, replay.source(cutoff), spec).run()
        refresh_silver(replay.lake, [dedup_spec])
        run_no_by_batch = dict.fromkeys(silver.batches(), run_no) | run_no_by_batch
    silver_df = with_run_numbers(silver, StructType.fromDDL(PLAYS.ddl), run_no_by_batch)
    return silver_df.withColumnRenamed("run_no", "first_run")


INGEST_OVERLAP_LOAD_SQL = f"""
WITH plays AS (SELECT DISTINCT *, {_FIRST_RUN_SQL} AS first_run FROM fact_stream)
SELECT * FROM plays p
WHERE stream_timestamp >= (
    SELECT coalesce(max(stream_timestamp) - INTERVAL 7 DAY, '-infinity')
    FROM plays WHERE first_run < p.first_run
)
"""


def ingest_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plays missed by strict watermark loads, with the reason for each.

    The loads run on 1 April, on 1 October and after all data has arrived.
    """
    return missed_rows(FeedStar.in_folder(spark, data_dir), PLAYS, (APRIL, OCTOBER))


INGEST_MISSED_ROWS_SQL = f"""
WITH plays AS (
    SELECT stream_id, stream_timestamp, arrived_at, {_FIRST_RUN_SQL} AS run_no FROM fact_stream
),
marked AS (
    SELECT *, (SELECT max(stream_timestamp) FROM plays WHERE run_no < p.run_no) AS mark FROM plays p
)
SELECT *, CASE WHEN stream_timestamp IS NULL THEN 'no_time'
               WHEN stream_timestamp = mark THEN 'at_mark' ELSE 'before_mark' END AS reason
FROM marked WHERE stream_timestamp IS NULL OR stream_timestamp <= mark
"""


def ingest_repair_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays three times, recovering late-arriving rows in the last run, and return bronze."""
    replay = Replay(spark, data_dir)
    table = build_source_table(PLAYS)
    runs = [
        TableLoader(
            replay.lake, replay.source(cutoff), LoadSpec(table, repair=cutoff is None)
        ).run()
        for cutoff in (APRIL, OCTOBER, None)
    ]
    return _read_bronze_by_run(replay, PLAYS, runs).drop("mark")


INGEST_REPAIR_LATE_ROWS_SQL = f"""
WITH plays AS (SELECT *, {_FIRST_RUN_SQL} AS seen FROM fact_stream WHERE stream_timestamp NOTNULL)
SELECT * EXCLUDE (seen),
    if(stream_timestamp <= (SELECT max(stream_timestamp) FROM plays WHERE seen < p.seen), 3, seen)
        AS run_no
FROM plays p
"""


def ingest_catch_up(
    spark: SparkSession, data_dir: str, window_size: timedelta = timedelta(days=90)
) -> DataFrame:
    """Load the backlog of plays in windows of ``window_size`` and return one row per load."""
    replay = Replay(spark, data_dir)
    runs = TableLoader(
        replay.lake, replay.source(), LoadSpec(build_source_table(PLAYS))
    ).catch_up(window_size)
    return summary_frame(
        spark,
        (
            (n, run.window.start, run.new_mark, run.rows_copied)
            for n, run in enumerate(runs, 1)
        ),
        "round_no int, window_start timestamp_ntz, new_mark timestamp_ntz, rows_copied bigint",
    )


INGEST_CATCH_UP_SQL = """
WITH RECURSIVE windows AS (
    SELECT 1 AS round_no, min(stream_timestamp) AS window_start FROM fact_stream
    UNION ALL
    SELECT round_no + 1, (
        SELECT min(stream_timestamp) FROM fact_stream
        WHERE stream_timestamp >= window_start + INTERVAL 90 DAY
    )
    FROM windows WHERE window_start IS NOT NULL
)
SELECT round_no, window_start, max(stream_timestamp) AS new_mark, count(*) AS rows_copied
FROM windows JOIN fact_stream
    ON stream_timestamp >= window_start AND stream_timestamp < window_start + INTERVAL 90 DAY
GROUP BY round_no, window_start
"""


def _load_typed_tracks(replay: Replay, allow_truncation: bool) -> DataFrame:
    table = SourceTable(SOURCE_SCHEMA, "dim_track_drift", ARRIVED_AT)
    target_schema = StructType.fromDDL(TYPED_TRACK_DDL)
    spec = LoadSpec(
        table, target_schema=target_schema, allow_truncation=allow_truncation
    )
    if not TableLoader(replay.lake, replay.source(), spec).run().rows_copied:
        return conform_to_schema(
            replay.table(table.name), target_schema, allow_truncation
        )
    return replay.lake.bronze(table.name).read()


_TYPED_TRACKS_SQL = """
SELECT track_id, new_updated_at AS updated_at, arrived_at, new_track_name AS track_name,
    new_artist_id AS artist_id, new_duration_sec AS duration_sec, new_release_date AS release_date,
    is_explicit, label_name,
    (d.updated_at IS NOT NULL AND new_updated_at IS NULL)::INT
    + (d.track_name IS NOT NULL AND new_track_name IS NULL)::INT
    + (d.artist_id IS NOT NULL AND new_artist_id IS NULL)::INT
    + (d.duration_sec IS NOT NULL AND new_duration_sec IS NULL)::INT
    + (d.release_date IS NOT NULL AND new_release_date IS NULL)::INT AS failed_values
FROM (SELECT *, {title} AS new_track_name FROM {typed}) d
"""


def ingest_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tracks into bronze, casting strings to the target schema and counting failed casts."""
    return _load_typed_tracks(Replay(spark, data_dir), allow_truncation=True)


INGEST_CONFORM_TYPES_SQL = _TYPED_TRACKS_SQL.format(
    title="left(track_name, 200)", typed=cast_drifted_columns(r"([+-]?\d+)(?:\.\d+)?")
)


def ingest_conform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed tracks without truncation; fractions and overlong titles count as failed casts."""
    return _load_typed_tracks(Replay(spark, data_dir), allow_truncation=False)


INGEST_CONFORM_STRICT_SQL = _TYPED_TRACKS_SQL.format(
    title="if(length(track_name) <= 200, track_name, NULL)",
    typed=cast_drifted_columns(r"([+-]?\d+)"),
)
