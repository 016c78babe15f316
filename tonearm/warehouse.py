"""Music warehouse table specs, cleaning rules and end-to-end refresh pipeline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import duration_flag
from tonearm.ingest.loader import LoadResult, LoadSpec, load_all
from tonearm.lake import Lake
from tonearm.operators.expectations import Rules
from tonearm.sources.systems import SourceSystem, SourceTable
from tonearm.star import ARTISTS, DAYS, PLAYS, STAR_TABLES, TRACKS, USERS, StarTable
from tonearm.streaming.gold import GoldJob, GoldSpec, ScdType, refresh_gold
from tonearm.streaming.job import JobChain, Mode
from tonearm.streaming.silver import SilverSpec, refresh_silver, create_silver_job

SOURCE_SCHEMA = "music"


def clean_users(users: DataFrame) -> DataFrame:
    """Convert user names to uppercase using full Unicode case mapping."""
    return users.withColumn("user_name", F.upper("user_name"))


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Replace hyphens in track names with spaces and add the ``duration_flag`` category."""
    return tracks.withColumns(
        {
            "track_name": F.replace("track_name", F.lit("-"), F.lit(" ")),
            "duration_flag": duration_flag(F.col("duration_sec")),
        }
    )


def build_source_table(table: StarTable, schema: str = SOURCE_SCHEMA) -> SourceTable:
    """Build the source table definition, using the sequence column for incremental loads."""
    return SourceTable(schema, table.name, table.sequence)


def build_silver_spec(table: StarTable, keep_changes: bool = False) -> SilverSpec:
    """Build the silver spec for ``table``.

    Users and artists are deduplicated to the first row per key, so later updates never reach
    gold. With ``keep_changes``, only rows with the same key and sequence value are deduplicated.
    """
    dedup_cols = ()
    if table in (USERS, ARTISTS):
        dedup_cols = (table.key, table.sequence) if keep_changes else (table.key,)
    return SilverSpec(
        table.name, {USERS: clean_users, TRACKS: clean_tracks}.get(table), dedup_cols
    )


def _gold(table: StarTable, scd_type: ScdType, expectations: Rules) -> GoldSpec:
    return GoldSpec(table.name, (table.key,), table.sequence, scd_type, expectations)


GOLD_SPECS = {
    PLAYS: _gold(PLAYS, ScdType.LATEST_ONLY, {}),
    USERS: _gold(USERS, ScdType.ALL_VERSIONS, {"has_id": "user_id IS NOT NULL"}),
    ARTISTS: _gold(ARTISTS, ScdType.ALL_VERSIONS, {"has_id": "artist_id IS NOT NULL"}),
    TRACKS: _gold(TRACKS, ScdType.ALL_VERSIONS, {}),
    DAYS: _gold(DAYS, ScdType.ALL_VERSIONS, {}),
}


def refresh_warehouse(
    lake: Lake,
    source: SourceSystem,
    schema: str = SOURCE_SCHEMA,
    keep_changes: bool = False,
) -> list[LoadResult]:
    """Incrementally load ``source`` through the bronze, silver and gold layers.

    Each layer resumes from its persisted state, so the call is safe to retry after any failure.
    """
    load_results = load_all(
        lake, source, [LoadSpec(build_source_table(t, schema)) for t in STAR_TABLES]
    )
    refresh_silver(
        lake, [build_silver_spec(table, keep_changes) for table in STAR_TABLES]
    )
    refresh_gold(lake, list(GOLD_SPECS.values()))
    return load_results


def build_bronze_to_gold_chain(
    lake: Lake,
    tables: tuple[StarTable, ...],
    mode: Mode,
    interval: timedelta = timedelta(seconds=30),
    keep_changes: bool = False,
) -> JobChain:
    """Build a chain of silver and gold jobs for ``tables``, to run on demand or continuously."""
    silver_jobs = [
        create_silver_job(lake, build_silver_spec(table, keep_changes))
        for table in tables
    ]
    gold_jobs = [GoldJob(lake, GOLD_SPECS[table]) for table in tables]
    return JobChain([*silver_jobs, *gold_jobs], mode, interval)
