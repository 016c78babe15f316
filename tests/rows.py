"""Test row builders for the star schema. Timestamps are given as days of January 2024."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tonearm.session import summary_frame
from tonearm.sources.append_table import AppendTable
from tonearm.sources.versioned_table import Version
from tonearm.star import StarTable


def day(day_number: float | None) -> datetime | None:
    return (
        None
        if day_number is None
        else datetime(2023, 12, 31) + timedelta(days=day_number)
    )


def play(key, time, arrived=None, user=1, track=1, seconds=60, device="TV") -> tuple:
    return (key, day(time), day(arrived or time or 1), user, track, 1, seconds, device)


def user(key, time, arrived=None, name="ann", country="DE", plan="Free") -> tuple:
    return (key, day(time), day(arrived or time or 1), name, None, country, plan)


def artist(key, time, arrived=None, name="The Band", genre="Pop") -> tuple:
    return (key, day(time), day(arrived or time or 1), name, genre, "DE")


def track(key, time, arrived=None, name="Song", artist=1, seconds=200) -> tuple:
    return (
        key,
        day(time),
        day(arrived or time or 1),
        name,
        artist,
        seconds,
        date(2020, 1, 1),
    )


def frame(spark: SparkSession, schema: StarTable | str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from ``rows`` using a star table's schema or a DDL string."""
    return summary_frame(spark, rows, schema if isinstance(schema, str) else schema.ddl)


def land(target: AppendTable, schema: StarTable | str, *rows: tuple) -> None:
    """Append ``rows`` to a bronze or silver table as a new single-file batch."""
    batch_id = f"{len(target.batches()):010d}"
    target.append(frame(target.folder.spark, schema, *rows).coalesce(1), batch_id)


def rows_written(version: Version) -> int:
    """Count the rows in all files written for this version of a gold table."""
    files = Path(version.table.folder.path).glob(f"v{version.number}_*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)
