"""Source systems from which incremental loads extract changed rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonearm.functions.casts import TIME_TYPES
from tonearm.functions.names import column, validate_identifier
from tonearm.functions.times import moment
from tonearm.sources.scans import filter_with_file_skipping

Watermark = datetime | int
"""A change column value: a timestamp or an increasing sequence number."""

Span = timedelta | int
"""The difference between two watermarks."""


def watermark_literal(watermark: Watermark) -> Column:
    return (
        moment(watermark)
        if isinstance(watermark, datetime)
        else F.lit(watermark).cast("long")
    )


def cast_to_watermark(df: DataFrame, column_name: str) -> Column:
    """Cast the change column to long or timestamp_ntz; raise ``TypeError`` if unsupported."""
    data_type = df.select(column(column_name)).schema[0].dataType
    if not isinstance(data_type, (IntegralType, *TIME_TYPES)):
        raise TypeError(
            f"change column {column_name} holds {data_type.simpleString()}, not times or integers"
        )
    return column(column_name).cast(
        "long" if isinstance(data_type, IntegralType) else "timestamp_ntz"
    )


def shift_watermark(watermark: Watermark, offset: Span) -> Watermark | None:
    """Add ``offset`` to ``watermark``, returning None (unbounded) on overflow."""
    try:
        shifted = watermark + offset
    except OverflowError:
        return None
    return (
        shifted
        if isinstance(shifted, datetime) or -(2**63) <= shifted < 2**63
        else None
    )


def increment_watermark(watermark: Watermark) -> Watermark | None:
    return shift_watermark(
        watermark, timedelta.resolution if isinstance(watermark, datetime) else 1
    )


@dataclass(frozen=True)
class SourceTable:
    """A source table and the date, timestamp or integer column that orders its changes."""

    schema: str
    name: str
    change_column: str


@dataclass(frozen=True)
class ChangeWindow:
    """A watermark range from ``start`` (exclusive unless ``inclusive``) to ``end`` (exclusive)."""

    start: Watermark | None = None
    end: Watermark | None = None
    inclusive: bool = False

    def holds(self, change_column: Column) -> Column:
        """Build the filter for this window, leaving the column uncast for predicate pushdown."""
        condition = change_column.isNotNull()
        if self.start is not None:
            start = watermark_literal(self.start)
            condition &= (
                change_column >= start if self.inclusive else change_column > start
            )
        if self.end is not None:
            condition &= change_column < watermark_literal(self.end)
        return condition


class SourceSystem(ABC):
    """Base class for sources that can extract a table's changed rows for a given window."""

    # Whether narrow range scans are cheap, e.g. with an index on the change column.
    can_seek = False

    @abstractmethod
    def extract(self, table: SourceTable, window: ChangeWindow) -> DataFrame:
        """Return all columns of the rows that changed within ``window``."""

    def first_change(
        self, table: SourceTable, window: ChangeWindow
    ) -> Watermark | None:
        """Return the minimum change column value in ``window``, or None if no rows match."""
        df = self.extract(table, window)
        return df.agg(F.min(cast_to_watermark(df, table.change_column))).first()[0]


class ParquetExport(SourceSystem):
    """A source directory with one ``<table>.parquet`` per table. Schema names are ignored.

    ``change_columns``, if given, maps each available table to its change column. Requests for any
    other table or change column raise ``LookupError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        change_columns: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._change_columns = change_columns

    def extract(self, table: SourceTable, window: ChangeWindow) -> DataFrame:
        change_columns = self._change_columns
        if (
            change_columns is not None
            and change_columns.get(table.name) != table.change_column
        ):
            raise LookupError(
                f"no table {table.name} with change column {table.change_column}"
            )
        df = self._spark.read.parquet(
            f"{self._folder}/{validate_identifier(table.name)}.parquet"
        )
        condition = window.holds(column(table.change_column))
        return (
            df.filter(condition)
            if window.start is None
            else filter_with_file_skipping(df, condition)
        )
