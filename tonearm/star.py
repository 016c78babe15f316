"""The five tables of the music-streaming star schema and the read interface used by reports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import moment
from tonearm.operators.frames import union_with_label
from tonearm.operators.joins import FactJoiner
from tonearm.operators.partitions import choose_num_partitions
from tonearm.operators.versions import (
    END_DATE,
    START_DATE,
    prune_trailing_columns,
    all_not_null,
    history,
    latest_repartitioned,
)
from tonearm.session import fits_size_limit
from tonearm.settings import SKEW_CHECK_BYTES

ARRIVED_AT = "arrived_at"
"""Column holding the timestamp of the delivery in which a feed row arrived."""


@dataclass(frozen=True)
class StarTable:
    """A change feed definition. The first column is the key and the second is the change time."""

    name: str
    ddl: str

    @property
    def columns(self) -> list[str]:
        return [declaration.split()[0] for declaration in self.ddl.split(",")]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def sequence(self) -> str:
        return self.columns[1]


PLAYS = StarTable(
    "fact_stream",
    "stream_id bigint, stream_timestamp timestamp_ntz, arrived_at timestamp_ntz, user_id bigint,"
    " track_id bigint, date_key bigint, listen_duration int, device_type string",
)
USERS = StarTable(
    "dim_user",
    "user_id bigint, updated_at timestamp_ntz, arrived_at timestamp_ntz, user_name string,"
    " email string, country string, subscription_type string",
)
ARTISTS = StarTable(
    "dim_artist",
    "artist_id bigint, updated_at timestamp_ntz, arrived_at timestamp_ntz, artist_name string,"
    " genre string, country string",
)
TRACKS = StarTable(
    "dim_track",
    "track_id bigint, updated_at timestamp_ntz, arrived_at timestamp_ntz, track_name string,"
    " artist_id bigint, duration_sec int, release_date date",
)
DAYS = StarTable(
    "dim_date",
    "date_key bigint, cal_date date, arrived_at timestamp_ntz, cal_year int, cal_month int,"
    " weekday_name string",
)
STAR_TABLES = (PLAYS, USERS, ARTISTS, TRACKS, DAYS)
DIMENSIONS = (USERS, ARTISTS, TRACKS, DAYS)
NIGHTLY_FEEDS = (PLAYS, USERS, ARTISTS, TRACKS)


class Star(ABC):
    """Read interface to the star schema. Methods return the table's key before ``columns``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def changes(self, table: StarTable) -> DataFrame:
        """Return all available rows, including superseded ones, without a shuffle."""

    @abstractmethod
    def current(self, table: StarTable, *columns: str) -> DataFrame:
        """Return the latest row for each key."""

    @abstractmethod
    def as_of(self, table: StarTable, timestamp: datetime, *columns: str) -> DataFrame:
        """Return the dimension row that was valid at ``timestamp`` for each key."""

    @abstractmethod
    def versions(self, table: StarTable, *columns: str) -> DataFrame:
        """Return every row version of a dimension with its ``start_date``."""

    @abstractmethod
    def history(self, table: StarTable, *columns: str) -> DataFrame:
        """Return every row version of a dimension with its ``start_date`` and ``end_date``."""

    def facts(self, table: StarTable, *columns: str) -> FactJoiner:
        """Return the latest row for each key, wrapped in a ``FactJoiner`` for dimension lookups."""
        changes_df = self.changes(table).select(table.key, *columns)
        return FactJoiner.distinct(self.current(table, *columns), changes_df)


class FeedStar(Star):
    """Star schema computed on read from raw change feeds, such as an export or the bronze layer."""

    def __init__(self, spark: SparkSession, feed: Callable[[StarTable], DataFrame]):
        super().__init__(spark)
        self.feed = feed

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> FeedStar:
        """Create a ``FeedStar`` from feeds stored as ``<folder>/<table>.parquet``."""
        return cls(
            spark,
            lambda t: spark.read.schema(t.ddl).parquet(f"{folder}/{t.name}.parquet"),
        )

    def changes(self, table: StarTable) -> DataFrame:
        """Return the feed rows whose key and sequence value are both non-null."""
        return self.feed(table).filter(all_not_null(table.key, table.sequence))

    def current(self, table: StarTable, *columns: str) -> DataFrame:
        if not columns:
            return self.changes(table).select(table.key).distinct()
        df = self._deciding(table, columns)
        return self._latest(table, df, [table.key]).select(table.key, *columns)

    def as_of(self, table: StarTable, timestamp: datetime, *columns: str) -> DataFrame:
        df = self._deciding(table, columns).filter(
            F.col(table.sequence) <= moment(timestamp)
        )
        return self._latest(table, df, [table.key]).select(table.key, *columns)

    def versions(self, table: StarTable, *columns: str) -> DataFrame:
        df = self._latest(
            table, self._deciding(table, columns), [table.key, table.sequence]
        )
        return df.select(table.key, F.col(table.sequence).alias(START_DATE), *columns)

    def history(self, table: StarTable, *columns: str) -> DataFrame:
        df = history(self._deciding(table, columns), [table.key], table.sequence)
        return df.select(table.key, START_DATE, END_DATE, *columns)

    def _deciding(self, table: StarTable, columns: tuple[str, ...]) -> DataFrame:
        return prune_trailing_columns(
            self.changes(table), table.key, table.sequence, *columns
        )

    def _latest(
        self, table: StarTable, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key, sizing partitions from the feed's footer row counts."""
        feed_df = self.feed(table)
        num_partitions = (
            None
            if fits_size_limit(feed_df, SKEW_CHECK_BYTES)
            else choose_num_partitions(self.spark, feed_df.count())
        )
        return latest_repartitioned(df, keys, table.sequence, num_partitions)


class GoldStar(Star):
    """Star schema backed by the gold layer: dimension histories and the latest row per play."""

    def __init__(
        self, spark: SparkSession, read_table: Callable[[StarTable], DataFrame]
    ):
        super().__init__(spark)
        self._stored = read_table

    def changes(self, table: StarTable) -> DataFrame:
        return self._stored(table)

    def current(self, table: StarTable, *columns: str) -> DataFrame:
        df = self._stored(table)
        if END_DATE in df.columns:
            df = df.filter(F.col(END_DATE).isNull())
        return df.select(table.key, *columns)

    def as_of(self, table: StarTable, timestamp: datetime, *columns: str) -> DataFrame:
        ts = moment(timestamp)
        is_valid = (F.col(START_DATE) <= ts) & (
            F.col(END_DATE).isNull() | (F.col(END_DATE) > ts)
        )
        return self._stored(table).filter(is_valid).select(table.key, *columns)

    def versions(self, table: StarTable, *columns: str) -> DataFrame:
        return self._stored(table).select(table.key, START_DATE, *columns)

    def history(self, table: StarTable, *columns: str) -> DataFrame:
        return self._stored(table).select(table.key, START_DATE, END_DATE, *columns)


def union_table_reports(
    report_fn: Callable[..., DataFrame], star: Star, tables: Sequence[StarTable]
) -> DataFrame:
    """Union ``report_fn(star, table)`` over ``tables``, labeling each row with ``table_name``."""
    return union_with_label(
        "table_name", {table.name: report_fn(star, table) for table in tables}
    )
