"""Replay recorded change feeds through the warehouse.

Each feed row records its arrival time in ``arrived_at``. A replay passes the rows, unchanged,
to the production jobs in batches that never split a delivery. It shows how scheduling, overlaps
and restarts affect real data, using a scratch lake left in the shared folder for inspection.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.times import moment
from tonearm.lake import Lake
from tonearm.session import parallel_map, new_scratch_dir
from tonearm.sources.append_table import BATCH, AppendTable
from tonearm.sources.systems import (
    ChangeWindow,
    ParquetExport,
    SourceSystem,
    SourceTable,
)
from tonearm.star import ARRIVED_AT, FeedStar, StarTable

# Arrival-time cutoffs at which the plans run their jobs.
APRIL = datetime(2024, 4, 1)
JULY = datetime(2024, 7, 1)
OCTOBER = datetime(2024, 10, 1)
DECEMBER = datetime(2024, 12, 1)


class SourceSnapshot(SourceSystem):
    """A point-in-time view of a source system, limited to rows that had arrived by ``time``."""

    def __init__(self, source: SourceSystem, time: datetime):
        self._source = source
        self._time = time

    def extract(self, table: SourceTable, window: ChangeWindow) -> DataFrame:
        return self._source.extract(table, window).filter(
            F.col(ARRIVED_AT) <= moment(self._time)
        )


class Replay:
    """A harness that replays the feeds in ``data_dir`` into an empty scratch lake."""

    def __init__(self, spark: SparkSession, data_dir: str):
        scratch_dir = new_scratch_dir(spark, "replay")
        self.lake = Lake(spark, scratch_dir.path, database=scratch_dir.name)
        self.feeds = FeedStar.in_folder(spark, data_dir)
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory, using the schema of its Parquet files."""
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")

    def source(self, as_of: datetime | None = None) -> SourceSystem:
        """Return the data directory as a source system, optionally as of a given arrival time."""
        export = ParquetExport(self._spark, self._data_dir)
        return SourceSnapshot(export, as_of) if as_of else export

    def deliver(
        self,
        layer: Callable[[str], AppendTable],
        tables: Sequence[StarTable],
        *cutoffs: datetime,
    ) -> Iterator[int]:
        """Load feeds into a layer in batches split at ``cutoffs``, yielding after each batch."""
        return self.land(
            {
                layer(t.name): split_by_arrival(self.feeds.feed(t), *cutoffs)
                for t in tables
            }
        )

    def land(
        self, batches_by_table: Mapping[AppendTable, Sequence[DataFrame]]
    ) -> Iterator[int]:
        """Stage all batches, then publish one per table at a time, yielding its 1-based number."""
        writes = [
            (table, df)
            for table, batch_dfs in batches_by_table.items()
            for df in batch_dfs
        ]
        staged = parallel_map(
            self._spark, lambda write: write[0].stage(write[1]), writes
        )
        num_batches = len(staged) // len(batches_by_table)
        for index in range(num_batches):
            for batch in staged[index::num_batches]:
                batch.publish(f"{index:010d}")
            yield index + 1


def split_by_arrival(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by arrival time into one batch per inclusive cutoff, plus one for the remainder."""
    arrival_filters = [
        F.lit(False),
        *(F.col(ARRIVED_AT) <= moment(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise(arrival_filters)
    ]


def with_run_numbers(
    table: AppendTable, schema: StructType, run_by_batch: Mapping[str, int]
) -> DataFrame:
    """Read ``table`` and add a ``run_no`` column by looking up each batch in ``run_by_batch``."""
    run_no_exprs = [
        F.when(F.col(BATCH) == batch, run_no) for batch, run_no in run_by_batch.items()
    ]
    run_no = F.coalesce(*run_no_exprs, F.lit(None).cast("int"))
    return table.read_with_batch(schema).withColumn("run_no", run_no).drop(BATCH)
