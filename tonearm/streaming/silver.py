"""Bronze-to-silver streaming jobs: cleaning, deduplication and schema drift handling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.names import column
from tonearm.lake import Lake
from tonearm.operators.conform import RESCUED_COLUMNS, RESCUED_DATA, rescue
from tonearm.operators.frames import union_all
from tonearm.operators.versions import earliest, unseen
from tonearm.session import run_concurrently, parallel_map
from tonearm.sources.scans import filter_with_file_skipping
from tonearm.sources.schemas import TrackedFolder, read_grouped_by_schema
from tonearm.sources.versioned_table import MicroBatch
from tonearm.star import ARRIVED_AT
from tonearm.streaming.job import StreamJob

# Columns where this library or an upstream loader stores values that don't match the schema.
_RESCUE_COLUMNS = ("_rescued_data", RESCUED_DATA, RESCUED_COLUMNS)

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length long, content binary"
)
_RESCUE_MAX_FILES_PER_BATCH = 8192


class SchemaDriftPolicy(StrEnum):
    """How a stream handles files that don't match its stored schema."""

    ADD_COLUMNS = "add_columns"
    RESCUE = "rescue"
    ADD_AND_RESCUE = "add_and_rescue"


@dataclass(frozen=True)
class SilverSpec:
    """Configuration for a silver table read from the bronze table ``source`` (default: ``name``).

    If set, ``identity`` is the deduplication key: only the first row to arrive for each key is
    kept, using null-safe comparison. ``clean`` must not modify the key columns. Within a run, the
    row with the smallest ``order`` value is kept, with nulls sorted first. If the key includes a
    time column, set it as ``identity_time`` to skip comparing a batch against older rows.
    """

    name: str
    clean: Callable[[DataFrame], DataFrame] | None = None
    identity: tuple[str, ...] = ()
    identity_time: str | None = None
    on_drift: SchemaDriftPolicy = SchemaDriftPolicy.ADD_COLUMNS
    source: str | None = None
    order: str = ARRIVED_AT

    def __post_init__(self):
        if self.identity_time not in (None, *self.identity):
            raise ValueError("identity_time must be one of the identity columns")


@dataclass(frozen=True)
class SilverRunMetrics:
    """Counts of bronze rows read and silver rows appended in one run."""

    table: str
    rows_read: int
    rows_written: int


class SilverJob(StreamJob):
    """Appends new bronze files to a silver table, evolving its schema to add new columns.

    Rows are deduplicated against the target table. Unlike a state store, this tolerates schema
    changes and allows duplicates within a batch to be resolved deterministically.
    """

    def __init__(self, lake: Lake, spec: SilverSpec):
        self.lake = lake
        self.spec = spec
        self.table = lake.silver(spec.name)
        self.needs_whole_deliveries = (
            bool(spec.identity) and ARRIVED_AT not in spec.identity
        )
        self.rows_read = 0
        self.rows_written = 0
        bronze = lake.bronze(spec.source or spec.name)
        super().__init__(f"silver_{spec.name}", self.table.folder, bronze.folder)

    def run(self) -> None:
        super().run()
        # If this run found no new data, the table may still be missing from the catalog.
        is_registered = self.spark.catalog.tableExists(
            self.lake.silver_name(self.spec.name)
        )
        if not is_registered and self.table.batches():
            self.lake.register_silver(self.spec.name, self.table.read().schema)

    def incoming(self, batch_df: DataFrame) -> DataFrame:
        """Return the bronze rows for a micro-batch."""
        return batch_df.drop(*_RESCUE_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        spec = self.spec
        batch_df = self.incoming(batch_df)
        deduplicated_df = self._first_arrivals(batch_df) if spec.identity else batch_df
        cleaned_df = spec.clean(deduplicated_df) if spec.clean else deduplicated_df
        if not self.table.has_batch(batch.name):
            self._append(batch_df, cleaned_df, batch)
        self.lake.register_silver(spec.name, cleaned_df.schema)

    def _append(
        self, batch_df: DataFrame, cleaned_df: DataFrame, batch: MicroBatch
    ) -> None:
        append = partial(self.table.append, cleaned_df, batch.name)
        if cleaned_df is batch_df:
            rows_read = rows_written = append()
        else:
            rows_read, rows_written = run_concurrently(
                self.spark, batch_df.count, append
            )
        self.rows_read += rows_read
        self.rows_written += rows_written

    def _first_arrivals(self, batch_df: DataFrame) -> DataFrame:
        key_cols = self.spec.identity
        existing_keys_df = self.table.read(
            schema=StructType([batch_df.schema[name] for name in key_cols])
        )
        if self.spec.identity_time:
            time_col = column(self.spec.identity_time)
            existing_keys_df = filter_with_file_skipping(
                existing_keys_df,
                time_col.isNull()
                | (time_col >= batch_df.agg(F.min(time_col)).scalar()),
            )
        return unseen(
            earliest(batch_df, key_cols, self.spec.order), existing_keys_df, key_cols
        )


class RescuingSilverJob(SilverJob):
    """Keeps each column's original type and stores mismatched values in rescue columns.

    New columns are also rescued, unless the drift policy is ``ADD_AND_RESCUE``.

    Spark's Parquet reader fails on column type mismatches, so the stream only discovers file
    paths, and each batch reads the files with their actual schemas.
    """

    def schema_of(self, source: TrackedFolder) -> StructType:
        if self.spec.on_drift is SchemaDriftPolicy.ADD_AND_RESCUE:
            return source.widened_schema(keep_types=True)
        return source.first_schema()

    def batch_limit(self) -> dict[str, int]:
        """Limit batches by file count, since their paths are collected to the driver."""
        return {"maxFilesPerTrigger": _RESCUE_MAX_FILES_PER_BATCH}

    def open(self, source: TrackedFolder, schema: StructType) -> DataFrame:
        reader = self.file_reader().format("binaryFile").schema(_BINARY_FILE_DDL)
        return reader.load(source.folder.path).select("path")

    def incoming(self, batch_df: DataFrame) -> DataFrame:
        expected_schema = self.inputs[0].stored_schema()
        source_dfs = read_grouped_by_schema(
            self.spark, [row.path for row in batch_df.collect()]
        )
        return union_all(rescue(df, expected_schema) for df in source_dfs)


def create_silver_job(lake: Lake, spec: SilverSpec) -> SilverJob:
    """Create the silver job that implements the schema drift policy in ``spec``."""
    return (
        SilverJob
        if spec.on_drift is SchemaDriftPolicy.ADD_COLUMNS
        else RescuingSilverJob
    )(lake, spec)


def refresh_silver(lake: Lake, specs: Sequence[SilverSpec]) -> list[SilverRunMetrics]:
    """Refresh silver tables in parallel and return the row counts for each."""

    def refresh_table(spec: SilverSpec) -> SilverRunMetrics:
        job = create_silver_job(lake, spec)
        job.run()
        return SilverRunMetrics(spec.name, job.rows_read, job.rows_written)

    return parallel_map(lake.spark, refresh_table, specs)
