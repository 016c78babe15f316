"""Shared streaming support: file sources with schema tracking, checkpoints and trigger modes."""

from __future__ import annotations

import logging
import time
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from enum import StrEnum

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tonearm.session import short_lived_scratch
from tonearm.settings import BATCH_BYTES
from tonearm.sources.files import Location
from tonearm.sources.records import RecordLog
from tonearm.sources.schemas import TrackedFolder
from tonearm.sources.versioned_table import MicroBatch

_log = logging.getLogger(__name__)

# How often a JobChain checks its queries in continuous mode.
_POLL_INTERVAL_SECONDS = 1


class Mode(StrEnum):
    """Whether streams stop after processing the available files or keep polling for more."""

    TRIGGERED = "triggered"
    CONTINUOUS = "continuous"


class NewColumnsError(Exception):
    """Raised to stop a query before it writes a batch that would drop new source columns."""


class StreamJob(ABC):
    """Base class for jobs that stream folders of Parquet files into tables.

    Spark passes every new file to ``write_batch`` at least once: if the job stops before the
    checkpoint is committed, the batch is replayed with the same ID. Subclasses make writes
    idempotent by storing the batch ID with the data. Checkpoints and schemas are stored under
    ``target``, so a table and its streaming metadata are moved or dropped together.
    """

    output_mode = "append"

    # Whether results depend on complete, in-order deliveries. If so, a batch includes all available
    # files; otherwise a backlog is split into batches, and completed batches survive a failure.
    needs_whole_deliveries = False

    def __init__(self, name: str, target: Location, *inputs: Location):
        self.name = name
        self.spark = target.spark
        self._home = target / "_stream"
        self.inputs = [
            TrackedFolder(folder, RecordLog(self._home / "schemas" / str(index)))
            for index, folder in enumerate(inputs)
        ]
        self._trigger: dict = {"availableNow": True}
        self._schemas: list[StructType] = []
        self._outgrown = False
        self.query: StreamingQuery | None = None

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def schema_of(self, source: TrackedFolder) -> StructType:
        """Return an input's read schema. By default, it evolves to include new columns."""
        return source.widened_schema()

    def open(self, source: TrackedFolder, schema: StructType) -> DataFrame:
        """Read an input's files as a streaming DataFrame."""
        return self.file_reader().schema(schema).parquet(source.folder.path)

    def file_reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return (
            reader
            if self.needs_whole_deliveries
            else reader.options(**self.batch_limit())
        )

    def batch_limit(self) -> dict[str, int]:
        """Return the reader option that limits micro-batch size."""
        return {"maxBytesPerTrigger": BATCH_BYTES.value(self.spark)}

    def run(self) -> None:
        """Process all available files, restarting the query if they add new columns.

        A triggered job resumes from its checkpoint and stops when done; a continuous one (see
        ``running``) stays active. The query does not start until every input has at least one file.
        """
        while self.query is not None or self._start():
            try:
                self._drain()
                return
            except StreamingQueryException as error:
                self._prepare_restart(error)

    def keep_up(self) -> None:
        """Start a continuous job if needed, restarting on new columns and raising other errors."""
        if self.query is not None and (error := self.query.exception()):
            self._prepare_restart(error)
        if self.query is None:
            self._start()

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None

    @contextmanager
    def running(self, interval: timedelta) -> Iterator[None]:
        """Keep the query active within the context, polling for new files every ``interval``."""
        previous_trigger = self._trigger
        self._trigger = {"processingTime": f"{interval.total_seconds():f} seconds"}
        try:
            self._start()
            yield
        finally:
            self.stop()
            self._trigger = previous_trigger

    def _start(self) -> bool:
        self._schemas = [self.schema_of(source) for source in self.inputs]
        self._outgrown = False
        if not all(self._schemas):
            return False
        self.query = (
            self.plan(*map(self.open, self.inputs, self._schemas))
            .writeStream.queryName(
                f"{self.name}_{zlib.crc32(self._home.path.encode()):08x}"
            )
            .option("checkpointLocation", (self._home / "progress").path)
            .outputMode(self.output_mode)
            .trigger(**self._trigger)
            .foreachBatch(self._on_batch)
            .start()
        )
        return True

    def _prepare_restart(self, error: StreamingQueryException) -> None:
        self.stop()
        if not self._outgrown:
            raise error
        _log.info("%s: restarting with new columns", self.name)

    def _drain(self) -> None:
        if "availableNow" in self._trigger:
            self.query.awaitTermination()
            self.stop()
            return
        # Wait twice: the first call can return on a trigger that listed its files before the call.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        self._outgrown = [
            self.schema_of(source) for source in self.inputs
        ] != self._schemas
        if self._outgrown:
            raise NewColumnsError(self.name)
        with short_lived_scratch():
            self.write_batch(df, MicroBatch(self.name, batch_id))
        _log.info("%s: stored batch %d", self.name, batch_id)


class JobChain:
    """Runs dependent jobs in order. As a context manager, it starts and stops continuous jobs."""

    def __init__(self, jobs: Sequence[StreamJob], mode: Mode, interval: timedelta):
        self._jobs = jobs
        self._mode = mode
        self._interval = interval
        self._running = ExitStack()

    def __enter__(self) -> JobChain:
        with ExitStack() as stack:
            if self._mode is Mode.CONTINUOUS:
                for job in self._jobs:
                    stack.enter_context(job.running(self._interval))
            self._running = stack.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._running.close()

    def settle(self) -> None:
        """Block until all currently available files have been processed by every job."""
        for job in self._jobs:
            job.run()

    def run(self, until: Callable[[], bool] = lambda: False) -> None:
        """Process available files once or, in continuous mode, run until ``until()`` is true."""
        if self._mode is Mode.TRIGGERED:
            self.settle()
            return
        while not until():
            for job in self._jobs:
                job.keep_up()
            time.sleep(_POLL_INTERVAL_SECONDS)
