"""Streaming jobs over plays that bound their state with an allowed lateness (the horizon).

Lateness is determined per row by comparing arrival time with event time, regardless of the current
watermark. Results are therefore independent of micro-batch boundaries. Deliveries must arrive in
order.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.times import from_instant, moment, to_instant
from tonearm.lake import Lake
from tonearm.operators.frames import total
from tonearm.operators.merge import merge_latest
from tonearm.operators.versions import earliest, unseen
from tonearm.session import run_concurrently, empty_frame
from tonearm.sources.files import StagingPath
from tonearm.sources.records import RecordLog
from tonearm.sources.versioned_table import MicroBatch, VersionedTable
from tonearm.star import ARRIVED_AT, PLAYS
from tonearm.streaming.job import StreamJob

DEFAULT_HORIZON = timedelta(days=7)

_PLAY_DEDUP_KEYS = (PLAYS.key, PLAYS.sequence)


def is_on_time(horizon: timedelta) -> Column:
    """Return a predicate for plays that arrived at most ``horizon`` after a non-null event time."""
    delay = F.col(ARRIVED_AT) - F.col(PLAYS.sequence)
    return F.coalesce(delay <= F.lit(horizon), F.lit(False))


class HorizonDedupJob(StreamJob):
    """Deduplicates plays into silver, keeping the first arrival, and quarantines late rows.

    The state holds the (id, event time) keys that can still have on-time duplicates, partitioned by
    event date. A batch is compared only with the partitions in its date range, and a partition
    expires once arrival time has passed it by more than the horizon. The cost per batch therefore
    depends on the horizon, not on the age of the stream or on future-dated plays.
    """

    needs_whole_deliveries = True

    def __init__(self, lake: Lake, horizon: timedelta = DEFAULT_HORIZON):
        self.plays = lake.silver("on_time_plays")
        self.set_aside = lake.silver("late_plays")
        self._horizon = horizon
        self._seen = self.plays.folder / "_seen"
        self._memory = RecordLog(self.plays.folder / "_remembered_days")
        super().__init__(
            "horizon_dedup", self.plays.folder, lake.bronze(PLAYS.name).folder
        )

    def remembered(
        self, min_date: date = date.min, max_date: date = date.max
    ) -> DataFrame:
        """Return the deduplication keys held in state for an inclusive range of event dates."""
        schema = StructType.fromDDL(PLAYS.ddl)[: len(_PLAY_DEDUP_KEYS)]
        partitions = [
            name
            for name in self._folders()
            if min_date <= _parse_partition_date(name) <= max_date
        ]
        if not partitions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*((self._seen / name).path for name in partitions))

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        on_time = is_on_time(self._horizon)
        event_date = F.when(on_time, F.col(PLAYS.sequence).cast("date"))
        min_date, max_date, max_arrival = df.agg(
            F.min(event_date), F.max(event_date), F.max(ARRIVED_AT)
        ).first()
        deduped_df = earliest(df.filter(on_time), _PLAY_DEDUP_KEYS, ARRIVED_AT)
        if min_date:
            deduped_df = unseen(
                deduped_df, self.remembered(min_date, max_date), _PLAY_DEDUP_KEYS
            )
        run_concurrently(
            self.spark,
            lambda: self.plays.append(deduped_df, batch.name),
            lambda: self.set_aside.append(df.filter(~on_time), batch.name),
        )
        if max_arrival:
            written_keys = self.plays.read(
                batch.name, schema=df.select(*_PLAY_DEDUP_KEYS).schema
            )
            self._remember(written_keys, batch, since=max_arrival - self._horizon)

    def _remember(self, plays: DataFrame, batch: MicroBatch, since: datetime) -> None:
        """Add ``plays`` at or after ``since`` to the state and expire earlier date partitions."""
        event_time = F.col(PLAYS.sequence)
        batch_folder = self._seen / batch.name
        if not batch_folder.exists():
            staging = StagingPath(self._seen)
            recent_plays = plays.filter(event_time >= moment(since)).withColumn(
                "day", event_time.cast("date")
            )
            recent_plays.write.parquet(staging.path, partitionBy="day")
            staging.publish(batch.name)
        partitions = {
            *self._folders(),
            *(f"{batch.name}/{day}" for day in batch_folder.entries()),
        }
        unexpired = sorted(
            name for name in partitions if _parse_partition_date(name) >= since.date()
        )
        self._memory.append({"folders": unexpired})

    def _folders(self) -> list[str]:
        return self._memory.latest().get("folders", [])


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


class HourlyListeningJob(StreamJob):
    """Aggregates row counts and listening time by hour and device, and late rows by arrival hour.

    A window stays in the state store until it can no longer receive on-time rows. Spark evicts it
    based on the minimum of two watermarks: one on event time and one on arrival time. Without the
    second, a single future-dated play would close windows prematurely.

    The state is small at any volume, but the number of state stores is fixed by the session's
    shuffle partition count when the job first starts. A few partitions are enough.
    """

    output_mode = "update"
    needs_whole_deliveries = True

    def __init__(self, lake: Lake, horizon: timedelta = DEFAULT_HORIZON):
        if lake.spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") != "min":
            raise ValueError(
                "spark.sql.streaming.multipleWatermarkPolicy must be 'min'"
            )
        self.hours = lake.gold("hourly_listening")
        self.set_aside = lake.gold("hourly_set_aside")
        self._horizon = horizon
        super().__init__(
            "hourly_listening", self.hours.folder, lake.bronze(PLAYS.name).folder
        )

    def plan(self, plays: DataFrame) -> DataFrame:
        on_time = is_on_time(self._horizon)
        by_event_time = plays.filter(on_time).select(
            to_instant(F.col(PLAYS.sequence)).alias("time"),
            F.lit(False).alias("late"),
            F.lit(1).alias("counted"),
            "device_type",
            "listen_duration",
        )
        by_arrival_time = plays.select(
            to_instant(F.col(ARRIVED_AT)).alias("time"),
            F.lit(True).alias("late"),
            (~on_time).cast("int").alias("counted"),
        )
        delay = f"{self._horizon.total_seconds():f} seconds"
        return (
            by_event_time.withWatermark("time", delay)
            .unionByName(
                by_arrival_time.withWatermark("time", delay), allowMissingColumns=True
            )
            .groupBy(F.window("time", "1 hour"), "late", "device_type")
            .agg(
                total("counted").alias("row_count"),
                total("listen_duration").alias("listen_seconds"),
            )
        )

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        # Cache and count the batch so that Spark updates and commits the state exactly once.
        updates = df.filter(F.col("row_count") > 0).persist()
        try:
            if updates.count() or batch.number == 0:
                self._store(updates, batch)
        finally:
            updates.unpersist()

    def _store(self, updates: DataFrame, batch: MicroBatch) -> None:
        """Upsert running counts. They only increase, so ``row_count`` is the sequence column."""
        hour_start = from_instant(F.col("window.start")).alias("hour_start")
        late_counts = updates.filter("late").select(hour_start, "row_count")
        on_time_counts = (
            updates.filter("NOT late").select(hour_start, "*").drop("window", "late")
        )

        def upsert(table: VersionedTable, counts: DataFrame, *keys: str) -> None:
            merge_latest(table.version(), counts, keys, "row_count", batch)

        run_concurrently(
            self.spark,
            lambda: upsert(self.hours, on_time_counts, "hour_start", "device_type"),
            lambda: upsert(self.set_aside, late_counts, "hour_start"),
        )
