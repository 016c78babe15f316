"""Append-only tables for the bronze and silver layers."""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.session import empty_frame
from tonearm.sources.files import StagingPath, Location

BATCH = "batch"

_METADATA_FILE = "_notes.json"

# A batch is often a few large files. Small row groups let the next layer split them across tasks.
_PARQUET_OPTIONS = {"compression": "snappy", "parquet.block.size": 4 << 20}


class StagedBatch:
    """A written but unpublished batch, with the metrics collected during the write."""

    def __init__(self, staging_path: StagingPath, metrics: dict):
        self._draft = staging_path
        self.figures = metrics

    @property
    def row_count(self) -> int:
        return self.figures["row_count"]

    def publish(self, batch: str, metadata: dict | None = None) -> None:
        """Publish the staged rows as ``batch``, along with any ``metadata`` about the load."""
        if metadata:
            self._draft.add_text(_METADATA_FILE, json.dumps(metadata))
        self._draft.publish(_folder_name(batch))

    def discard(self) -> None:
        self._draft.discard()


class AppendTable:
    """A Snappy Parquet table with one ``batch=<name>`` partition per load or micro-batch.

    Each batch is published with a single rename, so readers and downstream streams never see a
    partial batch. The partition name lets a restarted job skip work that is already committed.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def batches(self) -> list[str]:
        prefix = _folder_name("")
        names = self.folder.entries()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def has_batch(self, batch: str) -> bool:
        return (self.folder / _folder_name(batch)).exists()

    def notes(self, batch: str) -> dict:
        metadata_file = self.folder / _folder_name(batch) / _METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def stage(self, df: DataFrame, *metrics: Column) -> StagedBatch:
        """Write ``df`` to a staging path, collecting its row count and the given named aggregates.

        Metrics are collected in the write stage, where Spark counts a retried task only once.
        """
        staging_path = StagingPath(self.folder)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("row_count"), *metrics)
        observed_df.write.options(**_PARQUET_OPTIONS).parquet(staging_path.path)
        return StagedBatch(staging_path, observation.get)

    def append(self, df: DataFrame, batch: str) -> int:
        """Append ``df`` as ``batch`` unless that batch exists; return the number of rows added."""
        if self.has_batch(batch):
            return 0
        staged = self.stage(df)
        staged.publish(batch)
        return staged.row_count

    def read(self, *batches: str, schema: StructType | None = None) -> DataFrame:
        """Read the given batches, or all by default. Columns added later are null in older rows.

        Passing a full or partial ``schema`` avoids reading every file's footer and returns an
        empty DataFrame if the table has no batches.
        """
        spark = self.folder.spark
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        if schema is not None:
            if not self.batches():
                return empty_frame(spark, schema)
            reader = reader.schema(schema)
        folders = [self.folder / _folder_name(batch) for batch in batches] or [
            self.folder
        ]
        return reader.parquet(*(folder.path for folder in folders))

    def read_with_batch(self, schema: StructType) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        spark = self.folder.spark
        schema = StructType([*schema]).add(BATCH, "string")
        if not self.batches():
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(self.folder.path)


def _folder_name(batch: str) -> str:
    return f"{BATCH}={batch}"
