"""Schema inference, tracking and comparison for Parquet landing directories."""

from collections.abc import Sequence
from enum import StrEnum
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.session import parallel_map
from tonearm.sources.files import Location
from tonearm.sources.records import RecordLog


class SchemaConflict(Exception):
    """Raised when new files change the type of an existing column."""


class ChangeType(StrEnum):
    """How a column differs between the stored and incoming schemas."""

    SAME = "same"
    ADDED = "added"
    MISSING = "missing"
    RETYPED = "retyped"


class ColumnChange(NamedTuple):
    """A column's type in the stored and incoming schemas, or None where it is absent."""

    name: str
    stored_type: str | None
    incoming_type: str | None

    @property
    def kind(self) -> ChangeType:
        if self.stored_type is None:
            return ChangeType.ADDED
        if self.incoming_type is None:
            return ChangeType.MISSING
        return (
            ChangeType.SAME
            if self.stored_type == self.incoming_type
            else ChangeType.RETYPED
        )


def compare_schemas(stored: StructType, incoming: StructType) -> list[ColumnChange]:
    """Return a ``ColumnChange`` for each column name in either schema."""
    stored_types = {field.name: field.dataType.simpleString() for field in stored}
    incoming_types = {field.name: field.dataType.simpleString() for field in incoming}
    return [
        ColumnChange(name, stored_types.get(name), incoming_types.get(name))
        for name in stored_types | incoming_types
    ]


def merge_schemas(
    stored: StructType, incoming: StructType, keep_types: bool = False
) -> StructType:
    """Return ``stored`` with any new columns from ``incoming`` appended.

    A type change raises ``SchemaConflict`` unless ``keep_types`` is set to retain the stored type.
    """
    for change in compare_schemas(stored, incoming):
        if change.kind is ChangeType.RETYPED and not keep_types:
            raise SchemaConflict(
                f"{change.name} changed from {change.stored_type} to {change.incoming_type}; "
                "only a stream in rescue mode can read both"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored.names)]
    )


class TrackedFolder:
    """A landing directory of Parquet files or subdirectories, with a persisted schema.

    Each entry's footers are read once. To detect new entries without storing every name, the log
    records the last name inspected and the entry count up to it. The full directory is rescanned
    only when an entry arrives out of lexicographic order.
    """

    def __init__(self, folder: Location, log: RecordLog):
        self.folder = folder
        self._log = log

    def stored_schema(self) -> StructType:
        """Return the latest stored schema, which is empty until files have been inspected."""
        return _parse_schema(self._log.latest())

    def first_schema(self) -> StructType:
        """Return the stored schema, inferring it from the first entry if there is none yet."""
        return self.stored_schema() or self._inspect(self.folder.entries()[:1])

    def widened_schema(self, keep_types: bool = False) -> StructType:
        """Evolve the stored schema with any columns added by new files, and return it."""
        return self._inspect(self.folder.entries(), keep_types)

    def split(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Read inspected and new entries as separate DataFrames, each with its files' schema."""
        entries = self.folder.entries()
        num_inspected = _inspected_count(self._log.latest(), entries)
        return self._read(entries[:num_inspected]), self._read(entries[num_inspected:])

    def _inspect(self, entries: list[str], keep_types: bool = False) -> StructType:
        record = self._log.latest()
        schema = _parse_schema(record)
        new_entries = entries[_inspected_count(record, entries) :]
        if not new_entries:
            return schema
        for df in (
            self._layouts(new_entries) if keep_types else [self._read(new_entries)]
        ):
            schema = merge_schemas(schema, df.schema, keep_types)
        self._log.append(
            {"schema": schema.jsonValue(), "count": len(entries), "last": entries[-1]}
        )
        return schema

    def _layouts(self, entries: list[str]) -> list[DataFrame]:
        paths = [(self.folder / name).path for name in entries]
        files_df = self.folder.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        )
        return read_grouped_by_schema(
            self.folder.spark, list(map(unquote, files_df.inputFiles()))
        )

    def _read(self, entries: list[str]) -> DataFrame | None:
        if not entries:
            return None
        paths = [(self.folder / name).path for name in entries]
        return self.folder.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        )


def read_grouped_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[DataFrame]:
    """Read Parquet files whose column types may conflict, returning one DataFrame per schema."""
    files_by_schema: dict[StructType, list[str]] = {}
    files_by_dir = groupby(sorted(files), key=lambda path: path.rpartition("/")[0])
    file_groups = [list(paths) for _, paths in files_by_dir]
    for schema_groups in parallel_map(
        spark, partial(_split_by_compatible_schema, spark), file_groups
    ):
        for schema, group_files in schema_groups:
            files_by_schema.setdefault(schema, []).extend(group_files)
    return [
        spark.read.schema(schema).parquet(*group_files)
        for schema, group_files in files_by_schema.items()
    ]


def _split_by_compatible_schema(
    spark: SparkSession, files: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Recursively bisect ``files`` until Spark can merge the schemas within each group."""
    try:
        return [(spark.read.parquet(*files, mergeSchema=True).schema, files)]
    except Py4JJavaError as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    middle = len(files) // 2
    return _split_by_compatible_schema(
        spark, files[:middle]
    ) + _split_by_compatible_schema(spark, files[middle:])


def _parse_schema(record: dict) -> StructType:
    return StructType.fromJson(record["schema"]) if record else StructType()


def _inspected_count(record: dict, entries: list[str]) -> int:
    count = record.get("count", 0)
    return count if entries[count - 1 : count] == [record.get("last")] else 0
