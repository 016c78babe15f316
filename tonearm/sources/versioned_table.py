"""Mutable, versioned tables for the gold layer.

Plain Parquet has no MERGE, so an update writes one new directory and then commits atomically by
appending a JSON record that lists the new version's directories. The directory holds either a full
snapshot or a *delta*: the added rows, plus the rows they supersede and the position of each.
Readers filter out superseded rows (merge-on-read) until the table is compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.names import quoted
from tonearm.session import empty_frame
from tonearm.sources.files import Location
from tonearm.sources.records import RecordLog

ROW_POSITION = "_place"
"""The column holding a row's index and file name. Spark gives each output file a unique name."""

_ROW_POSITION_SQL = (
    "named_struct('row', _metadata.row_index, 'file', _metadata.file_name)"
)
_ROW_POSITION_DDL = f"{ROW_POSITION} struct<row: bigint, file: string>"
_DELTA_SIDE = "amendment_side"


class MicroBatch(NamedTuple):
    """An identifier for a stream's micro-batch that is stable across replays."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.number:010d}"


@dataclass(frozen=True)
class Version:
    """An immutable table snapshot. Version 0 is the table before its first write.

    It contains the rows in the ``whole`` (base) and ``added`` directories, minus those in
    ``displaced``. ``widened`` is true if some directories lack columns. Methods that commit the
    next version raise ``FileExistsError`` if this version is no longer current.
    """

    table: VersionedTable
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    whole: Sequence[str] = ()
    added: Sequence[str] = ()
    displaced: Sequence[str] = ()
    widened: bool = False
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def has_applied(self, batch: MicroBatch | None) -> bool:
        return batch is not None and batch.number <= self.applied.get(batch.stream, -1)

    def read(self) -> DataFrame:
        """Read all live rows. Columns added later are null in older rows."""
        if self.displaced:
            return self.locate().drop(ROW_POSITION)
        return self._scan([*self.whole, *self.added])

    def rows_in_files(self) -> int:
        """Count the rows a reader scans, including superseded ones, using only file footers."""
        return self._scan([*self.whole, *self.added]).count()

    def locate(
        self, scan_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read live rows with ``ROW_POSITION``, applying any ``scan_filter`` to the raw scan."""
        scan_df = self._scan([*self.whole, *self.added]).withColumn(
            ROW_POSITION, F.expr(_ROW_POSITION_SQL)
        )
        filtered_df = scan_filter(scan_df) if scan_filter else scan_df
        live_df = filtered_df.join(
            self._displaced().select(ROW_POSITION), ROW_POSITION, "left_anti"
        )
        return live_df.select(*map(quoted, self.schema.names), ROW_POSITION)

    def as_sql(self) -> str:
        """Return a SQL query equivalent to ``read`` that any session can run."""

        def parquet_source(folders: Sequence[str]) -> str:
            return "parquet." + quoted(
                f"{self.table.folder.uri}/{{{','.join(folders)}}}"
            )

        columns = ", ".join(map(quoted, self.schema.names))
        scan_sql = f"{parquet_source([*self.whole, *self.added])} WITH (mergeSchema = {self.widened})"
        if not self.displaced:
            return f"SELECT {columns} FROM {scan_sql}"
        return (
            f"SELECT {columns} FROM (SELECT {columns}, {_ROW_POSITION_SQL} AS {ROW_POSITION} FROM {scan_sql})"
            f" ANTI JOIN {parquet_source(self.displaced)} USING ({ROW_POSITION})"
        )

    def changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added since the previous version.

        After a full rewrite, this returns both versions in full, including unchanged rows.
        """
        previous = replace(self.table.version(self.number - 1), schema=self.schema)
        if previous.whole != self.whole:
            return previous.read(), self.read()
        removed_row_dirs = [
            name for name in self.displaced if name not in previous.displaced
        ]
        added_row_dirs = [name for name in self.added if name not in previous.added]
        return self._scan(removed_row_dirs), self._scan(added_row_dirs)

    def rewrite(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Commit a new version that contains only ``rows``."""
        target = self._new_folder()
        rows.write.parquet(target.path, compression="snappy")
        snapshot = Version(self.table, schema=rows.schema, whole=[target.name])
        return self.commit(snapshot, batch, notes)

    def amend(
        self,
        rows: DataFrame,
        sort_keys: Sequence[str],
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Commit a delta that deletes the ``rows`` with a ``ROW_POSITION`` and inserts the rest."""
        schema = rows.drop(ROW_POSITION).schema
        schema_evolved = self.widened or set(schema.names) != set(self.schema.names)
        snapshot = replace(self, schema=schema, widened=schema_evolved)
        return self.commit(snapshot._with_amendment(rows, sort_keys), batch, notes)

    def fold(self, sort_keys: Sequence[str]) -> Version:
        """Commit a new version that compacts all existing deltas into one."""
        delta_df = self._displaced()
        if self.added:
            live_added_df = replace(self, whole=()).locate().drop(ROW_POSITION)
            delta_df = delta_df.unionByName(live_added_df, allowMissingColumns=True)
        base_snapshot = replace(self, added=(), displaced=())
        compacted = base_snapshot._with_amendment(
            delta_df.repartitionByRange(*map(quoted, sort_keys)), sort_keys
        )
        return self.commit(compacted, notes=self.notes)

    def compact(self, sort_keys: Sequence[str]) -> Version:
        """Fully rewrite a table that has deltas, sorted by ``sort_keys``, so reads need no join."""
        if not (self.added or self.displaced):
            return self
        quoted_keys = list(map(quoted, sort_keys))
        sorted_df = (
            self.read()
            .repartitionByRange(*quoted_keys)
            .sortWithinPartitions(*quoted_keys)
        )
        return self.rewrite(sorted_df, notes=self.notes)

    def commit(
        self,
        snapshot: Version,
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Commit the directories of ``snapshot`` as the next version."""
        record = {
            "schema": snapshot.schema.jsonValue(),
            "files": snapshot.whole,
            "added": snapshot.added,
            "displaced": snapshot.displaced,
            "widened": snapshot.widened,
            "applied": self.applied | ({batch.stream: batch.number} if batch else {}),
            "notes": notes or {},
        }
        return self.table.version(self.table.log.append(record, after=self.number))

    def _with_amendment(self, rows: DataFrame, sort_keys: Sequence[str]) -> Version:
        target = self._new_folder()
        delta_side = F.nvl2(ROW_POSITION, F.lit("displaced"), F.lit("added"))
        sorted_df = rows.withColumn(_DELTA_SIDE, delta_side).sortWithinPartitions(
            _DELTA_SIDE, *map(quoted, sort_keys)
        )
        sorted_df.write.parquet(
            target.path, partitionBy=_DELTA_SIDE, compression="snappy"
        )
        partition_dirs = [f"{target.name}/{name}" for name in target.entries()]
        return replace(
            self,
            added=[
                *self.added,
                *(name for name in partition_dirs if name.endswith("added")),
            ],
            displaced=[
                *self.displaced,
                *(name for name in partition_dirs if name.endswith("displaced")),
            ],
        )

    def _new_folder(self) -> Location:
        return self.table.folder / f"v{self.number + 1}_{uuid4().hex}"

    def _displaced(self) -> DataFrame:
        return self._scan(self.displaced, StructType.fromDDL(_ROW_POSITION_DDL))

    def _scan(self, folders: Sequence[str], extra_fields: Sequence = ()) -> DataFrame:
        root = self.table.folder
        schema = StructType([*self.schema, *extra_fields])
        if not folders:
            return empty_frame(root.spark, schema)
        reader = root.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*((root / name).path for name in folders))


class VersionedTable:
    """A Parquet table with a commit log that lists the data directories of each version."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.log = RecordLog(folder / "_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        number = self.log.last_number() if number is None else number
        if number == 0:
            return Version(self)
        record = self.log.get(number)
        schema = StructType.fromJson(record.pop("schema"))
        base_dirs = record.pop("files")
        return Version(self, number, schema, base_dirs, **record)

    def made_by(self, batch: MicroBatch) -> Version:
        """Return the version in which the table's latest ``batch`` was merged."""
        version = self.version()
        while (previous := self.version(version.number - 1)).has_applied(batch):
            version = previous
        return version

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        current = self.version()
        if current.number == 0:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return current.read()

    def replace(self, rows: DataFrame) -> Version:
        """Overwrite the table with ``rows``; raise ``ValueError`` if a stream maintains it."""
        current = self.version()
        if current.applied:
            raise ValueError(
                f"{self.folder.name} is maintained by {', '.join(current.applied)}"
            )
        return current.rewrite(rows)

    def retired_paths(self, keep_versions: int = 2) -> list[str]:
        """List cleanup candidates: paths used only before the last ``keep_versions`` versions."""

        def get_referenced_dirs(number: int) -> set[str]:
            version = self.version(number)
            return {*version.whole, *version.added, *version.displaced}

        oldest_retained = max(self.log.last_number() - keep_versions + 1, 0)
        expired_dirs = set().union(
            *map(get_referenced_dirs, range(oldest_retained))
        ) - get_referenced_dirs(oldest_retained)
        return [(self.folder / name).path for name in sorted(expired_dirs)]
