"""Token ids stored in binary files of length-delimited records, with an index for random access.

All numbers are little-endian::

    record  = length (u64), checksum of the length (u32), payload, checksum of the payload (u32)
    payload = has an id (bool), document id (i64), bytes per token (u8: 2 or 4), token ids

Checksums are masked CRC-32s, so data with embedded checksums is still protected. A record set is a
folder with the binary files in ``records`` and a Parquet table in ``index``. Only files listed in
the index belong to the set. Each task attempt writes to a unique file name and Spark commits the
index rows of just one attempt, so writes tolerate executor loss and task retries.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.llm.encoder import Encoder
from tonearm.llm.lookups import attach
from tonearm.llm.ragged import (
    unflatten_lists,
    lengths_to_offsets,
    unflatten_strings,
    flatten_lists,
    batch_slices,
)
from tonearm.llm.tasks import as_column, row_sizes, ship_package, sanitize_text
from tonearm.llm.word_cache import CACHED_BATCH_BYTES
from tonearm.session import materialize
from tonearm.sources.files import Location

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<?qB")
# Constant added to a rotated checksum to mask it, as in LevelDB's log format.
_MASK_DELTA = 0xA282EAD8

_READ_BATCH_BYTES = 4 << 20
_INDEX_ENTRY_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, n_bytes long"
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise a document as a record, using two bytes per token id if all fit, otherwise four."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = _PAYLOAD_HEADER.pack(doc_id is not None, doc_id or 0, width)
    payload += ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return length + _checksum(length) + payload + _checksum(payload)


def decode_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Verify each record in ``data``, which may be a whole file, and yield its id and tokens."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_verified_bytes(remaining, _LENGTH.size)
        payload, remaining = _read_verified_bytes(remaining, *_LENGTH.unpack(length))
        has_id, doc_id, width = _PAYLOAD_HEADER.unpack_from(payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload[_PAYLOAD_HEADER.size :], f"<u{width}"
        )


def _checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _read_verified_bytes(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    """Verify the first ``size`` bytes and return them along with the data after their checksum."""
    end = size + _CHECKSUM.size
    if data[size:end] != _checksum(data[:size]):
        raise CorruptRecordError("a record is cut short or doesn't match its checksum")
    return data[:size], data[end:]


class RecordSet:
    """A folder of records and their index, on a file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._records = Location(spark, path) / "records"
        self._index = Location(spark, path) / "index"
        ship_package(spark)

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        end_id: int,
        *,
        doc_id: str | Column = "doc_id",
        text: str | Column = "text",
        files: int | None = None,
    ) -> None:
        """Encode each text in full, append ``end_id``, and write the records sorted by ``doc_id``.

        Files are range-partitioned by id and sort by name; the default is one file per shuffle
        partition. Every row becomes a record: null text produces only ``end_id``, null ids sort
        first, and ties are broken by text. Empty input produces an empty index. Other columns are
        not read. Raises ``FileExistsError`` if the folder already has an index.
        """
        if self._index.exists():
            raise FileExistsError(self._index.path)
        self._records.create_folder()
        df = docs.select(as_column(doc_id).cast("long"), sanitize_text(text)).toDF(
            "id", "text"
        )
        partitioned = (
            df.repartitionByRange(files, "id") if files else df.repartitionByRange("id")
        )
        broadcast_encoder = self._spark.sparkContext.broadcast(encoder)
        write = partial(_write_file, self._records.uri, broadcast_encoder, end_id)
        entries = materialize(
            partitioned.sortWithinPartitions("id", "text").mapInArrow(
                write, _INDEX_ENTRY_SCHEMA
            )
        )

        # Aggregate first so the running sum only processes one row per file.
        token_counts = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(Window.orderBy("file")) - F.col(
            "tokens"
        )
        token_offsets = materialize(
            token_counts.select("file", preceding_tokens.alias("before"))
        )
        index = attach(entries, token_offsets, "file", spread_by="offset")
        index = index.withColumn("start", F.col("start") + F.col("before"))
        index.select(*entries.columns).write.parquet(self._index.path)

    def index(self) -> DataFrame:
        """Return each record's id, global token offset (``start``), token count and file location."""
        return self._spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(self._index.path)

    def read(
        self,
        entries: DataFrame | None = None,
        *,
        seed: int | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Read and verify all indexed records, or only those for the given index ``entries``.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``, which is an array or, if ``packed``,
        the bytes of unsigned 32-bit integers. Rows are in write order or, given a ``seed``, in a
        random order that depends only on the seed and the documents. Only the index is shuffled.
        """
        entries = self.index() if entries is None else entries
        sort_keys = (
            ["start"] if seed is None else [F.xxhash64("start", F.lit(seed)), "start"]
        )
        # Index entries are far smaller than their records, so Spark must not coalesce these partitions.
        num_partitions = max(
            len(self._records.entries()), self._spark.sparkContext.defaultParallelism
        )
        locations = entries.select("start", "file", "offset", "n_bytes")
        sorted_df = locations.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return sorted_df.mapInArrow(
            partial(_read_entries, self._records.uri, packed), schema
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_file(
    folder: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition and yield its index entries, with ``start`` relative to the file."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(row_sizes(batch["text"]), CACHED_BATCH_BYTES)
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.records"
    fs, path = _resolve_file_system(folder)
    tokens_written = 0
    with fs.open_output_stream(f"{path}/{file_name}") as stream:
        for chunk in chain([first_chunk], chunks):
            ids, bounds = flatten_lists(encoder.value.ids(chunk["text"]))
            sequences = [
                np.append(ids[start:end], end_id) for start, end in pairwise(bounds)
            ]
            records = list(map(frame, chunk["id"].to_pylist(), sequences))
            token_offsets = tokens_written + lengths_to_offsets(np.diff(bounds) + 1)
            byte_offsets = stream.tell() + lengths_to_offsets(
                [len(record) for record in records]
            )
            stream.write(b"".join(records))
            tokens_written = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["id"],
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "file": pa.repeat(file_name, len(chunk)),
                    "offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                }
            )


def _read_entries(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for batch in batches:
        for row_slice in batch_slices(batch["n_bytes"].to_numpy(), _READ_BATCH_BYTES):
            doc_ids, sequences = zip(
                *_fetch_records(fs, path, batch[row_slice]), strict=True
            )
            bounds = lengths_to_offsets([len(sequence) for sequence in sequences])
            ids = np.concatenate(sequences).astype("<i4")
            rows = (
                unflatten_strings(ids.view(np.uint8), 4 * bounds)
                if packed
                else unflatten_lists(ids, bounds)
            )
            yield pa.record_batch(
                [
                    pa.array(doc_ids, pa.int64()),
                    batch[row_slice]["start"],
                    np.diff(bounds),
                    rows,
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def _fetch_records(fs: FileSystem, path: str, entries: pa.RecordBatch) -> list[tuple]:
    """Fetch the records for ``entries``, opening each file once and coalescing adjacent reads."""
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    ends = offsets + entries["n_bytes"].to_numpy()
    records_by_row = {}
    for file_index, file_name in enumerate(files.dictionary.to_pylist()):
        rows = np.flatnonzero(files.indices.to_numpy() == file_index)
        rows = rows[np.argsort(offsets[rows])]
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                data = file.read_at(ends[run[-1]] - offsets[run[0]], offsets[run[0]])
                records_by_row.update(
                    zip(run.tolist(), decode_records(data), strict=True)
                )
    return [records_by_row[row] for row in range(len(entries))]
