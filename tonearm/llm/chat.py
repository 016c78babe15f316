"""Format conversations as training text with a loss mask, and parse them back into turns."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm.llm.chat_template import ChatTemplate, Turn
from tonearm.llm.tasks import as_column, ship_package, sanitize_text

_CONTENT_SCHEMA = (
    "part struct<block: long, piece: int>, text string,"
    " loss_spans array<struct<start: int, end: int>>"
)
_PART_SCHEMA = f"{_CONTENT_SCHEMA}, n_turns int, n_escaped int, is_whole boolean"
_TURN_SCHEMA = (
    "part struct<block: long, piece: int>, place int, role string, text string"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS, _BATCH_CHARS = 4096, 4 << 20


@dataclass(frozen=True)
class ChatFormatter:
    """Formats turns with ``template`` and builds a loss mask over the content of ``loss_roles``.

    A conversation is split into parts of at most ``part_turns`` turns; a part ends early once it
    reaches ``part_chars`` characters. Parts are distributed across tasks, so conversation length is
    unbounded. Concatenating their texts in ``part`` order gives the full conversation.
    """

    template: ChatTemplate = ChatTemplate()
    loss_roles: Collection[str] = ("assistant",)
    part_turns: int = 256
    part_chars: int = 1 << 20

    def format(
        self,
        turns_df: DataFrame,
        *,
        conv_id: str | Column = "conv_id",
        turn: str | Column = "turn",
        role: str | Column = "role",
        text: str | Column = "text",
    ) -> DataFrame:
        """Format turns into one row per conversation part.

        Rows have ``conv_id``, ``part``, ``text``, ``loss_spans``, ``n_turns``, ``n_escaped`` and
        ``is_whole``. Spans are 0-based, end-exclusive code point offsets into the part's text.
        ``is_whole`` marks a single-part conversation with all turn numbers in ``[0, part_turns)``.

        Every input row is a turn, including duplicates. Turns are ordered by number, nulls last,
        with ties broken by role and text. A null role or text is treated as empty, and rows with a
        null id form one conversation. Other columns are ignored.
        """
        df = turns_df.select(
            as_column(conv_id).alias("conv_id"),
            as_column(turn).alias("turn"),
            sanitize_text(role).alias("role"),
            sanitize_text(text).alias("text"),
        )
        block = F.coalesce(F.floor(F.col("turn") / self.part_turns), F.lit(2**63 - 1))
        df = df.withColumn("block", block)
        # A sentinel row with a null turn sorts first in block 0 and signals that other blocks exist.
        sentinels_df = (
            df.where("block != 0").select("conv_id", F.lit(0).alias("block")).distinct()
        )
        sorted_df = (
            df.unionByName(sentinels_df, allowMissingColumns=True)
            .repartition("conv_id", "block")
            .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        )
        return _map_partitions(sorted_df.drop("turn"), self._parts, _PART_SCHEMA)

    def parse(self, parts_df: DataFrame) -> DataFrame:
        """Parse formatted parts into turns, each with its ``part`` and index in it (``place``)."""
        return _map_partitions(
            parts_df.select("conv_id", "part", "text"), self._turns, _TURN_SCHEMA
        )

    def digests(self, parts_df: DataFrame) -> DataFrame:
        """Compute counts and SHA-256 digests per conversation by parsing its formatted parts.

        ``turns_sha256`` covers the role, newline, text and newline of each parsed turn, and
        ``loss_sha256`` the unescaped text in the loss spans. Parts marked ``is_whole`` are hashed
        before the shuffle. Partial digests can't be merged, so the parts of any other conversation
        are shuffled to a single task and streamed through it one at a time.
        """
        projected_df = parts_df.select(
            "conv_id", "part", "text", "loss_spans", "is_whole"
        )
        reduced_df = _map_partitions(
            projected_df, self._digest_wholes, f"{_CONTENT_SCHEMA}, {_DIGEST_SCHEMA}"
        )
        sorted_df = reduced_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
        return _map_partitions(sorted_df, self._digest_others, _DIGEST_SCHEMA)

    def _parts(self, rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), group in groupby(rows, itemgetter("conv_id", "block")):
            first_row = next(group)
            is_sentinel = first_row["text"] is None
            turn_rows = group if is_sentinel else chain([first_row], group)
            batches = chain(
                _batch_rows(turn_rows, self.part_turns, self.part_chars), [None]
            )
            for batch_index, (batch, next_batch) in enumerate(pairwise(batches)):
                turns = [Turn(row["role"], row["text"]) for row in batch]
                text, parsed_turns, escaped_count = self.template.render(turns)
                loss_turns = [
                    parsed
                    for parsed in parsed_turns
                    if parsed.turn.role in self.loss_roles
                ]
                yield {
                    "conv_id": conv_id,
                    "part": (block, batch_index),
                    "text": text,
                    "loss_spans": [(parsed.start, parsed.end) for parsed in loss_turns],
                    "n_turns": len(turns),
                    "n_escaped": escaped_count,
                    "is_whole": not (is_sentinel or block or batch_index or next_batch),
                }

    def _turns(self, parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            for index, parsed in enumerate(self.template.parse(part["text"])):
                yield part | parsed.turn._asdict() | {"place": index}

    def _digest_wholes(self, parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            yield self._digest(part["conv_id"], [part]) if part["is_whole"] else part

    def _digest_others(self, rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first_row = next(group)
            is_digest = first_row["text"] is None
            yield (
                first_row
                if is_digest
                else self._digest(conv_id, chain([first_row], group))
            )

    def _digest(self, conv_id: object, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            row["formatted_chars"] += len(part["text"])
            for parsed in self.template.parse(part["text"]):
                row["n_turns"] += 1
                turns_hash.update(f"{parsed.turn.role}\n{parsed.turn.text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = self.template.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                row["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        return row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, producing ``conv_id`` plus ``output_ddl``."""
    ship_package(df.sparkSession)
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        for output_batch in _batch_rows(results, _BATCH_ROWS, _BATCH_CHARS):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _batch_rows(
    rows: Iterable[dict], max_rows: int, max_chars: int
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing on reaching ``max_rows`` or ``max_chars`` of text."""
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += len(row.get("text") or "")
        if len(batch) == max_rows or char_count >= max_chars:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
