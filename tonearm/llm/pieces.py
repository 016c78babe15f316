"""SentencePiece encoding that maps each piece to its byte offsets in the original text.

Text is normalised here using the model's precompiled character map, recording the source offset of
every output byte. SentencePiece then runs segmentation only, with its own normalisation disabled,
and the piece boundaries are mapped back through the recorded offsets.
"""

import re
from collections import defaultdict
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tonearm.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer
from tonearm.llm.ragged import unflatten_lists, lengths_to_offsets, flatten_lists
from tonearm.llm.tasks import as_column, apply_in_batches, sanitize_text
from tonearm.llm.word_cache import WordCache

# Alignments use far more memory than ids, while a word evicted from the cache is cheap to re-encode.
_PORTION_BYTES, _CACHE_BYTES = 1 << 20, 12 << 20

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECE, _TRAINING, _NORMALIZER = 1, 2, 3
_SURFACE, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_IS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5
# Enum values for the piece type and the model type.
_USER_DEFINED, _BPE = 4, 2

# A normaliser spec with no character map that neither adds nor collapses spaces. Appending it to a
# serialised model overrides the model's own spec, because protobuf keeps a field's last value.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """Encode and decode columns with a SentencePiece model. Executors don't need the model file."""

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        model = _parse_protobuf_fields(self._serialized)
        trainer_spec = _parse_last_field_values(b"".join(model[_TRAINING]))
        normalizer_spec = _parse_last_field_values(b"".join(model[_NORMALIZER]))
        pieces = [_parse_last_field_values(piece) for piece in model[_PIECE]]
        symbols = [
            piece[_SURFACE]
            for piece in pieces
            if piece.get(_PIECE_KIND) == _USER_DEFINED
        ]
        self._normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), symbols),
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(_MARKS_SPACES, True)),
        )
        spans_words = re.compile("[^▁]▁").search
        self._by_word = (
            trainer_spec.get(_MODEL_KIND) == _BPE
            and trainer_spec.get(_BYTE_FALLBACK, False)
            and not any(spans_words(piece[_SURFACE].decode()) for piece in pieces)
        )

    def encode(
        self,
        text: str | Column = "text",
        *,
        add_end: bool = True,
        round_trip: bool = False
    ) -> Column:
        """Encode the full text into a struct of SentencePiece ``ids`` and their byte ``offsets``.

        Piece ``i`` covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If one
        character produces several pieces, the last gets its span and the others get an empty span,
        as does the EOS id. ``round_trip`` adds the text ``decoded`` from the ids in the same pass.
        Null text is treated as empty. The result depends only on the text and needs no shuffle.
        """
        schema = "ids array<int>, offsets array<int>" + (
            ", decoded string" if round_trip else ""
        )
        encode = partial(self.encode_texts, add_end=add_end, round_trip=round_trip)
        return apply_in_batches(
            encode, schema, sanitize_text(text), portion_bytes=_PORTION_BYTES
        )

    def decode(self, ids: str | Column = "ids") -> Column:
        """Decode an array of ids to text. Null ids are skipped; a null array is treated as empty."""
        non_null_ids = F.array_compact(as_column(ids).cast("array<int>"))
        return apply_in_batches(self.decode_ids, "string", non_null_ids)

    def encode_texts(
        self, texts: pa.Array, add_end: bool, round_trip: bool
    ) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized, alignments = zip(
            *map(self._normalizer.normalize, raw_texts), strict=True
        )
        ids, lengths, bounds = self._segment(normalized)
        offsets = [
            alignment[lengths_to_offsets(lengths[start:end])]
            for alignment, (start, end) in zip(
                alignments, pairwise(bounds), strict=True
            )
        ]
        if add_end:
            if self._decoder.eos_id() < 0:
                raise ValueError("this model has no end id")
            ids = np.insert(ids, bounds[1:], self._decoder.eos_id())
            bounds = bounds + np.arange(len(bounds))
            offsets = [
                np.append(piece_offsets, piece_offsets[-1]) for piece_offsets in offsets
            ]
        fields = {
            "ids": unflatten_lists(ids, bounds),
            "offsets": unflatten_lists(
                np.concatenate(offsets), bounds + np.arange(len(bounds))
            ),
        }
        if round_trip:
            fields["decoded"] = self.decode_ids(fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = flatten_lists(id_lists)
        texts = [
            self._decoder.decode(ids[a:b]) if a < b else "" for a, b in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _segment(
        self, texts: tuple[bytes, ...]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment normalised texts, returning piece ids, their byte lengths and per-text bounds."""
        if self._by_word:
            data = np.frombuffer(b"".join(texts), np.uint8)
            text_bounds = lengths_to_offsets([len(text) for text in texts])
            ids, bounds = flatten_lists(
                self._cache.encode(data, text_bounds, _find_word_starts(data))
            )
            return ids, self._piece_bytes[ids], bounds
        # An unknown piece's length can't be derived from its id, so encode to piece strings.
        rows = [self._segmenter.encode_as_pieces(text.decode()) for text in texts]
        pieces = list(chain.from_iterable(rows))
        ids = np.array(
            [self._segmenter.piece_to_id(piece) for piece in pieces], np.int32
        )
        utf8_lengths = np.array([len(piece.encode()) for piece in pieces], np.int32)
        lengths = np.where(
            ids == self._segmenter.unk_id(), utf8_lengths, self._piece_bytes[ids]
        )
        return ids, lengths, lengths_to_offsets([len(row) for row in rows])

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segmenter.encode, _CACHE_BYTES)

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        model = self._segmenter
        ids = range(self._segmenter.get_piece_size())
        utf8_lengths = [len(model.id_to_piece(piece_id).encode()) for piece_id in ids]
        return np.where([model.is_byte(piece_id) for piece_id in ids], 1, utf8_lengths)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte in each run of whitespace markers."""
    first, second, third = SPACE_MARK
    is_marker = np.zeros(len(data), bool)
    is_marker[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_marker[3:] &= ~is_marker[:-3]
    return is_marker


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values per field: varints as integers, the rest as bytes."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields


def _parse_last_field_values(message: bytes) -> dict:
    return {
        number: values[-1] for number, values in _parse_protobuf_fields(message).items()
    }
