"""Vectorized feature hashing that converts batches of texts to sparse term vectors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tonearm.llm.ragged import lengths_to_offsets, runs

SPACE, SYMBOL, PICTURE, DIGIT, LETTER, IDEOGRAPH = range(6)

# Sentinel hash for any term that repeats the previous term.
_REPEAT = np.uint64(1)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` is slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[row], self.bounds[row + 1])
        return self.columns[entries], self.values[entries]

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.bounds))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        sums = np.zeros((len(self), *entry_values.shape[1:]))
        nonempty = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty] = np.add.reduceat(
            entry_values, self.bounds[nonempty], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)


def decode_characters(
    texts: Iterable[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points, character classes and offsets of ``texts``.

    Each text is first lowercased and given a trailing space.
    """
    lowered = [text.lower() + " " for text in texts]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    char_classes = _build_character_class_table().take(code_points, mode="clip")
    return (
        code_points.astype(np.uint64),
        char_classes,
        lengths_to_offsets([len(text) for text in lowered]),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def count_ngrams(
    texts: pa.Array, hash_bits: int, longest: int, symbols: bool
) -> SparseRows:
    """Count each text's n-grams of up to ``longest`` terms, hashed to ``hash_bits`` bits.

    A term is a run of letters, a run of digits, a single ideograph or emoji, or, if ``symbols`` is
    set, a run of punctuation. Case is ignored. All consecutive repeats map to one sentinel term,
    so keyword stuffing learned from one word generalizes to all others.
    """
    terms, row_ids = _hash_terms(texts, symbols)
    keys, ngrams = [], terms
    for offset in range(longest):
        if offset:
            ngrams = mix64(ngrams[:-1]) + terms[offset:]
        in_same_row = row_ids[: len(ngrams)] == row_ids[offset:]
        keys.append(
            (row_ids[offset:] << hash_bits | mix64(ngrams) >> (64 - hash_bits))[
                in_same_row
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys)).astype(np.int64)
    run_offsets = runs(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    return SparseRows(
        np.searchsorted(unique_keys, np.arange(len(texts) + 1) << hash_bits),
        (unique_keys & ((1 << hash_bits) - 1)).astype(np.int32),
        np.diff(run_offsets).astype(np.float32),
    )


def _hash_terms(texts: pa.Array, symbols: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every term, in order."""
    code_points, char_classes, offsets = decode_characters(texts.to_pylist())
    is_start = (char_classes == IDEOGRAPH) | (char_classes == PICTURE)
    is_start[runs(char_classes)[:-1]] = True
    starts = np.flatnonzero(is_start)
    positions = np.arange(len(code_points)) - np.repeat(
        starts, np.diff(starts, append=len(code_points))
    )
    terms = np.add.reduceat(
        mix64(positions.view(np.uint64) << 21 | code_points), starts
    )
    is_term = char_classes[starts] > (SPACE if symbols else SYMBOL)
    terms, starts = terms[is_term], starts[is_term]
    counts = np.diff(np.searchsorted(starts, offsets))
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    terms[1:][(terms[1:] == terms[:-1]) & (row_ids[1:] == row_ids[:-1])] = _REPEAT
    return terms, row_ids


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify code points up to U+20000, an ideograph whose class is used for all higher ones."""
    return np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x20001)],
        np.uint8,
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    is_wide = unicodedata.east_asian_width(character) == "W"
    if category in "LM":
        return IDEOGRAPH if is_wide else LETTER
    if category == "S" and is_wide:
        return PICTURE
    return {"N": DIGIT, "P": SYMBOL, "S": SYMBOL}.get(category, SPACE)
