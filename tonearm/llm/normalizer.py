"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tonearm.llm.ragged import expand_ranges

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's compiled replacement rules: a double-array trie, then the replacement strings.

    ``symbols`` are the model's user-defined pieces, which override all rules and are left unchanged.
    """

    def __init__(self, charsmap: bytes, symbols: Sequence[bytes] = ()):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_a_rule = (units >> 8 & 1).astype(bool)
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the rules by greedy longest-prefix matching, leaving other characters unchanged.

        Returns the output bytes, the offset in ``text`` of the prefix that produced each one, and
        a mask of the bytes of ``text`` at which a prefix starts.
        """
        data = np.frombuffer(text, np.uint8)
        is_start = (data & 0xC0) != 0x80
        match_lengths, rules = self._longest_prefixes(text, is_start)
        match_starts, match_end = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= match_end:
                match_end = start + match_lengths[start]
                is_start[start + 1 : match_end] = False
                if rules[start] >= 0:
                    match_starts.append(start)
        src_offsets = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_start
        )
        if not match_starts:
            return data, src_offsets, is_start

        starts = np.array(match_starts)
        replacement_offsets = rules[match_starts]
        lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        repeats = np.ones(len(data), np.int64)
        repeats[expand_ranges(starts, match_lengths[starts])[1]] = 0
        repeats[starts] = lengths
        result = np.repeat(data, repeats)
        output_indices = expand_ranges(np.cumsum(repeats)[starts] - lengths, lengths)[1]
        result[output_indices] = self._replacements[
            expand_ranges(replacement_offsets, lengths)[1]
        ]
        return result, np.repeat(src_offsets, repeats), is_start

    def _longest_prefixes(
        self, text: bytes, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's length and replacement offset (-1 if none) at each byte."""
        data = np.frombuffer(text, np.uint8)
        match_lengths = np.zeros(len(data), np.int32)
        rules = np.full(len(data), -1, np.int32)
        if len(self._labels):
            # Traverse the trie from every character at once, one byte deeper per iteration.
            starts, depth = np.flatnonzero(is_start), 0
            nodes = np.full(len(starts), self._offsets[0])
            while len(starts):
                next_bytes = data.take(starts + depth, mode="clip")
                nodes ^= next_bytes
                has_transition = (self._labels[nodes] == next_bytes) & (
                    starts + depth < len(data)
                )
                starts = starts[has_transition]
                nodes = nodes[has_transition]
                depth = depth + 1
                is_match = self._ends_a_rule[nodes]
                nodes ^= self._offsets[nodes]
                match_lengths[starts[is_match]], rules[starts[is_match]] = (
                    depth,
                    self._values[nodes[is_match]],
                )
        for symbol in self._symbols.finditer(text) if self._symbols else ():
            match_lengths[symbol.start()], rules[symbol.start()] = len(symbol[1]), -1
        return match_lengths, rules


@dataclass(frozen=True)
class Normalizer:
    """Applies the character map, then the model's whitespace rules."""

    character_map: CharacterMap
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        data, src_offsets, is_start = self.character_map.apply(text)
        src_offsets = np.append(src_offsets, np.int32(len(text)))
        start = 0
        if self.squeezes_spaces:
            start = _skip_leading_spaces(data, src_offsets, is_start)
            data, src_offsets = _collapse_spaces(data, src_offsets)
        if start == len(text):
            return b"", src_offsets[-1:]
        normalized = data.tobytes()
        space = SPACE_MARK if self.marks_spaces else b" "
        if self.marks_spaces:
            normalized = normalized.replace(b" ", space)
            src_offsets = np.repeat(
                src_offsets, np.append(np.where(data == _SPACE, len(space), 1), 1)
            )
        if self.adds_space and not self.space_is_suffix:
            normalized = space + normalized
            src_offsets = np.append(np.full(len(space), start, np.int32), src_offsets)
        if self.squeezes_spaces:
            normalized = normalized.decode().rstrip(space.decode()).encode()
            src_offsets = src_offsets[: len(normalized) + 1]
        if self.adds_space and self.space_is_suffix:
            normalized += space
            src_offsets = np.append(src_offsets, src_offsets[-1:].repeat(len(space)))
        return normalized, src_offsets


def _skip_leading_spaces(
    data: np.ndarray, src_offsets: np.ndarray, is_start: np.ndarray
) -> int:
    """Return the source offset of the first prefix that doesn't map to exactly one space."""
    for i, start in enumerate(np.flatnonzero(is_start)):
        if src_offsets[i] != start or data[i] != _SPACE or src_offsets[i + 1] == start:
            return start
    return len(is_start)


def _collapse_spaces(
    data: np.ndarray, src_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces and collapse each run to the spaces produced by its first prefix."""
    is_space = data == _SPACE
    run_start = np.maximum.accumulate((np.arange(len(data)) + 1) * ~is_space)
    is_extra = is_space & (
        (run_start == 0) | (src_offsets[:-1] != src_offsets[run_start])
    )
    return data[~is_extra], src_offsets[np.append(~is_extra, True)]
