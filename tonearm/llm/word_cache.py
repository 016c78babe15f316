"""Word-level tokenization cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonearm.llm.ragged import unflatten_lists, unflatten_strings, flatten_lists

# Each batch requires a full scan of the cache, so use larger batches to amortize the cost.
CACHED_BATCH_BYTES = 2 << 20

_OFFSET_BYTES = 12


class WordCache:
    """LRU cache of token ids by word. Past ``capacity`` bytes, it evicts down to half that size."""

    def __init__(self, tokenize: Callable[[str], list[int]], capacity: int = 32 << 20):
        self._tokenize = tokenize
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._last_use = np.empty(0, np.int32)
        self._uses = 0

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``. ``is_word_start`` is a per-byte mask."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = unflatten_strings(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_lists(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side (the requested words) and probe with the cache.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        slots = np.full(len(words), -1)
        slots[query_indices[hits]] = hits
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        if len(misses):
            ids = (self._tokenize(word.decode()) for word in misses.to_pylist())
            self._ids = pa.concat_arrays(
                [self._ids, pa.array(ids, self._ids.type, size=len(misses))]
            )
            self._words = pa.concat_arrays([self._words, misses])
            self._last_use = np.pad(self._last_use, (0, len(misses)))
        self._uses += 1
        self._last_use[slots] = self._uses
        token_ids = self._ids.take(slots)
        if self.nbytes > self._capacity:
            self._evict()
        return token_ids

    def _evict(self) -> None:
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
        )
        mru_order = np.argsort(-self._last_use, kind="stable")
        retained = mru_order[
            np.cumsum(sizes[mru_order] + _OFFSET_BYTES) <= self._capacity // 2
        ]
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._last_use = self._last_use[retained]
