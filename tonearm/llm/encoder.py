"""Compute token ids and character spans from a ``tokenizers`` vocabulary file."""

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from tonearm.llm.ragged import lengths_to_offsets, flatten_strings, flatten_lists
from tonearm.llm.word_cache import WordCache


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE = _make_byte_mask(b" \t\n\r")
_ALPHANUMERIC = _make_byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _make_byte_mask(string.punctuation.encode())
# ASCII control characters, space, and the UTF-8 lead bytes of all other Unicode whitespace.
_MAY_START_SPACE = _make_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# A word of Latin-1 letters, which the byte-level regex never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to Latin-1, and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class Encoder:
    """Text encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Padding, truncation and trimming are disabled. Plain byte-level BPE is sped up by a word cache;
    any other tokenizer receives each text unsplit. Executors don't need the file at ``path``.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_bytes())
        definition |= dict.fromkeys(["padding", "truncation", "post_processor"])
        self._definition = json.dumps(definition)
        self._added_tokens = [token["content"] for token in definition["added_tokens"]]
        self._by_word = _is_plain_byte_level(definition)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                map(self._library_ids, texts.to_pylist()), pa.list_(pa.int32())
            )
        data, offsets = flatten_strings(texts)
        is_split_point = _find_split_points(data)
        for token in self._added_tokens:
            # Added tokens are matched before the regex runs, so don't split texts containing them.
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_split_point[offsets[row] : offsets[row + 1]] = False
        return self._cache.encode(data, offsets, is_split_point)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated ``texts``.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        data, offsets = flatten_strings(texts)
        byte_to_char = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, out=byte_to_char[1:])
        if self._by_word:
            token_offsets = lengths_to_offsets(
                self._token_bytes[flatten_lists(self.ids(texts))[0]]
            )
            return (
                byte_to_char[token_offsets[:-1] + 1] - 1,
                byte_to_char[token_offsets[1:]],
            )
        texts_with_starts = zip(
            texts.to_pylist(), byte_to_char[offsets[:-1]], strict=True
        )
        return tuple(
            np.concatenate(
                [self._library_spans(text) + start for text, start in texts_with_starts]
            ).T
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word, calling the BPE model directly for plain words, which is twice as fast."""
        if not _PLAIN_WORD.fullmatch(word):
            return self._library_ids(word)
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return [token.id for token in self._model.tokenize(byte_level_word)]

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _library_spans(self, text: str) -> np.ndarray:
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(offsets, np.int32).reshape(-1, 2)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word_ids)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. One vocabulary character encodes one byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        return lengths


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits in any context.

    These are the last whitespace before a visible character, and punctuation after an alphanumeric.
    """
    is_split_point = np.zeros(len(data), bool)
    is_split_point[:-1] = _WHITESPACE[data[:-1]] & ~_MAY_START_SPACE[data[1:]]
    is_split_point[1:] |= _ALPHANUMERIC[data[:-1]] & _PUNCTUATION[data[1:]]
    return is_split_point


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and encodes losslessly."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
    )
