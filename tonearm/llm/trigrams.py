"""Per-language text likelihoods based on character trigram frequencies."""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.ragged import unflatten_lists, batch_slices
from tonearm.llm.tasks import (
    BATCH_BYTES,
    apply_in_batches,
    row_sizes,
    ship_package,
    sanitize_text,
)
from tonearm.llm.terms import LETTER, SparseRows, decode_characters, mix64
from tonearm.llm.web import language_code

UNKNOWN_LANGUAGE = "und"
"""Language code for text that matches none of the languages a model was trained on."""

_HASH_BITS = 17
# Fraction of each language's trigrams assumed to be noise, such as names and quotations.
_NOISE = 0.01


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log ratios of hashed trigram frequencies to a uniform baseline.

    The last language is ``UNKNOWN_LANGUAGE``, in which all trigrams are equally likely. It scores
    highest for unseen scripts and random letters, but not for a close relative of a known language.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str | Column = "text",
        language: str | Column = "lang",
    ) -> TrigramModel:
        """Fit the model by counting trigrams, ignoring rows without a language code.

        Counts are pre-aggregated in each task, so the shuffled and collected data has a fixed size
        per language. If no row has a code, the model contains only ``UNKNOWN_LANGUAGE``.
        """
        ship_package(docs.sparkSession)
        bucket_counts = (
            docs.select(
                language_code(language).alias("language"),
                sanitize_text(text).alias("text"),
            )
            .filter(F.col("language") != UNKNOWN_LANGUAGE)
            .mapInArrow(_count_trigrams, "language string, bucket long, count long")
            .groupBy("language", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(bucket_counts["language"].unique().to_pylist())
        language_ids = pc.index_in(
            bucket_counts["language"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages) + 1, 1 << _HASH_BITS))
        counts[language_ids, bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "count"
        ].to_numpy()
        counts[-1] = 1
        ratios = (1 - _NOISE) * counts / counts.mean(axis=1, keepdims=True) + _NOISE
        return cls((*languages, UNKNOWN_LANGUAGE), np.log(ratios).astype(np.float32))

    def evidence(self, text: str | Column) -> Column:
        """Return a struct of the full text's ``n_letters`` and per-language ``log_likelihood``."""
        return_type = "n_letters long, log_likelihood array<double>"
        return apply_in_batches(self._evidence, return_type, sanitize_text(text))

    def _evidence(self, texts: pa.Array) -> pa.Array:
        trigrams = _hash_trigrams(texts)
        # Divide by 3 because each letter appears in three highly correlated trigrams.
        scores = np.stack(
            [
                trigrams.row_sums(ratios[trigrams.columns]) / 3
                for ratios in self.log_ratios
            ],
            1,
        )
        log_likelihoods = unflatten_lists(
            scores.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )
        return pa.StructArray.from_arrays(
            [np.diff(trigrams.bounds), log_likelihoods], ["n_letters", "log_likelihood"]
        )


def _hash_trigrams(texts: pa.Array) -> SparseRows:
    """Hash the trigram centered on each letter, treating all non-letters as the same character."""
    code_points, char_classes, offsets = decode_characters(
        map(_unescape_html, texts.to_pylist())
    )
    is_letter = char_classes >= LETTER
    code_points = np.pad(code_points * is_letter, 1)
    trigrams = (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
        is_letter
    ]
    buckets = (mix64(trigrams) >> (64 - _HASH_BITS)).view(np.int64)
    row_offsets = np.searchsorted(np.flatnonzero(is_letter), offsets)
    return SparseRows(row_offsets, buckets, np.broadcast_to(1, len(buckets)))


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # A numeric character reference exceeds Python's integer digit limit.
        return text


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for batch_slice in batch_slices(row_sizes(texts), BATCH_BYTES):
                buckets = _hash_trigrams(texts[batch_slice]).columns
                totals[language.as_py()] += np.bincount(
                    buckets, minlength=1 << _HASH_BITS
                )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        languages = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": languages, "bucket": buckets, "count": counts[buckets]}
        )
