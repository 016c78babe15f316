"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the counts don't add up to
what a model is trained on. This module instead joins the document's tokens to its sections by
character span, so section counts always sum to the document total.

Sections are an ``array<struct<name, length>>`` of consecutive ranges from the start of the text.
Build one with ``split_after``, ``sections_from_spans`` or ``concat_fields``.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.encoder import Encoder
from tonearm.llm.ragged import (
    unflatten_lists,
    lengths_to_offsets,
    flatten_lists,
    expand_ranges,
)
from tonearm.llm.tasks import as_column, apply_in_batches, sanitize_text
from tonearm.llm.word_cache import CACHED_BATCH_BYTES

SENTENCE_END = r"[.!?] |\n"


class AttributionRule(StrEnum):
    """How to attribute a token that crosses a section boundary."""

    FIRST = "first"
    """Assign it to the section containing its first character."""
    LAST = "last"
    """Assign it to the section containing its last character."""
    MAJORITY = "majority"
    """Assign it to the section with the largest character overlap; ties go to the later section."""
    PROPORTIONAL = "proportional"
    """Split it across sections in proportion to their character overlap."""


def split_after(text: str | Column, pattern: str, name: str) -> Column:
    """Split ``text`` into sections named ``name`` after each bounded-length ``pattern`` match."""
    segments = F.split(sanitize_text(text), rf"(?<={pattern})(?!\z)")
    return F.transform(
        segments, lambda segment: _make_section(F.lit(name), F.length(segment))
    )


def sections_from_spans(spans: str | Column) -> Column:
    """Build sections from an ``array<struct<name, start, end>>`` of 0-based, end-exclusive spans.

    Spans may be in any order; those missing a start or end are ignored. An overlapping span is
    truncated at the start of the next. Gaps between spans become sections with a null name.
    """

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "name"))
        )

    def to_section_and_gap(span: Column, next_span: Column) -> Column:
        start = F.greatest(span["start"], F.lit(0))
        end = F.greatest(F.least(span["end"], next_span["start"]), start)
        return F.array(
            _make_section(span["name"], end - start),
            _make_gap_section(next_span["start"] - end),
        )

    valid_spans = F.filter(as_column(spans), lambda span: span["end"] >= span["start"])
    sorted_spans = F.sort_array(F.transform(valid_spans, to_sort_key))
    next_spans = F.slice(sorted_spans, 2, F.greatest(F.size(sorted_spans), F.lit(0)))
    leading_gap = F.array(_make_gap_section(F.get(sorted_spans, 0)["start"]))
    return F.concat(
        leading_gap, F.flatten(F.zip_with(sorted_spans, next_spans, to_section_and_gap))
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate ``fields`` and return the text and its sections. Separators are unnamed."""
    texts = [sanitize_text(field) for field in fields]
    sections = []
    for field, text in zip(fields, texts, strict=True):
        sections += [
            _make_gap_section(F.lit(len(separator))),
            _make_section(F.lit(field), F.length(text)),
        ]
    return F.concat_ws(separator, *texts), F.array(*sections[1:])


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    sections: Column,
    *,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    rule: AttributionRule = AttributionRule.MAJORITY,
) -> DataFrame:
    """Return one row of token counts per section of each row in ``docs``, without a shuffle.

    The output has ``doc_id``, the ``section`` name, its ``start`` and ``end`` character offsets,
    ``n_tokens`` (attributed by ``rule``), ``n_crossing`` (tokens shared with other sections) and
    ``doc_tokens`` (the document total). Only the proportional rule yields fractional counts.

    Text after the last section forms a section with a null name, and sections are truncated at the
    end of the text. Empty unnamed sections are dropped, but every input row yields at least one
    output row: null text and null section arrays are treated as empty. Ids may be null or
    duplicated, and other columns are not read.
    """
    inputs = docs.select(
        as_column(doc_id).alias("doc_id"),
        sanitize_text(text).alias("text"),
        sections.alias("cuts"),
    )
    trailing_gap = F.array(_make_gap_section(F.octet_length("text")))
    padded = inputs.withColumn(
        "cuts", F.coalesce(F.concat("cuts", trailing_gap), trailing_gap)
    )
    counts = apply_in_batches(
        partial(_attribute_tokens, encoder, AttributionRule(rule)),
        "array<struct<start long, end long, n_tokens double, n_crossing long, doc_tokens long>>",
        F.col("text"),
        F.length("text"),
        F.col("cuts.length"),
        portion_bytes=CACHED_BATCH_BYTES,
    )
    exploded = (
        padded.select(
            "doc_id", F.col("cuts.name").alias("names"), counts.alias("counts")
        )
        .select(
            "doc_id", "names", F.posexplode_outer("counts").alias("place", "counted")
        )
        .select(
            "doc_id",
            F.get("names", F.col("place")).alias("section"),
            "counted.*",
            "place",
        )
    )
    is_placeholder = (F.col("place") == 0) & (F.col("doc_tokens") == 0)
    should_keep = (
        (F.col("end") > F.col("start")) | F.col("section").isNotNull() | is_placeholder
    )
    count_type = "double" if rule == AttributionRule.PROPORTIONAL else "long"
    return (
        exploded.filter(should_keep)
        .drop("place")
        .withColumn("n_tokens", F.col("n_tokens").cast(count_type))
    )


def _make_section(name: Column, length: Column) -> Column:
    length = F.greatest(length.cast("long"), F.lit(0))
    return F.struct(name.cast("string").alias("name"), length.alias("length"))


def _make_gap_section(length: Column) -> Column:
    return _make_section(F.lit(None), length)


def _attribute_tokens(
    encoder: Encoder,
    rule: AttributionRule,
    texts: pa.Array,
    characters: pa.Array,
    cuts: pa.Array,
) -> pa.Array:
    """Join tokens to sections using character offsets into the concatenated texts."""
    lengths, list_offsets = flatten_lists(cuts)
    row_ids = np.repeat(np.arange(len(texts)), np.diff(list_offsets))
    text_offsets = lengths_to_offsets(characters.to_numpy())
    raw_offsets = lengths_to_offsets(lengths)
    starts = np.minimum(
        raw_offsets[:-1] - raw_offsets[list_offsets[:-1]][row_ids],
        characters.to_numpy()[row_ids],
    )
    boundaries = np.append(text_offsets[row_ids] + starts, text_offsets[-1])

    n_tokens, n_crossing = _interval_join(*encoder.spans(texts), boundaries, rule)
    doc_totals = np.add.reduceat(n_tokens, list_offsets[:-1]).round().astype(np.int64)
    section_counts = pa.StructArray.from_arrays(
        [
            starts,
            starts + np.diff(boundaries),
            n_tokens,
            n_crossing,
            doc_totals[row_ids],
        ],
        ["start", "end", "n_tokens", "n_crossing", "doc_tokens"],
    )
    return unflatten_lists(section_counts, list_offsets)


def _interval_join(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Count the attributed and boundary-crossing tokens of each interval between ``boundaries``."""
    n_sections = len(boundaries) - 1
    char_to_section = np.repeat(
        np.arange(n_sections, dtype=np.int32), np.diff(boundaries)
    )
    first, last = char_to_section[starts], char_to_section[np.maximum(ends - 1, starts)]
    is_crossing = first != last
    contained_counts = np.bincount(first[~is_crossing], minlength=n_sections)

    starts, ends, first, last = (
        values[is_crossing] for values in (starts, ends, first, last)
    )
    token_idx, section_idx = expand_ranges(first, last - first + 1)
    overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
    if rule == AttributionRule.PROPORTIONAL:
        weights = overlap / (ends - starts)[token_idx]
    elif rule == AttributionRule.MAJORITY:
        priority = overlap * n_sections + section_idx
        weights = (
            priority
            == np.maximum.reduceat(priority, lengths_to_offsets(last - first + 1)[:-1])[
                token_idx
            ]
        )
    else:
        weights = (
            section_idx == (first if rule == AttributionRule.FIRST else last)[token_idx]
        )
    token_counts = contained_counts + np.bincount(
        section_idx, weights, n_sections
    ).astype(np.float64)
    return token_counts, np.bincount(section_idx[overlap > 0], minlength=n_sections)
