"""Test token attribution against a brute-force comparison of tokenizer offsets and sections."""

import re
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tonearm.llm import plans
from tonearm.llm.token_counts import (
    AttributionRule,
    count_tokens,
    sections_from_spans,
    concat_fields,
    split_after,
)
from tonearm.session import summary_frame


def attribute_tokens(tokens, sections, rule: AttributionRule) -> list[tuple]:
    counts = [0] * len(sections)
    crossing = [0] * len(sections)
    for start, end in tokens:
        overlaps = {n: min(end, b) - max(start, a) for n, (a, b) in enumerate(sections)}
        matches = {n: overlap for n, overlap in overlaps.items() if overlap > 0}
        best_match = max(matches, key=lambda n: (matches[n], n))
        assigned = {
            AttributionRule.FIRST: min(matches),
            AttributionRule.LAST: max(matches),
            AttributionRule.MAJORITY: best_match,
        }.get(rule)
        for n, overlap in matches.items():
            counts[n] += overlap / (end - start) if assigned is None else n == assigned
            crossing[n] += len(matches) > 1
    return [
        (*sections[n], counts[n], crossing[n], len(tokens))
        for n in range(len(sections))
    ]


def expected_rows(
    tokenizer, rows, pattern: str, section_name: str, rule: AttributionRule
) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        bounds = accumulate(
            map(len, re.split(rf"(?:{pattern})(?!\Z)", text or "")), initial=0
        )
        counts = attribute_tokens(
            tokenizer.encode(text or "").offsets, list(pairwise(bounds)), rule
        )
        expected += [(doc_id, section_name, *section) for section in counts]
    return expected


@pytest.mark.parametrize("rule", AttributionRule)
def test_attributes_tokens_that_cross_section_boundaries(
    spark, encoder, tokenizer, rule
):
    texts = [*EDGE_CASE_TEXTS, "international attention to the station", prose(1, 200)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    sections = split_after("text", "[tnの ]", "cut")
    counts_df = count_tokens(documents(spark, rows), encoder, sections, rule=rule)
    assert_same_rows(
        counts_df, expected_rows(tokenizer, rows, "(?<=[tnの ])", "cut", rule)
    )


def test_field_and_separator_counts_sum_to_document_total(spark, encoder):
    rows = [(1, "Hello", "world again"), (2, None, None)]
    posts_df = summary_frame(spark, rows, "doc_id int, title string, body string")
    text, sections = concat_fields(["title", "body"], separator=": ")
    assert collect_sorted_rows(
        count_tokens(posts_df, encoder, sections, text=text)
    ) == [
        (1, None, 5, 7, 1, 1, 4),
        (1, "body", 7, 18, 2, 1, 4),
        (1, "title", 0, 5, 1, 0, 4),
        (2, None, 0, 2, 2, 0, 2),
        (2, "body", 2, 2, 0, 0, 2),
        (2, "title", 0, 0, 0, 0, 2),
    ]


def test_spans_with_gaps_overlaps_and_nulls(spark, encoder):
    spans = [("c", 13, 99), ("b", 7, 16), None, ("x", None, 3), ("a", -2, 3)]
    rows = [(1, "one two three four", spans), (2, "one two", None), (3, None, [])]
    ddl = (
        "doc_id int, text string, spans array<struct<name string, start int, end int>>"
    )
    counts_df = count_tokens(
        summary_frame(spark, rows, ddl), encoder, sections_from_spans("spans")
    )
    assert collect_sorted_rows(counts_df.drop("n_crossing", "doc_tokens")) == [
        (1, None, 3, 7, 1),
        (1, "a", 0, 3, 1),
        (1, "b", 7, 13, 1),
        (1, "c", 13, 18, 1),
        (2, None, 0, 7, 2),
        (3, None, 0, 0, 0),
    ]


def test_counts_long_text_without_truncation_and_handles_empty_input(
    spark, encoder, tokenizer
):
    text = "\n".join(prose(n, 1000) for n in range(50))
    lines = split_after("text", r"\n", "line")
    counts_df = count_tokens(documents(spark, [(1, text)]), encoder, lines)
    totals_df = counts_df.agg(F.count("*"), F.sum("n_tokens"))
    assert collect_sorted_rows(totals_df) == [(50, len(tokenizer.encode(text)))]
    assert count_tokens(documents(spark, []), encoder, lines).collect() == []


def test_sentence_token_counts_plan_matches_reference_and_encodes_once(
    spark, small_feeds, tokenizer
):
    rows = run_duckdb_query(
        small_feeds, "SELECT doc_id, text FROM documents WHERE n_chars < 2000"
    )
    counts_df = plans.sentence_token_counts(spark, small_feeds)
    expected = expected_rows(
        tokenizer, rows, r"(?<=[.!?] )|(?<=\n)", "sentence", AttributionRule.MAJORITY
    )
    assert_same_rows(
        counts_df.filter(F.col("doc_id").isin([row[0] for row in rows])), expected
    )
    assert get_query_plan(counts_df).count("ArrowEvalPython") == 1
