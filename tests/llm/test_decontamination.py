"""Tests for positional index phrase and proximity search, checked against a brute-force scan."""

import random

import pytest

from tests.comparison import (
    assert_matches_sql,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tonearm.llm import plans
from tonearm.llm.decontamination import find_contamination
from tonearm.llm.postings import PositionalIndex
from tonearm.session import summary_frame


def items(spark, *rows):
    return with_conflicting_columns(
        summary_frame(spark, rows, "item_id long, text string")
    )


def find_phrase_matches(words: list[str], phrase: list[str], slop: int):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        num_matched = 0
        for pos in range(start, min(start + len(phrase) + slop, len(words))):
            num_matched += words[pos] == phrase[num_matched]
            if num_matched == len(phrase):
                yield start, pos + 1
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_scan(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(60)) for _ in range(25)
    ]
    phrases = {tuple(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(40)}
    index = PositionalIndex.build(documents(spark, enumerate(map(" ".join, texts))))
    query_rows = [(phrase,) for phrase in [*phrases, *phrases, None, [], ["a", None]]]

    matches_df = index.search(
        summary_frame(spark, query_rows, "phrase array<string>"), slop
    )

    assert collect_sorted_rows(
        matches_df.select("document.doc_id", "phrase", "start", "end")
    ) == sort_rows(
        (doc_id, list(phrase), *span)
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for span in find_phrase_matches(words, phrase, slop)
    )


def test_saved_postings_are_searchable_without_source_documents(
    spark, tmp_path, without_broadcasts
):
    docs_df = documents(spark, [(1, "a b a b"), (2, "b a c")])
    PositionalIndex.build(docs_df).postings.write.parquet(str(tmp_path / "postings"))
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "postings")))

    matches_df = index.search(
        summary_frame(spark, [(["a", "b"],)], "phrase array<string>")
    )

    assert collect_sorted_rows(
        matches_df.select("document.doc_id", "start", "end")
    ) == [(1, 0, 2), (1, 2, 4)]


def test_reports_spans_and_item_ids_for_edge_case_rows(spark, either_join):
    benchmark_df = items(
        spark,
        (9, "One two three four five"),
        (10, "three, four: five"),
        (10, "three four five"),
        (11, "Écho Solo"),
        (None, "no name"),
        (12, "?!"),
        (13, None),
    )
    doc_rows = [
        (1, "zero ONE two-three\nfour five six one two three"),
        (2, "one two four five"),
        (3, "Écho solo, écho solo"),
        (4, None),
        (5, "no name"),
        (5, "no name"),
        (6, "one two"),
        (6, "x y three"),
        (None, f"{prose(1, 20_000)} two three four"),
    ]
    report_df = find_contamination(documents(spark, doc_rows), benchmark_df, window=3)
    assert collect_sorted_rows(
        report_df.selectExpr("* EXCEPT (spans)", "spans.start", "spans.end")
    ) == [
        (None, 20_003, 3, True, ["9"], [20_000], [20_003]),
        (1, 10, 8, True, ["10", "9"], [1, 7], [6, 10]),
        (2, 4, 0, False, [], [], []),
        (3, 4, 2, True, ["11"], [0], [2]),
        (4, 0, 0, False, [], [], []),
        (5, 2, 2, True, [], [0], [2]),
        (6, 2, 0, False, [], [], []),
        (6, 3, 0, False, [], [], []),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), items(spark)
    )
    assert collect_sorted_rows(report_df.select("n_hit")) == [(0,)] * len(
        EDGE_CASE_TEXTS
    )


def test_empty_corpus_returns_empty_report(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, (1, "a b"))).count() == 0
    )


def test_benchmark_overlap_matches_sql_without_python_udfs(spark, medium_feeds):
    result_df = plans.benchmark_overlap(spark, medium_feeds)
    assert_matches_sql(result_df, medium_feeds, plans.BENCHMARK_OVERLAP_SQL)
    assert not result_df.filter(
        "contaminated"
    ).isEmpty() and "Python" not in get_query_plan(result_df)
