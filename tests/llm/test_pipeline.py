"""Tests that each pipeline stage removes exactly the documents it is meant to filter out."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparison import sort_rows, collect_sorted_rows, collect_sorted_values
from tests.llm.texts import documents, make_low_quality_text, prose
from tonearm.llm import stages
from tonearm.llm.corpus import PIECE_BPE, get_tokenizer_path
from tonearm.session import summary_frame

BENCHMARK_QUESTION = prose(-1, 12)
CLEAN_DOCS = [(n, prose(n)) for n in range(100)] + [(100, prose(100, 5000))]
LOW_QUALITY_DOCS = [(n, make_low_quality_text(n)) for n in range(200, 230)]
UNKNOWN_LANGUAGE_DOCS = [
    (300, "совсем другой язык и другие буквы"),
    (301, None),
    (302, ""),
]
NEAR_DUPLICATE_DOCS = [(400, prose(1).upper()), (401, f"{prose(100, 5000)} th")]
CONTAMINATED_DOCS = [(500, f"{prose(500)} {BENCHMARK_QUESTION} {prose(501)}")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + NEAR_DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    ).withColumns(
        {"lang": F.when(F.col("doc_id") < 200, "en"), "source": F.lit("crawl")}
    )
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, _ in CLEAN_DOCS[:80] + LOW_QUALITY_DOCS[:24]
    ]
    tables = {
        "documents": docs_df,
        "labels": summary_frame(spark, labels, "doc_id long, quality int"),
        "benchmark": summary_frame(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{table_name}.parquet"))
    return str(corpus_dir)


def test_pipeline_end_to_end(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus, str(tmp_path))

    source_df = spark.read.parquet(f"{corpus}/documents.parquet")
    remaining_by_stage = [
        UNKNOWN_LANGUAGE_DOCS + NEAR_DUPLICATE_DOCS + CONTAMINATED_DOCS,
        NEAR_DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CONTAMINATED_DOCS,
        [],
    ]
    for (stage_name, _), remaining_docs in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(str(tmp_path / stage_name))
        assert stage_df.dtypes == source_df.dtypes
        assert collect_sorted_values(stage_df, "doc_id") == [
            doc_id for doc_id, _ in CLEAN_DOCS + remaining_docs
        ], stage_name
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE))
    expected = [
        (doc_id, processor.encode(text, add_eos=True), True)
        for doc_id, text in CLEAN_DOCS
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "ids", "lossless")) == expected
    )


def test_failed_run_resumes_after_last_saved_stage(spark, corpus, tmp_path):
    def raise_error(*_):
        raise RuntimeError("stopped by the test")

    def filter_docs(spark, docs_df, corpus_dir):
        return docs_df.filter("doc_id < 3")

    with pytest.raises(RuntimeError):
        stages.run_stages(
            spark, [("a", filter_docs), ("b", raise_error)], corpus, str(tmp_path)
        )
    resumed_df = stages.run_stages(
        spark, [("a", raise_error), ("b", filter_docs)], corpus, str(tmp_path)
    )
    assert collect_sorted_values(resumed_df, "doc_id") == [0, 1, 2]


EDGE_CASE_ROWS = [
    (None, prose(1)),
    (None, prose(2)),
    (None, BENCHMARK_QUESTION),
    (1, prose(1)),
    (1, prose(1)),
    (1, make_low_quality_text(1)),
    (2, None),
    (3, ""),
]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (stages.keep_good_quality, {5}),
        (stages.keep_known_languages, {6, 7}),
        (stages.drop_near_duplicates, {0, 4, 7}),
        (stages.drop_contaminated, {2}),
    ],
)
def test_filters_evaluate_rows_with_null_or_duplicate_ids_individually(
    spark, corpus, stage, dropped
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = stage(spark, docs_df, corpus)
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped]
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_encodes_every_edge_case_row(spark, corpus):
    rows = collect_sorted_rows(
        stages.encode_pieces(spark, documents(spark, EDGE_CASE_ROWS), corpus)
    )
    assert len(rows) == 8 and rows[-2:] == [
        (2, 1, [2], [0, 0], True),
        (3, 1, [2], [0, 0], True),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, corpus, stage):
    assert stage(spark, documents(spark, []), corpus).collect() == []
