"""Tests that each language signal determines the result when the others are inconclusive."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tonearm.llm import plans, web
from tonearm.llm.language import identify_languages
from tonearm.llm.trigrams import TrigramModel
from tonearm.session import summary_frame


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    tags = ["en", "DE-at", "fr"]
    rows = [(prose(n, 200, tag[:2].lower()), tag) for n in range(9) for tag in tags]
    rows += [("xyz", None), ("xyz", "not a code"), (None, "en"), ("123", "it")]
    return TrigramModel.fit(summary_frame(spark, rows, "text string, lang string"))


def identify_languages_by_doc_id(spark, model, rows) -> dict:
    pages_df = summary_frame(
        spark, rows, "doc_id string, text string, tag string, url string"
    )
    predictions_df = identify_languages(
        with_conflicting_columns(pages_df), model, declared="tag", address="url"
    )
    return {row.doc_id: row for row in predictions_df.collect()}


def make_site_pages(
    host: str, language: str, num_pages: int, tag: str | None = None
) -> list[tuple]:
    return [
        (host, prose(n, 40, language), tag, f"https://{host}/{n}")
        for n in range(num_pages)
    ]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        '<HTML class=x lang="de-AT"><!-- no --><script>a="</p>"</SCRIPT><p>ja &lt; 1 < 2</p>',
        "<html><meta content='fr, en' http-equiv=Content-Language>oui<style>never closed",
        '<html data-lang="xx"><p lang="es">si',
        None,
    ]
    result_df = summary_frame(spark, [(page,) for page in pages], "html string").select(
        web.language_code(web.declared_language("html")),
        F.trim(web.extract_visible_text("html")),
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (None, "si"),
        ("de", "ja &lt; 1 < 2"),
        ("fr", "oui"),
    ]


def test_extracts_host_domain_and_public_suffix_from_url(spark):
    expected = {
        "HTTPS://me@A.B.Example.co.uk.:8/a@b": (
            "a.b.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        "//example.de?x=1": ("example.de", "example.de", "de"),
        "http://192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
        "crawl7": ("crawl7", "crawl7", ""),
        "": (None, None, None),
    }
    urls_df = summary_frame(spark, [(url,) for url in expected], "url string")
    host = web.extract_host("url")
    result_df = urls_df.select(
        "url", host, web.extract_domain(host), web.extract_public_suffix(host)
    )
    assert {
        url: tuple(url_parts) for url, *url_parts in collect_sorted_rows(result_df)
    } == expected


def test_more_specific_signals_take_precedence(spark, model, either_join):
    rows = [
        *make_site_pages("news.example.com", "en", 60),
        *make_site_pages("www.example.org", "de", 30),
        *make_site_pages("paris.example.org", "fr", 12),
        ("corpus", None, None, None),
        ("country", "", None, "http://example.fr"),
        ("suffix", "42", None, "http://other.org"),
        ("domain", None, None, "http://new.example.org"),
        ("host", None, None, "http://paris.example.org"),
        ("declared", None, "fr-CA", "http://unseen.test"),
        ("unlearnt", "привет, как твои дела сегодня", "ru", None),
        ("text", prose(99, 40, "de"), "fr", "http://news.example.com"),
    ]
    predictions = identify_languages_by_doc_id(spark, model, rows)
    assert {doc_id: predictions[doc_id].language for doc_id, *_ in rows[-8:]} == {
        "corpus": "en",
        "country": "fr",
        "suffix": "de",
        "domain": "de",
        "host": "fr",
        "declared": "fr",
        "unlearnt": "und",
        "text": "de",
    }


def test_prior_uses_hierarchical_smoothing(spark, model):
    rows = [
        *make_site_pages("a.example.com", "en", 4),
        *make_site_pages("a.example.org", "de", 3),
    ]
    rows += make_site_pages("b.example.org", "fr", 6)
    predictions = identify_languages_by_doc_id(
        spark, model, [*rows, ("asked", None, None, "http://b.example.org")]
    )
    corpus_prior = 1 / (4 + 4)
    domain_prior = 5 * corpus_prior / (3 + 5)
    assert predictions["asked"].confidence == pytest.approx(
        (6 + 5 * domain_prior) / (6 + 5)
    )


def test_ignores_declared_language_shared_by_all_pages(spark, model):
    rows = [
        *make_site_pages("a.example.com", "en", 20, tag="en"),
        *make_site_pages("b.example.com", "de", 80, tag="en"),
    ]
    assert (
        identify_languages_by_doc_id(
            spark, model, [*rows, ("asked", None, "en", None)]
        )["asked"].language
        == "de"
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "&#" + "9" * 5000,
        "&eacute;eau &ccedil;oi",
        prose(1, 100_000, "fr"),
    ]
    rows = [*enumerate(texts), (None, ""), (None, "")]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert model.languages == ("de", "en", "fr", "und") and len(predictions) == len(
        rows
    )
    assert all(0 < confidence <= 1 for _, _, confidence, *_ in predictions)
    assert [language for _, language, *_ in predictions[-2:]] == ["fr", "fr"]


def test_handles_empty_tables(spark, model):
    assert identify_languages_by_doc_id(spark, model, []) == {}
    untrained_model = TrigramModel.fit(
        summary_frame(spark, [], "text string, lang string")
    )
    assert (
        identify_languages_by_doc_id(
            spark, untrained_model, [("a", "some text", "en", None)]
        )["a"].language
        == "und"
    )


def test_predictions_match_declared_language_on_dataset(spark, medium_feeds):
    predictions = plans.page_languages(spark, medium_feeds).collect()
    text_match_count = sum(
        page.text_language == page.declared_language for page in predictions
    )
    fused_match_count = sum(
        page.language == page.declared_language for page in predictions
    )
    assert fused_match_count >= text_match_count >= 0.95 * len(predictions) > 0
