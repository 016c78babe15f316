"""Tests for training data sampling and the held-out accuracy of the quality and toxicity models."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows, run_duckdb_query
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_low_quality_text, prose
from tonearm.llm import plans
from tonearm.llm.quality import QualityModel
from tonearm.llm.terms import count_ngrams
from tonearm.llm.toxicity import ToxicityModel, ToxicityParameters
from tonearm.llm.training import Ftrl, LabelledSample, draw_sample
from tonearm.session import summary_frame


def make_labelled_sample(examples) -> LabelledSample:
    texts = pa.array([text for text, _ in examples], pa.string())
    return LabelledSample(texts, np.array([label for _, label in examples], float))


def accuracy(model, examples) -> float:
    held_out = make_labelled_sample(examples)
    return np.mean(
        (model.probabilities(held_out.texts).to_numpy() >= 0.5) == held_out.labels
    )


def labels(spark, *rows):
    return summary_frame(spark, rows, "doc_id long, good int")


def generate_labelled_comments(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate synthetic comments whose label is predictable from a word pair but no single word."""
    rng, comments = random.Random(seed), []
    for _ in range(count):
        epithet = rng.choice(["vermin", "smash"])
        subject = rng.choice(["glorbs", "windows"])
        text = f"{epithet} {prose(rng.random(), 8)} {subject}"
        comments.append(
            (text, (epithet, subject) in {("vermin", "glorbs"), ("smash", "windows")})
        )
    return comments


def test_ngrams_are_case_insensitive_and_do_not_span_texts():
    features = count_ngrams(
        pa.array(["Ab cd!! ab", "", "AB", "日本", "x x x"]), 30, 2, symbols=True
    )
    counts = [sorted(features[i][1]) for i in range(5)]
    assert counts == [[1, 1, 1, 1, 1, 2], [], [1], [1, 1, 1], [1, 1, 1, 2]]
    assert set(features[2][0]) < set(features[0][0])


def test_ftrl_matches_published_update_rule():
    optimizer = Ftrl(1, rate=0.5, damping=1.0, l1=0.3, l2=0.1)
    z = 0.0
    n = 0.0
    for gradient in [0.2, 0.4, -0.1, -0.9, -0.7, 0.0]:
        weight = (
            (math.copysign(0.3, z) - z) / ((1 + n**0.5) / 0.5 + 0.1)
            if abs(z) > 0.3
            else 0
        )
        assert optimizer.weights()[0] == pytest.approx(weight)
        optimizer.update(slice(None), optimizer.weights(), gradient)
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / 0.5 * weight
        n += gradient**2


def test_sample_averages_labels_of_duplicates_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")]
    )
    labels_df = labels(
        spark, (1, 1), (2, 0), (3, 1), (4, None), (5, 7), (None, 1), (9, 1)
    )
    sample = draw_sample(docs_df, labels_df, "good")
    assert dict(zip(sample.texts.to_pylist(), sample.labels, strict=True)) == {
        "a": 0.5,
        "": 1,
    }


def test_sample_respects_size_limits_regardless_of_ids(spark):
    def sample_texts(first_id: int, **limits) -> list[str]:
        docs_df = documents(spark, [(first_id + n, f"{n:010d}") for n in range(50)])
        labels_df = labels(spark, *((first_id + n, 1) for n in range(50)))
        return draw_sample(docs_df, labels_df, "good", **limits).texts.to_pylist()

    row_limited_texts = sample_texts(0, max_rows=7)
    assert (
        len(row_limited_texts) == 7
        and sample_texts(1000, max_bytes=75) == row_limited_texts
    )


def test_quality_model_classifies_held_out_text_with_sparse_weights():
    examples = [
        (make_low_quality_text(seed), 0) if seed % 5 == 0 else (prose(seed), 1)
        for seed in range(600)
    ]
    model = QualityModel.fit(make_labelled_sample(examples[:400]))
    assert accuracy(model, examples[400:]) >= 0.99
    assert accuracy(model, [("unseen " * 30, 0), (prose(1, 30_000), 1)]) == 1
    assert 0 < np.count_nonzero(model.weights) < 1000


def test_factorization_machine_learns_interactions_that_linear_model_misses():
    train_sample = make_labelled_sample(generate_labelled_comments(2000, seed=1))
    held_out = generate_labelled_comments(400, seed=2)
    assert accuracy(ToxicityModel.fit(train_sample), held_out) >= 0.97
    assert (
        accuracy(ToxicityModel.fit(train_sample, ToxicityParameters(rank=0)), held_out)
        < 0.6
    )


def test_toxicity_score_matches_explicit_pairwise_sum():
    model = ToxicityModel.fit(
        make_labelled_sample(generate_labelled_comments(300, seed=1))
    )
    text = "vermin th ing windows zzz"
    hashes = model.parameters.features(pa.array([text])).columns
    indices = np.flatnonzero(np.isin(model.hashes, hashes))
    interaction_sum = sum(
        model.factors[i] @ model.factors[j] for i in indices for j in indices if i < j
    )
    margin = model.bias + model.weights[indices].sum() + interaction_sum / 5
    assert len(indices) == 4
    score = model.probabilities(pa.array([text]))[0].as_py()
    assert score == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-4)


def test_detects_insult_at_end_of_long_text():
    examples = [
        (prose(n) + " blockhead" * (n % 8 == 0), n % 8 == 0) for n in range(800)
    ]
    model = ToxicityModel.fit(make_labelled_sample(examples))
    long_text = prose(1000, 2000)
    assert accuracy(model, [(long_text, 0), (f"{long_text} “BLOCKHEAD”", 1)]) == 1


def test_detects_rare_insults_seen_only_with_a_common_insult():
    # Synthetic insults.
    suffixes = {0: " blockhead", 8: " blockhead", 16: " blockhead nitwit dunce"}
    examples = [(prose(n) + suffixes.get(n % 24, ""), n % 8 == 0) for n in range(480)]
    model = ToxicityModel.fit(make_labelled_sample(examples))
    assert accuracy(model, [(prose(1000), 0), (f"{prose(1000)} dunce nitwit", 1)]) == 1


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words():
    # Synthetic near-duplicates: one toxic post repeated with different numeric suffixes.
    examples = [
        (prose(n) + " blockhead" * (n % 8 == 0), n % 8 == 0) for n in range(400)
    ]
    near_duplicates = [
        (f"{prose(2000)} garden fence blockhead {n}", 1) for n in range(12)
    ]
    model = ToxicityModel.fit(make_labelled_sample(examples + near_duplicates))
    assert (
        accuracy(model, [(f"{prose(1000)} garden fence", 0), ("a blockhead", 1)]) == 1
    )


@pytest.mark.parametrize(
    ("kind", "unlearnt"), [(QualityModel, 0.5), (ToxicityModel, 0.1)]
)
def test_handles_edge_case_rows_empty_tables_and_missing_labels(spark, kind, unlearnt):
    texts = [*EDGE_CASE_TEXTS, prose(1, 120_000), None]
    docs_df = documents(spark, [(None, text) for text in texts])
    empty_df = documents(spark, [])
    model = kind.fit(
        make_labelled_sample([(prose(1), 1), (make_low_quality_text(1), 0), ("", 0)])
    )

    scores = collect_sorted_rows(docs_df.select("text", model.score("text")))

    assert (
        len(scores) == len(texts)
        and empty_df.select(model.score("text")).collect() == []
    )
    for text, score in scores:
        assert (
            0 <= score <= 1
            and score == model.probabilities(pa.array([text or ""]))[0].as_py()
        )
    untrained_model = kind.fit(draw_sample(empty_df, labels(spark), "good"))
    assert untrained_model.probabilities(
        pa.array(["", "a"])
    ).to_pylist() == pytest.approx([unlearnt] * 2)


@pytest.mark.parametrize(
    ("plan", "label", "least"),
    [(plans.quality_scores, "quality", 0.97), (plans.toxicity_scores, "toxic", 0.93)],
)
def test_held_out_accuracy_on_dataset(spark, medium_feeds, plan, label, least):
    true_labels = dict(
        run_duckdb_query(medium_feeds, f"SELECT doc_id, {label} FROM labels")
    )
    rows = collect_sorted_rows(plan(spark, medium_feeds))
    is_correct = [
        prediction == true_labels[i]
        for i, held_out, _, prediction in rows
        if held_out and i in true_labels
    ]
    assert [(len(rows),)] == run_duckdb_query(
        medium_feeds, "SELECT count(*) FROM documents"
    )
    assert len(is_correct) > 50 and np.mean(is_correct) >= least
