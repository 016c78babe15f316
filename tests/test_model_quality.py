"""Quality tests for the hit models with production hyperparameters on about 20,000 recorded tracks."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from statistics import fmean

import pytest

from tests.comparison import collect_sorted_rows
from tonearm.hits.examples import labelled_examples
from tonearm.hits.experiment import Experiment
from tonearm.hits.model import BoostedTrees, Forest, HitModel
from tonearm.plans import models
from tonearm.star import FeedStar


@pytest.fixture(scope="module")
def experiment(spark, large_feeds) -> Experiment:
    return Experiment(FeedStar.in_folder(spark, large_feeds))


@pytest.fixture(scope="module", autouse=True)
def boosting(experiment) -> Iterator[Future]:
    """Train the GBT model alongside the other tests, since it leaves most cores idle for a minute."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            HitModel.fit, BoostedTrees(), experiment.train, experiment.preparation
        )


def accuracy(scored_df) -> float:
    return fmean(
        label == pred
        for label, pred in collect_sorted_rows(scored_df.select("is_hit", "prediction"))
    )


def test_random_forest_meets_accuracy_threshold(experiment):
    model = HitModel.fit(Forest(), experiment.train, experiment.preparation)
    assert (
        experiment.examples.count() >= 10_000
        and accuracy(model.score(experiment.test)) >= 0.65
    )


def test_feature_importances_are_positive_and_genre_outranks_country(
    spark, large_feeds
):
    importances = dict(
        collect_sorted_rows(models.hit_feature_importance(spark, large_feeds))
    )
    assert (
        min(importances.values()) > 0
        and importances["genre"] > importances["artist_country"]
    )


def test_pop_candidates_score_above_classical_ones(spark, medium_feeds):
    candidates_df = spark.read.parquet(f"{medium_feeds}/candidate_tracks.parquet")
    scored_df = models.hit_score_candidates(spark, medium_feeds).join(
        candidates_df, "track_id"
    )
    mean_scores = dict(
        collect_sorted_rows(scored_df.groupBy("genre").avg("probability"))
    )
    assert mean_scores["Pop"] > mean_scores["Classical"]


def test_streaming_predictions_meet_accuracy_threshold(spark, medium_feeds):
    labels_df = labelled_examples(FeedStar.in_folder(spark, medium_feeds))
    assert (
        accuracy(
            models.stream_score_tracks(spark, medium_feeds).join(labels_df, "track_id")
        )
        >= 0.6
    )


def test_gbt_reduces_loss_and_meets_accuracy_threshold(experiment, boosting):
    model = boosting.result()
    train_losses, test_losses = map(
        model.loss_by_round, (experiment.train, experiment.test)
    )
    assert (
        len(train_losses) == 100
        and train_losses[-1] < train_losses[0]
        and min(test_losses) < 0.69
    )
    assert accuracy(model.score(experiment.test)) >= 0.6
