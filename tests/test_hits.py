"""Tests for feature preprocessing, evaluation metrics and hit model accuracy on held-out tracks."""

import math
from dataclasses import replace
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
    collect_sorted_values,
)
from tests.rows import artist, day, frame, land, track
from tonearm.hits.drift import feature_drift
from tonearm.hits.evaluation import compute_calibration, classification_report
from tonearm.hits.examples import FEATURES, build_track_catalogue
from tonearm.hits.experiment import (
    Experiment,
    ModelStore,
    materialize_examples,
    train_production_model,
)
from tonearm.hits.model import BoostedTrees, Forest, HitModel, fit_preprocessor
from tonearm.hits.preparation import FeaturePreprocessor
from tonearm.plans import features, models
from tonearm.star import ARTISTS, TRACKS, FeedStar
from tonearm.streaming.scoring import TrackScoringJob

SMALL_FOREST = Forest(trees=5, depth=4)
SMALL_GBT = BoostedTrees(rounds=4, depth=3, min_leaf_rows=1)


@pytest.fixture(scope="module")
def experiment(spark, medium_feeds) -> Experiment:
    return Experiment(FeedStar.in_folder(spark, medium_feeds))


@pytest.fixture(scope="module")
def many_examples(spark):
    """Return 60,000 tracks with distinct feature combinations, some with a null release year."""
    return spark.range(60_000).selectExpr(
        "int(id div 20) AS duration_sec",
        "nullif(int(1990 + id % 10), 1990) AS release_year",
        "string(id % 20 div 10) AS genre",
        "'DE' AS artist_country",
        "int(pmod(hash(id), 100) < id / 1500 + 3 * (id % 20)) AS is_hit",
    )


def query_expected_labels(feeds_dir: str) -> list[tuple]:
    query = (
        f"SELECT track_id, is_hit FROM ({features.HIT_TRAINING_TABLE_SQL}) ORDER BY 1"
    )
    return run_duckdb_query(feeds_dir, query)


def test_preprocessor_scales_by_population_stddev_and_encodes_unseen_values_as_zeros(
    spark, lake
):
    schema = "size int, constant int, kind string"
    train_df = frame(spark, schema, (1, 5, "b"), (3, 5, None), (None, 5, "B"))
    FeaturePreprocessor.fit(train_df, ["size", "constant"], ["kind"]).save(
        lake.models("preparation")
    )
    preprocessor = FeaturePreprocessor.load(lake.models("preparation"))

    encoded_df = preprocessor.vectorize(
        frame(spark, schema, (4, 9, "b"), (None, 5, None), (1, 5, "new"))
    )

    assert collect_sorted_rows(preprocessor.categories.drop("name")) == [
        (None, 2),
        ("B", 0),
        ("b", 1),
    ]
    assert [list(row.features.toArray()) for row in encoded_df.collect()] == [
        [2, 0, 0, 1, 0],
        [0, 0, 0, 0, 1],
        [-1, 0, 0, 0, 0],
    ]


def test_preprocessor_encodes_high_cardinality_categories_without_broadcast(
    spark, unaided
):
    train_df = spark.range(150_000).selectExpr(
        "lpad(id, 6, '0') AS kind", "string(id % 2) AS side"
    )
    preprocessor = FeaturePreprocessor.fit(train_df, categorical=["kind", "side"])
    rows = [
        (1, "000000", "1"),
        (2, "149999", "0"),
        (3, "123456", None),
        (4, "new", "1"),
    ]

    encoded_df = preprocessor.vectorize(
        frame(spark, "id int, kind string, side string", *rows)
    )

    assert preprocessor.widths == {"kind": 150_000, "side": 2}
    active_indices = [
        list(row.features.indices) for row in encoded_df.orderBy("id").collect()
    ]
    assert active_indices == [[0, 150_001], [149_999, 150_000], [123_456], [150_001]]


def test_classification_report_accepts_any_labels_and_returns_zero_on_zero_division(
    spark,
):
    df = frame(
        spark, "truth string, guess string", *[("a", "a")] * 2, ("a", "c"), ("b", "a")
    )
    assert_same_rows(
        classification_report(df, "truth", "guess"),
        [
            ("a", 2 / 3, 2 / 3, 2 / 3, 3, 0.5),
            ("b", 0.0, 0.0, 0.0, 1, 0.5),
            ("c", 0.0, 0.0, 0.0, 0, 0.5),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4, 0.5),
            ("weighted avg", 0.5, 0.5, 0.5, 4, 0.5),
        ],
    )


def test_calibration_reports_per_bin_and_cumulative_metrics(spark):
    df = frame(
        spark, "y int, p double", (0, 0.0), (1, 0.2), (0, 0.4), (1, 0.5), (1, 1.0)
    )
    assert_same_rows(
        compute_calibration(df, "y", "p", bands=2),
        [(0.0, 3, 1, 0.2, 1 / 3, 0.6, 1.0), (0.5, 2, 2, 0.75, 1.0, 1.0, 2 / 3)],
    )


def test_feature_drift_is_zero_for_identical_datasets(experiment):
    drift_df = feature_drift(experiment.train, experiment.train)
    assert set(
        collect_sorted_rows(drift_df.select("unseen_tracks", "stability_index"))
    ) == {(0, 0.0)}


def test_split_plan_preserves_all_examples_and_class_proportions(spark, odd_feeds):
    rows = collect_sorted_rows(features.hit_stratified_split(spark, odd_feeds))

    assert [row[:2] for row in rows] == query_expected_labels(odd_feeds)
    for label in (0, 1):
        splits = [split for _, is_hit, split in rows if is_hit == label]
        assert abs(splits.count("test") - len(splits) / 5) < 1


def test_sample_plan_returns_unchanged_examples(spark, odd_feeds):
    columns = ", ".join(["track_id", *FEATURES, "total_streams"])
    examples = run_duckdb_query(
        odd_feeds, f"SELECT {columns} FROM ({features.HIT_TRAINING_TABLE_SQL})"
    )

    sample = set(
        collect_sorted_rows(features.hit_capped_sample(spark, odd_feeds, size=5))
    )

    assert len(sample) == 5 and sample < set(examples)
    assert_same_rows(features.hit_capped_sample(spark, odd_feeds), examples)


def test_default_random_forest_meets_accuracy_threshold(spark, medium_feeds):
    rows = collect_sorted_rows(models.hit_random_forest(spark, medium_feeds))

    assert [row[:2] for row in rows] == query_expected_labels(medium_feeds)
    assert all(0 <= prob <= 1 and pred == (prob > 0.5) for *_, prob, pred in rows)
    assert (
        fmean(label == pred for _, label, split, _, pred in rows if split == "test")
        >= 0.6
    )


@pytest.mark.parametrize(
    "learner", [Forest(trees=30, depth=6), BoostedTrees(rounds=10, depth=3)]
)
def test_run_is_logged_and_saved_model_reproduces_scores(lake, experiment, learner):
    result = experiment.run(lake, learner)
    store = ModelStore(lake, learner.name)

    scored_df = result.model.score(experiment.test)
    run = store.runs.latest()
    predictions = collect_sorted_rows(scored_df.select("is_hit", "prediction"))
    assert_same_rows(
        HitModel.load(store.newest()).score(experiment.test),
        collect_sorted_rows(scored_df),
    )
    assert run["parameters"]["depth"] == learner.depth
    assert run["metrics"]["classes"]["1"]["correct"] == predictions.count((1, 1))
    assert run["metrics"]["accuracy"] == pytest.approx(
        fmean(label == pred for label, pred in predictions)
    )
    assert result.accuracy >= 0.6


def test_preprocessor_is_fitted_on_training_data_only(experiment):
    train_mean = fmean(collect_sorted_values(experiment.train, "duration_sec"))
    assert experiment.preparation.means["duration_sec"] == pytest.approx(
        train_mean, rel=1e-12
    )


def test_random_forest_is_independent_of_row_order(experiment):
    original_scores_df, shuffled_scores_df = (
        HitModel.fit(SMALL_FOREST, train_df, experiment.preparation).score(
            experiment.test
        )
        for train_df in (experiment.train, experiment.train.repartition(7))
    )
    assert collect_sorted_rows(original_scores_df) == collect_sorted_rows(
        shuffled_scores_df
    )


def test_loss_curve_ends_at_full_model_log_loss(experiment):
    model = HitModel.fit(SMALL_GBT, experiment.train, experiment.preparation)

    def compute_log_loss(df) -> float:
        scores = collect_sorted_rows(model.score(df).select("is_hit", "probability"))
        return fmean(-math.log(prob if is_hit else 1 - prob) for is_hit, prob in scores)

    curve = collect_sorted_rows(experiment.loss_curve(SMALL_GBT))

    assert [row[0] for row in curve] == [1, 2, 3, 4]
    assert curve[-1][1:3] == pytest.approx(
        (compute_log_loss(experiment.train), compute_log_loss(experiment.test))
    )
    assert [row for row in curve if row[3]] == [min(curve, key=lambda row: row[2])]


def test_model_comparison_uses_same_test_set(spark, odd_feeds):
    gbt_df = models.hit_boosted_trees(spark, odd_feeds, SMALL_GBT).filter(
        "split_name = 'test'"
    )
    predictions = collect_sorted_rows(gbt_df.select("is_hit", "prediction"))
    supports = [sum(is_hit == label for is_hit, _ in predictions) for label in (0, 1)]

    rows = collect_sorted_rows(
        models.hit_model_comparison(spark, odd_feeds, SMALL_FOREST, SMALL_GBT)
    )

    expected = [
        (name, label, supports[label])
        for name in ("boosted", "forest")
        for label in (0, 1)
    ]
    assert [row[:3] for row in rows] == expected
    assert [row[4] for row in rows[:2]] == [
        predictions.count((0, 0)),
        predictions.count((1, 1)),
    ]


def test_calibration_plan_summarizes_test_set_scores(spark, odd_feeds):
    scored_df = models.hit_random_forest(spark, odd_feeds, SMALL_FOREST).filter(
        "split_name = 'test'"
    )
    labels_by_bin = {}
    for is_hit, prob in collect_sorted_rows(scored_df.select("is_hit", "probability")):
        labels_by_bin.setdefault(min(int(prob * 20), 19) / 20, []).append(is_hit)

    report_df = models.hit_calibration(spark, odd_feeds, SMALL_FOREST)

    expected = [
        (edge, len(labels), sum(labels)) for edge, labels in labels_by_bin.items()
    ]
    assert_same_rows(report_df.select("from_probability", "examples", "hits"), expected)


def test_importances_and_losses_are_valid_on_edge_case_data(spark, odd_feeds):
    importances = dict(
        collect_sorted_rows(
            models.hit_feature_importance(spark, odd_feeds, SMALL_FOREST)
        )
    )
    curve = collect_sorted_rows(models.hit_boosting_rounds(spark, odd_feeds, SMALL_GBT))

    assert set(importances) == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert all(0 <= loss < math.inf for row in curve for loss in row[1:3])
    assert curve[-1][1] < curve[0][1]
    assert sum(is_best for *_, is_best in curve) == 1


def test_predictive_feature_has_highest_importance(spark):
    train_df = spark.range(400).selectExpr(
        "id AS track_id",
        "int(id % 7) AS duration_sec",
        "int(id % 11) AS release_year",
        "string(id % 2) AS genre",
        "string(id % 3) AS artist_country",
        "int(id % 2) AS is_hit",
    )
    importances = HitModel.fit(
        SMALL_FOREST, train_df, fit_preprocessor(train_df)
    ).importances()
    assert importances["genre"] > 0.9 and sum(importances.values()) == pytest.approx(1)


def test_gbt_counts_all_duplicate_examples(spark):
    train_df = spark.range(400).selectExpr(
        "200 AS duration_sec",
        "2020 AS release_year",
        "string(id % 2) AS genre",
        "'DE' AS artist_country",
        "int(id % 2) AS is_hit",
    )
    model = HitModel.fit(BoostedTrees(rounds=2), train_df, fit_preprocessor(train_df))
    assert model.score(train_df).filter("prediction != is_hit").isEmpty()


def test_gbt_bins_large_dataset_without_changing_scores(many_examples):
    preprocessor = fit_preprocessor(many_examples)
    with patch("tonearm.hits.model._MOST_UNBINNED_ROWS", math.inf):
        unbinned_model = HitModel.fit(SMALL_GBT, many_examples, preprocessor)

    with patch.object(
        GBTClassifier, "fit", autospec=True, side_effect=GBTClassifier.fit
    ) as fit_spy:
        model = HitModel.fit(SMALL_GBT, many_examples, preprocessor)

    ((row_count, total_weight),) = collect_sorted_rows(
        fit_spy.call_args.args[1].agg(F.count("*"), F.sum("count"))
    )
    assert row_count <= 32 * 10 * 2 * 2 and total_weight == 60_000
    assert_same_rows(
        model.score(many_examples),
        collect_sorted_rows(unbinned_model.score(many_examples)),
    )


def test_gbt_halves_categorical_dimensions_on_large_dataset_without_changing_loss(
    many_examples,
):
    train_df = many_examples.withColumns(
        {
            "genre": F.expr(
                "nullif(string(pmod(hash(duration_sec), 7) + is_hit), '0')"
            ),
            "artist_country": F.expr(
                "string(pmod(hash(duration_sec, release_year), 4) + genre)"
            ),
        }
    )
    preprocessor = fit_preprocessor(train_df)
    with patch("tonearm.hits.model._MOST_UNBINNED_ROWS", math.inf):
        one_hot_model = HitModel.fit(SMALL_GBT, train_df, preprocessor)
    unseen_df = train_df.withColumn("genre", F.lit("Polka"))

    model = HitModel.fit(SMALL_GBT, train_df, preprocessor)

    assert (one_hot_model.trees.numFeatures, model.trees.numFeatures) == (
        2 + 8 + 5,
        2 + 4 + 3,
    )
    assert model.importances() == pytest.approx(one_hot_model.importances())
    for df in (train_df, unseen_df):
        assert model.loss_by_round(df) == pytest.approx(
            one_hot_model.loss_by_round(df), rel=1e-9
        )


def test_gbt_separates_all_rare_genres_in_large_dataset(spark):
    train_df = spark.range(-120, 60_000).selectExpr(
        "int(greatest(id, 0) % 30) AS duration_sec",
        "int(greatest(id, 0) div 30 % 25) AS release_year",
        "if(id < 0, concat('rare ', pmod(id, 6)), 'Pop') AS genre",
        "string(greatest(id, 0) div 750) AS artist_country",
        "int(id < 0) AS is_hit",
    )

    model = HitModel.fit(BoostedTrees(rounds=1), train_df, fit_preprocessor(train_df))

    assert "genre" in model.preparation.paired
    assert model.score(train_df).filter("prediction != is_hit").isEmpty()


def test_paired_categories_share_index_with_opposite_signs_after_reload(spark, lake):
    preprocessor = FeaturePreprocessor.fit(
        frame(spark, "kind string", *zip("abc")), [], ["kind"]
    )
    replace(preprocessor, paired=["kind"]).save(lake.models("kinds"))
    df = frame(spark, "kind string", *zip("abcd"))

    encoded_df = FeaturePreprocessor.load(lake.models("kinds")).vectorize(df)

    vectors = {kind: list(vector.toArray()) for kind, vector in encoded_df.collect()}
    assert vectors == {"a": [-1, 0], "b": [1, 0], "c": [0, -1], "d": [0, 0]}


def test_saved_model_applies_same_bin_edges_to_unseen_values(lake, many_examples):
    model = HitModel.fit(SMALL_GBT, many_examples, fit_preprocessor(many_examples))
    bin_edges = model.preparation.edges
    unseen_df = many_examples.filter("duration_sec % 100 = 0").withColumn(
        "duration_sec", F.col("duration_sec") * 2 - 1000
    )

    loaded_model = HitModel.load(ModelStore(lake, SMALL_GBT.name).save(model))

    assert loaded_model.preparation.edges == bin_edges
    assert (len(bin_edges["duration_sec"]), loaded_model.trees.getMaxBins()) == (32, 34)
    assert_same_rows(
        loaded_model.score(unseen_df), collect_sorted_rows(model.score(unseen_df))
    )


def test_loss_on_large_dataset_uses_bins_weighted_by_example_count(many_examples):
    model = HitModel.fit(SMALL_GBT, many_examples, fit_preprocessor(many_examples))
    scores = collect_sorted_rows(
        model.score(many_examples).select("is_hit", "probability")
    )
    evaluate = model.trees.evaluateEachIteration

    with patch.object(
        model.trees, "evaluateEachIteration", wraps=evaluate
    ) as evaluate_spy:
        losses = model.loss_by_round(many_examples)

    assert evaluate_spy.call_args.args[0].count() <= 32 * 10 * 2 * 2
    expected = fmean(-math.log(prob if is_hit else 1 - prob) for is_hit, prob in scores)
    assert losses[-1] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("hits", "misses", "is_split"), [(10, 10, False), (19, 21, False), (20, 20, True)]
)
def test_gbt_requires_twenty_examples_per_leaf_regardless_of_dataset_size(
    spark, hits, misses, is_split
):
    train_df = spark.range(-hits, misses).selectExpr(
        "200 AS duration_sec",
        "2020 AS release_year",
        "string(id < 0) AS genre",
        "'DE' AS artist_country",
        "int(id < 0) AS is_hit",
    )
    model = HitModel.fit(BoostedTrees(rounds=1), train_df, fit_preprocessor(train_df))
    assert (model.trees.totalNumNodes > 1) == is_split


def test_all_candidates_are_scored_and_unseen_genres_score_identically(
    spark, lake, odd_feeds
):
    star = FeedStar.in_folder(spark, odd_feeds)
    model = HitModel.load(train_production_model(lake, star, SMALL_FOREST))
    polka_df, zydeco_df = (
        model.score(build_track_catalogue(star).withColumn("genre", F.lit(genre))).drop(
            "genre"
        )
        for genre in ("Polka", "Zydeco")
    )

    scored_df = models.hit_score_candidates(spark, odd_feeds, SMALL_FOREST)

    assert collect_sorted_values(
        scored_df.filter("probability BETWEEN 0 AND 1"), "track_id"
    ) == list(range(60))
    assert collect_sorted_rows(polka_df) == collect_sorted_rows(zydeco_df)


def test_streaming_scores_match_batch_scores(spark, odd_feeds):
    train_df = materialize_examples(FeedStar.in_folder(spark, odd_feeds))
    batch_df = HitModel.fit(SMALL_FOREST, train_df, fit_preprocessor(train_df)).score(
        train_df
    )

    streamed_df = models.stream_score_tracks(spark, odd_feeds, SMALL_FOREST).drop(
        "updated_at"
    )

    assert_same_rows(
        streamed_df, collect_sorted_rows(batch_df.select(streamed_df.columns))
    )


def test_score_is_removed_for_unmatched_artist_and_not_restored_by_stale_update(lake):
    land(lake.bronze(ARTISTS.name), ARTISTS, artist(1, 1))
    star = lake.bronze_star()
    model_dir = train_production_model(lake, star, SMALL_FOREST)

    def ingest_and_score(*changes) -> list:
        land(lake.silver(TRACKS.name), TRACKS, *changes)
        job = TrackScoringJob(lake, star, model_dir)
        job.run()
        return collect_sorted_rows(job.scores().select("track_id", "updated_at"))

    assert ingest_and_score(track(1, 5), track(2, 5)) == [(1, day(5)), (2, day(5))]
    assert ingest_and_score(track(1, 7, artist=99), track(2, 4)) == [(2, day(5))]
    assert ingest_and_score(track(1, 6), track(2, 6)) == [(2, day(6))]


@pytest.mark.parametrize("learner", [SMALL_FOREST, SMALL_GBT])
@pytest.mark.parametrize("condition", ["is_hit = 0", "false"])
def test_model_predicts_no_hits_without_positive_examples(
    experiment, learner, condition
):
    train_df = experiment.train.filter(condition)
    model = HitModel.fit(learner, train_df, fit_preprocessor(train_df))
    assert set(collect_sorted_values(model.score(experiment.test), "prediction")) == {0}
