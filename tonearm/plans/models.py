"""Training, evaluation and scoring for the hit prediction models."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.hits.evaluation import compute_calibration
from tonearm.hits.examples import LABEL
from tonearm.hits.experiment import (
    Experiment,
    publish_scores,
    materialize_examples,
    train_production_model,
)
from tonearm.hits.model import (
    SCORE_COLUMNS,
    BoostedTrees,
    Forest,
    HitModel,
    Learner,
    fit_preprocessor,
)
from tonearm.plans.replay import JULY, Replay
from tonearm.session import summary_frame
from tonearm.star import TRACKS, FeedStar
from tonearm.streaming.scoring import TrackScoringJob

FOREST = Forest()
BOOSTED_TREES = BoostedTrees()


def _train_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    replay = Replay(spark, data_dir)
    experiment = Experiment(replay.feeds)
    scored_df = experiment.run(replay.lake, learner).model.score(experiment.examples)
    return scored_df.select("track_id", LABEL, "split_name", *SCORE_COLUMNS)


def hit_random_forest(
    spark: SparkSession, data_dir: str, forest: Forest = FOREST
) -> DataFrame:
    """Train a random forest on an 80/20 split, log its test metrics and score all tracks."""
    return _train_and_score(spark, data_dir, forest)


def hit_boosted_trees(
    spark: SparkSession, data_dir: str, boosted_trees: BoostedTrees = BOOSTED_TREES
) -> DataFrame:
    """Train boosted trees on an 80/20 split, log their test metrics and score all tracks."""
    return _train_and_score(spark, data_dir, boosted_trees)


def hit_model_comparison(
    spark: SparkSession,
    data_dir: str,
    forest: Forest = FOREST,
    boosted_trees: BoostedTrees = BOOSTED_TREES,
) -> DataFrame:
    """Train both models on the same split and compare their per-class test metrics."""
    replay = Replay(spark, data_dir)
    return Experiment(replay.feeds).compare(replay.lake, forest, boosted_trees)


def hit_boosting_rounds(
    spark: SparkSession, data_dir: str, boosted_trees: BoostedTrees = BOOSTED_TREES
) -> DataFrame:
    """Return training and test loss per boosting round to show where overfitting begins."""
    return Experiment(FeedStar.in_folder(spark, data_dir)).loss_curve(boosted_trees)


def hit_feature_importance(
    spark: SparkSession, data_dir: str, forest: Forest = FOREST
) -> DataFrame:
    """Return the importances of the four features for a random forest fitted on all tracks."""
    examples_df = materialize_examples(FeedStar.in_folder(spark, data_dir))
    importances = HitModel.fit(
        forest, examples_df, fit_preprocessor(examples_df)
    ).importances()
    return summary_frame(
        spark, importances.items(), "feature string, importance double"
    )


def hit_calibration(
    spark: SparkSession, data_dir: str, forest: Forest = FOREST
) -> DataFrame:
    """Measure random forest calibration on the test set to help choose an alert threshold."""
    experiment = Experiment(FeedStar.in_folder(spark, data_dir))
    model = HitModel.fit(forest, experiment.train, experiment.preparation)
    return compute_calibration(model.score(experiment.test), LABEL, "probability")


def hit_score_candidates(
    spark: SparkSession, data_dir: str, forest: Forest = FOREST
) -> DataFrame:
    """Score unplayed candidate tracks with a saved random forest and publish the scores."""
    replay = Replay(spark, data_dir)
    model_folder = train_production_model(replay.lake, replay.feeds, forest)
    return publish_scores(replay.lake, model_folder, replay.table("candidate_tracks"))


def stream_score_tracks(
    spark: SparkSession, data_dir: str, forest: Forest = FOREST
) -> DataFrame:
    """Score track changes in two streaming runs and return the latest score for each track."""
    replay = Replay(spark, data_dir)
    model_folder = train_production_model(replay.lake, replay.feeds, forest)
    job = TrackScoringJob(replay.lake, replay.feeds, model_folder)
    for _ in replay.deliver(replay.lake.silver, [TRACKS], JULY):
        job.run()
    return job.scores()
