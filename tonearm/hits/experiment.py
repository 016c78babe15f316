"""Train models on a shared split and preprocessor, saving each model and logging its metrics."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.hits.evaluation import compute_class_metrics
from tonearm.hits.examples import (
    FEATURES,
    LABEL,
    labelled_examples,
    with_track_features,
)
from tonearm.hits.model import (
    SCORE_COLUMNS,
    SEED,
    BoostedTrees,
    HitModel,
    Learner,
    fit_preprocessor,
)
from tonearm.lake import Lake
from tonearm.operators.sampling import stratified_split
from tonearm.session import run_concurrently, parallel_map, materialize, summary_frame
from tonearm.sources.files import Location
from tonearm.sources.records import RecordLog
from tonearm.star import Star

TEST_FRACTION = 0.2

_EMPTY_CLASS_METRICS = {
    "support": 0,
    "predicted": 0,
    "correct": 0,
    "precision": 0.0,
    "recall": 0.0,
    "f1": 0.0,
}


class ModelStore:
    """Storage for models of one type, each with a JSON record of its parameters and metrics."""

    def __init__(self, lake: Lake, name: str):
        self._folder = lake.models(name)
        self.runs = RecordLog(self._folder / "runs")

    def save(self, model: HitModel) -> Location:
        model_dir = self._folder / f"model_{uuid4().hex}"
        model.save(model_dir)
        return model_dir

    def record(self, model_dir: Location, learner: Learner, metrics: dict) -> None:
        """Log the training run for the model in ``model_dir``, making it the latest model."""
        self.runs.append(
            {
                "model": model_dir.name,
                "trained_at": datetime.now(UTC).isoformat(),
                "parameters": asdict(learner),
                "metrics": metrics,
            }
        )

    def newest(self) -> Location:
        """Return the directory of the most recently logged model."""
        run = self.runs.latest()
        if not run:
            raise FileNotFoundError(f"no model has been trained in {self._folder.path}")
        return self._folder / run["model"]


@dataclass(frozen=True)
class ExperimentResult:
    """A trained model with its test accuracy and per-class counts and metrics."""

    learner: Learner
    model: HitModel
    accuracy: float
    classes: dict[int, dict]


def materialize_examples(star: Star) -> DataFrame:
    """Materialize the labelled examples to avoid recomputing them on each training pass."""
    return materialize(labelled_examples(star).select("track_id", *FEATURES, LABEL))


def split_examples(
    star: Star, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the labelled examples with a stratified ``split_name`` of 'train' or 'test'."""
    return stratified_split(
        materialize_examples(star), "track_id", LABEL, test_fraction, seed
    )


def train_production_model(lake: Lake, star: Star, learner: Learner) -> Location:
    """Fit a production model on all examples, save it and return its directory."""
    examples_df = materialize_examples(star)
    store = ModelStore(lake, learner.name)
    model_dir = store.save(
        HitModel.fit(learner, examples_df, fit_preprocessor(examples_df))
    )
    store.record(model_dir, learner, metrics={})
    return model_dir


def publish_scores(
    lake: Lake, model_dir: Location, candidates_df: DataFrame
) -> DataFrame:
    """Score tracks with a saved model, then publish and return gold table ``candidate_scores``."""
    scored_df = HitModel.load(model_dir).score(with_track_features(candidates_df))
    return lake.publish(
        "candidate_scores", scored_df.select("track_id", *SCORE_COLUMNS)
    )


class Experiment:
    """A train/test split of the examples, with a preprocessor fitted on the training set only."""

    def __init__(
        self, star: Star, test_fraction: float = TEST_FRACTION, seed: int = SEED
    ):
        self._spark = star.spark
        self.examples = materialize(split_examples(star, test_fraction, seed))
        self.train = self.examples.filter(F.col("split_name") == "train")
        self.test = self.examples.filter(F.col("split_name") == "test")
        self.preparation = fit_preprocessor(self.train)

    def run(self, lake: Lake, learner: Learner) -> ExperimentResult:
        """Train and evaluate a model, then save it with its parameters and metrics."""
        model = HitModel.fit(learner, self.train, self.preparation)
        store = ModelStore(lake, learner.name)
        metrics_df = compute_class_metrics(model.score(self.test), LABEL, "prediction")
        model_dir, rows = run_concurrently(
            self._spark, lambda: store.save(model), metrics_df.collect
        )
        class_metrics = {0: _EMPTY_CLASS_METRICS, 1: _EMPTY_CLASS_METRICS}
        for row in rows:
            class_metrics[row["class"]] = {
                name: row[name] for name in _EMPTY_CLASS_METRICS
            }
        test_count = sum(metrics["support"] for metrics in class_metrics.values())
        accuracy = sum(metrics["correct"] for metrics in class_metrics.values()) / max(
            test_count, 1
        )
        store.record(
            model_dir, learner, {"accuracy": accuracy, "classes": class_metrics}
        )
        return ExperimentResult(learner, model, accuracy, class_metrics)

    def compare(self, lake: Lake, *learners: Learner) -> DataFrame:
        """Run the learners in parallel and return one row of test metrics per model and class."""
        results = parallel_map(
            self._spark, lambda learner: self.run(lake, learner), learners
        )
        return summary_frame(
            self._spark,
            (
                (result.learner.name, label, *metrics.values(), result.accuracy)
                for result in results
                for label, metrics in result.classes.items()
            ),
            f"model string, {LABEL} int, support bigint, predicted bigint, correct bigint,"
            " precision double, recall double, f1 double, accuracy double",
        )

    def loss_curve(self, learner: BoostedTrees) -> DataFrame:
        """Return the training and test log loss after each boosting round.

        ``is_best`` marks the lowest test loss. An empty split has a loss of 0.
        """
        model = HitModel.fit(learner, self.train, self.preparation)

        def compute_losses(df: DataFrame) -> list[float]:
            return [0.0] * learner.rounds if df.isEmpty() else model.loss_by_round(df)

        train_loss, test_loss = parallel_map(
            self._spark, compute_losses, [self.train, self.test]
        )
        best_index = test_loss.index(min(test_loss))
        return summary_frame(
            self._spark,
            (
                (i + 1, train_loss[i], test_loss[i], i == best_index)
                for i in range(len(test_loss))
            ),
            "round_no int, train_loss double, test_loss double, is_best boolean",
        )
