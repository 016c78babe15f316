"""Random forest and gradient-boosted MLlib hit classifiers, bundled with their preprocessor."""

from __future__ import annotations

import json
import logging
import math
import re
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.names import quoted
from tonearm.hits.examples import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from tonearm.hits.preparation import FeaturePreprocessor, nominal
from tonearm.session import checkpoint, parallel_map, repartition_across_cores
from tonearm.settings import TASK_ROWS
from tonearm.sources.files import Location

_log = logging.getLogger(__name__)

SEED = 42
SCORE_COLUMNS = ("probability", "prediction")

_WEIGHT_COLUMN = "count"
_MANIFEST_FILE = "model.json"
_SINGLE_PARTITION_ROWS = 2500
_MAX_PARTITION_ROWS = 50_000

# MLlib trees discretize each numeric feature into roughly this many bins, based on a sample.
_MAX_BINS = 32

# MLlib's binning sample size is the larger of this value and the bin count squared.
_MIN_SAMPLE_ROWS = 10_000

# Up to this row count, job startup overhead exceeds the cost of a boosting pass.
_MOST_UNBINNED_ROWS = 50_000

TreeEnsembleModel = RandomForestClassificationModel | GBTClassificationModel


@dataclass(frozen=True)
class Forest:
    """Random forest learner."""

    name: ClassVar[str] = "forest"
    trees: int = 100
    depth: int = 10
    seed: int = SEED

    def grow(self, examples: DataFrame, preprocessor: FeaturePreprocessor) -> HitModel:
        classifier = RandomForestClassifier(
            labelCol=LABEL,
            numTrees=self.trees,
            maxDepth=self.depth,
            cacheNodeIds=True,
            seed=self.seed,
        )
        train_df = _prepare_training_rows(
            examples.select("track_id", *FEATURES, LABEL), preprocessor, fewest=8
        )
        # Copy the model to drop its training summary, which references the session and cannot
        # always be serialized to the executors along with the trees.
        return HitModel(preprocessor, classifier.fit(train_df).copy())


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree learner.

    Boosting scans its input once per round and tree level. Examples with identical features and
    label always have the same gradient, so they are deduplicated and weighted by their count.
    Trees cannot distinguish values within a bin, so large catalogues are also pre-binned, leaving
    up to about 32 x 32 rows per genre, country and label. Each scan visits every vector slot,
    including zeros, so their one-hot entries are also packed two per slot. MLlib doesn't regularize
    leaf values, so ``min_leaf_rows`` prevents a leaf from overfitting to a few rows.
    """

    name: ClassVar[str] = "boosted"
    rounds: int = 100
    depth: int = 10
    rate: float = 0.3
    min_leaf_rows: int = 20
    seed: int = SEED

    def grow(self, examples: DataFrame, preprocessor: FeaturePreprocessor) -> HitModel:
        row_count, preprocessor = examples.count(), _fit_bin_edges(
            examples, preprocessor, self.seed
        )
        # MLlib takes the minimum leaf size as a weight fraction, which must be below 0.5. Splitting
        # is therefore disabled when there are too few examples for two minimum-size leaves.
        can_split = row_count >= 2 * self.min_leaf_rows
        min_leaf_fraction = (
            max(self.min_leaf_rows - 0.5, 0) / row_count if can_split else 0.0
        )
        # MLlib may reserve a bin for zero. Leave room so it doesn't merge two precomputed bins.
        max_bins = max(
            [_MAX_BINS, *(len(edges) + 2 for edges in preprocessor.edges.values())]
        )
        weighted_df = _deduplicate_with_weights(examples, preprocessor)
        if preprocessor.edges:
            distinct_count = weighted_df.count()
            if distinct_count > _MIN_SAMPLE_ROWS:
                # Avoid sampling, which could miss a rare category. MLlib only creates bins it needs.
                max_bins = max(max_bins, math.ceil(math.sqrt(distinct_count)))
            train_df = _repartition_and_vectorize(
                weighted_df,
                preprocessor,
                _single_wave_partition_count(examples.sparkSession, distinct_count),
            )
        else:
            train_df = _prepare_training_rows(weighted_df, preprocessor, fewest=2)
        classifier = GBTClassifier(
            labelCol=LABEL,
            weightCol=_WEIGHT_COLUMN,
            maxIter=self.rounds,
            maxDepth=self.depth if can_split else 0,
            maxBins=max_bins,
            stepSize=self.rate,
            minWeightFractionPerNode=min_leaf_fraction,
            checkpointInterval=4,
            seed=self.seed,
        )
        return HitModel(preprocessor, classifier.fit(train_df))


Learner = Forest | BoostedTrees

_TREE_CLASSES = {
    Forest.name: RandomForestClassificationModel,
    BoostedTrees.name: GBTClassificationModel,
}


@dataclass(frozen=True)
class HitModel:
    """A fitted tree ensemble and its feature preprocessor.

    A model fitted on an empty training set has no trees and scores every track as 0.5.
    """

    preparation: FeaturePreprocessor
    trees: TreeEnsembleModel | None

    @classmethod
    def fit(
        cls, learner: Learner, examples: DataFrame, preprocessor: FeaturePreprocessor
    ) -> HitModel:
        if examples.isEmpty():
            _log.warning("%s: there are no examples to learn from", learner.name)
            return cls(preprocessor, None)
        return learner.grow(examples, preprocessor)

    @classmethod
    def load(cls, folder: Location) -> HitModel:
        if not (folder / _MANIFEST_FILE).exists():
            raise FileNotFoundError(f"no complete hit model in {folder.path}")
        model_type = json.loads((folder / _MANIFEST_FILE).read_text())["trees"]
        trees = (
            _TREE_CLASSES[model_type].load((folder / model_type).path)
            if model_type
            else None
        )
        return cls(FeaturePreprocessor.load(folder), trees)

    def save(self, folder: Location) -> None:
        """Save to a new folder, writing the manifest last so a partial save cannot be loaded."""
        model_type = {model_cls: name for name, model_cls in _TREE_CLASSES.items()}.get(
            type(self.trees)
        )
        if model_type:
            self.trees.save((folder / model_type).path)
        self.preparation.save(folder)
        folder.add_text(_MANIFEST_FILE, json.dumps({"trees": model_type}))

    def score(self, tracks: DataFrame) -> DataFrame:
        """Add the hit ``probability`` and a binary ``prediction``, which is 1 above 0.5."""
        scored_df, probability = tracks, F.lit(0.5)
        if self.trees is not None:
            scored_df = self.trees.transform(
                self.preparation.vectorize(repartition_across_cores(tracks))
            )
            probability = vector_to_array(F.col("probability"))[1]
        scored_df = scored_df.select(
            *map(quoted, tracks.columns), probability.alias("probability")
        )
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, summed over each feature's one-hot slots."""
        feature_importances = dict.fromkeys(FEATURES, 0.0)
        if self.trees is not None:
            slot_importances = self.trees.featureImportances.toArray()
            for feature, importance in zip(
                self.preparation.slot_sources(), slot_importances, strict=True
            ):
                feature_importances[feature] += float(importance)
        return feature_importances

    def loss_by_round(self, examples: DataFrame) -> list[float]:
        """Return the mean log loss on ``examples`` after each round of a boosted model."""
        vectorized_df = self.preparation.vectorize(
            _deduplicate_with_weights(examples, self.preparation)
        )
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2 for deviance in self.trees.evaluateEachIteration(vectorized_df)
        ]


def fit_preprocessor(examples: DataFrame) -> FeaturePreprocessor:
    """Fit the scaling and categorical encoding of the four metadata features."""
    return FeaturePreprocessor.fit(examples, NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def _deduplicate_with_weights(
    examples: DataFrame, preprocessor: FeaturePreprocessor
) -> DataFrame:
    """Deduplicate examples by feature vector and label, adding their count as a weight."""
    bin_edges = preprocessor.edges
    group_keys = (
        preprocessor.entry(name) if name in bin_edges else name for name in FEATURES
    )
    bin_representatives = (F.min(name).alias(name) for name in bin_edges)
    weighted_df = examples.groupBy(*group_keys, LABEL).agg(
        F.count("*").alias(_WEIGHT_COLUMN), *bin_representatives
    )
    return weighted_df.select(*FEATURES, LABEL, _WEIGHT_COLUMN)


def _fit_bin_edges(
    examples: DataFrame, preprocessor: FeaturePreprocessor, seed: int
) -> FeaturePreprocessor:
    """Add the numeric bin edges that boosting would use, if there are many distinct examples.

    All MLlib trees choose the same edges given the same rows and seed, and a tree that regresses a
    feature on itself splits at every edge. Categorical columns are paired only if they have more
    than two categories; a single pair leaves no training row at zero, which encodes unseen values.
    """
    distinct_df = _deduplicate_with_weights(examples, preprocessor)
    if (
        preprocessor.edges
        or (distinct_count := distinct_df.count()) <= _MOST_UNBINNED_ROWS
    ):
        return preprocessor
    vectorized_df = _repartition_and_vectorize(
        distinct_df, preprocessor, _choose_partition_count(distinct_count, fewest=2)
    )
    numeric_columns = list(preprocessor.means)

    def find_edges(slot: int) -> list[float]:
        slicer = VectorSlicer(inputCol="features", outputCol="number", indices=[slot])
        labelled_df = slicer.transform(vectorized_df).withColumn(
            "label", vector_to_array(F.col("number"))[0]
        )
        tree = DecisionTreeRegressor(
            featuresCol="number",
            weightCol=_WEIGHT_COLUMN,
            maxBins=_MAX_BINS,
            maxDepth=30,
            seed=seed,
        ).fit(labelled_df)
        return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))

    bin_edges = parallel_map(
        examples.sparkSession, find_edges, range(len(numeric_columns))
    )
    paired_columns = [
        name for name, cardinality in preprocessor.widths.items() if cardinality > 2
    ]
    return replace(
        preprocessor,
        edges=dict(zip(numeric_columns, bin_edges, strict=True)),
        paired=paired_columns,
    )


def _prepare_training_rows(
    df: DataFrame, preprocessor: FeaturePreprocessor, fewest: int
) -> DataFrame:
    """Vectorize and checkpoint rows, with partitioning and order determined only by the data.

    MLlib seeds its sampling per partition, so this makes sampling reproducible on any cluster.
    """
    return _repartition_and_vectorize(
        df, preprocessor, _choose_partition_count(df.count(), fewest)
    )


def _choose_partition_count(row_count: int, fewest: int) -> int:
    """Return the number of partitions for ``row_count`` training rows.

    Each partition sends a full set of histograms per tree level, so the count starts at ``fewest``
    and grows only with the square root of the row count until partitions reach their size limit.
    """
    num_partitions = max(
        math.sqrt(row_count / _SINGLE_PARTITION_ROWS),
        row_count / _MAX_PARTITION_ROWS,
        fewest,
    )
    return math.ceil(num_partitions)


def _single_wave_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a cluster-dependent partition count, for use when the rows will not be sampled.

    Each of the many passes waits for its last task, so the count is capped at the number of cores
    unless that would exceed the per-task row limit.
    """
    concurrent_tasks = min(
        _choose_partition_count(row_count, fewest=2),
        spark.sparkContext.defaultParallelism,
    )
    return max(concurrent_tasks, math.ceil(row_count / TASK_ROWS.value(spark)))


def _repartition_and_vectorize(
    df: DataFrame, preprocessor: FeaturePreprocessor, num_partitions: int
) -> DataFrame:
    vectorized_df = preprocessor.vectorize(df).repartition(num_partitions, *df.columns)
    label = nominal(F.col(LABEL), LABEL, 2)
    weight_columns = [_WEIGHT_COLUMN] if _WEIGHT_COLUMN in df.columns else []
    sorted_df = vectorized_df.sortWithinPartitions(*df.columns)
    return checkpoint(sorted_df.select("features", label, *weight_columns))
