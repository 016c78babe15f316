"""Measure feature drift between a model's training data and the tracks to be scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.hits.examples import CATEGORICAL_FEATURES, FEATURES
from tonearm.operators.frames import union_with_label

# Numeric features are compared in 30-second and five-year bins.
_BIN_WIDTHS = {"duration_sec": 30, "release_year": 5}

# Additive smoothing for both counts in each bin, so the log ratio is defined for empty bins.
_SMOOTHING = 0.5


def feature_drift(reference_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the drift of each feature in ``new_df`` relative to ``reference_df``.

    ``stability_index`` is the population stability index (PSI): 0 for identical distributions,
    with 0.25 a common threshold for retraining. ``unseen_tracks`` counts the new tracks in bins or
    categories that are absent from the reference data.
    """
    bins = [
        F.floor(F.col(n) / width).cast("string").alias(n)
        for n, width in _BIN_WIDTHS.items()
    ]
    counts_df = (
        union_with_label(
            "is_new",
            {False: reference_df.select(*FEATURES), True: new_df.select(*FEATURES)},
        )
        .unpivot(["is_new"], [*bins, *CATEGORICAL_FEATURES], "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            F.count_if(~F.col("is_new")).alias("known"),
            F.count_if("is_new").alias("new"),
        )
    )
    reference_count = F.col("known") + _SMOOTHING
    new_count = F.col("new") + _SMOOTHING

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * F.log(new_count / reference_count)) / F.sum(weight)

    # The dataset totals cancel out in the difference, so the counts need no normalization.
    return counts_df.groupBy("feature").agg(
        F.sum("known").alias("known_tracks"),
        F.sum("new").alias("new_tracks"),
        F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)).alias(
            "unseen_tracks"
        ),
        (mean_log_ratio(new_count) - mean_log_ratio(reference_count)).alias(
            "stability_index"
        ),
    )
