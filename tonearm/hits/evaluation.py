"""Classification metrics, derived from a small table of counts aggregated in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.names import column
from tonearm.hits.examples import LABEL

_METRIC_NAMES = ("precision", "recall", "f1")


def compute_class_metrics(
    df: DataFrame, label_col: str, prediction_col: str, weight: str | None = None
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each ``class`` in the labels or predictions.

    A metric with a zero denominator is 0. ``weight`` names a column holding the number of
    examples each row represents.
    """
    example_count = F.sum(column(weight)) if weight else F.count("*")
    pairs = df.groupBy(
        column(label_col).alias("actual"), column(prediction_col).alias("guess")
    )
    exploded_df = pairs.agg(example_count.alias("size")).select(
        "size",
        F.col("actual").eqNullSafe(F.col("guess")).alias("right"),
        F.posexplode(F.array("actual", "guess")).alias("role", "class"),
    )
    is_label = F.col("role") == 0
    is_prediction = F.col("role") == 1
    counts_df = exploded_df.groupBy("class").agg(
        _count_examples_where(is_label).alias("support"),
        _count_examples_where(is_prediction).alias("predicted"),
        _count_examples_where(is_label & F.col("right")).alias("correct"),
    )
    support, predicted, correct = map(F.col, ("support", "predicted", "correct"))
    return counts_df.withColumns(
        {
            "precision": _safe_divide(correct, predicted),
            "recall": _safe_divide(correct, support),
            "f1": _safe_divide(2 * correct, support + predicted),
        }
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, weight: str | None = None
) -> DataFrame:
    """Return per-class metrics, their macro and support-weighted averages, and accuracy."""

    def average(name: str, class_weight: Column) -> Column:
        means = (
            _safe_divide(F.sum(F.col(m) * class_weight), F.sum(class_weight)).alias(m)
            for m in _METRIC_NAMES
        )
        return F.struct(
            F.lit(name).alias("report_row"), *means, F.sum("support").alias("support")
        )

    class_row = F.struct(
        F.col("class").cast("string").alias("report_row"), *_METRIC_NAMES, "support"
    )
    averages = F.array(
        average("macro avg", F.lit(1)), average("weighted avg", F.col("support"))
    )
    summary_df = compute_class_metrics(df, label_col, prediction_col, weight).agg(
        F.concat(F.sort_array(F.collect_list(class_row)), averages).alias("lines"),
        F.try_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
    )
    return summary_df.filter(F.col("accuracy").isNotNull()).select(
        F.inline("lines"), "accuracy"
    )


def compute_calibration(
    df: DataFrame, label_col: str, probability_col: str, bands: int = 20
) -> DataFrame:
    """Compute the observed positive rate for each non-empty probability bin.

    ``precision`` and ``recall`` use the bin's lower edge as an inclusive decision threshold.
    """
    bin_index = F.least(
        F.floor(column(probability_col) * bands), F.lit(bands - 1)
    ).alias("band")
    counts_df = df.groupBy(bin_index).agg(
        F.count("*").alias("size"),
        F.count_if(column(label_col) == 1).alias("ones"),
        F.avg(column(probability_col)).alias("mean"),
    )
    in_bin = F.col("band") == F.col("edge")
    meets_threshold = F.col("band") >= F.col("edge")
    hits, true_positives = (
        F.sum(F.when(cond, F.col("ones"))) for cond in (in_bin, meets_threshold)
    )
    return (
        counts_df.withColumn("edge", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
        .groupBy((F.col("edge") / bands).alias("from_probability"))
        .agg(
            _count_examples_where(in_bin).alias("examples"),
            hits.alias("hits"),
            F.max(F.when(in_bin, F.col("mean"))).alias("mean_probability"),
            _safe_divide(hits, _count_examples_where(in_bin)).alias("hit_rate"),
            _safe_divide(true_positives, _count_examples_where(meets_threshold)).alias(
                "precision"
            ),
            _safe_divide(true_positives, F.sum("ones")).alias("recall"),
        )
        .filter(F.col("examples") > 0)
    )


def majority_baseline(examples_df: DataFrame, group_col: str) -> DataFrame:
    """Predict a hit for each ``group_col`` value where more than half the examples are hits.

    Returns the ``prediction`` and the number of ``examples`` for each group and label.
    """
    counts_df = examples_df.groupBy(group_col).agg(
        F.count_if(F.col(LABEL) == 0).alias("others"),
        F.count_if(F.col(LABEL) == 1).alias("hits"),
    )
    predictions_df = counts_df.select(
        group_col,
        (F.col("hits") > F.col("others")).cast("int").alias("prediction"),
        F.posexplode(F.array("others", "hits")).alias(LABEL, "examples"),
    )
    return predictions_df.filter(F.col("examples") > 0)


def _count_examples_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("size")).otherwise(0))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
