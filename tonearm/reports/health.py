"""Post-refresh health checks for feed volumes and dimension history integrity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.operators.frames import union_with_label, total
from tonearm.operators.versions import END_DATE, START_DATE
from tonearm.star import ARRIVED_AT, FeedStar, Star, StarTable


def delivery_volumes(
    feeds: FeedStar,
    tables: Sequence[StarTable],
    as_of: date | None = None,
    lookback: int = 28,
    tolerance: float = 3.0,
) -> DataFrame:
    """Count rows per day from each feed's first delivery to ``as_of`` and flag volume anomalies.

    ``as_of`` defaults to the latest delivery across all feeds, so a stalled feed is detected.
    The baseline, ``usual_rows``, is the median of the previous ``lookback`` days that had a
    delivery, so outages do not lower it. A day is 'missing' if no rows arrived, 'surge' or 'slump'
    if it differs from the baseline by more than a factor of ``tolerance``, 'unknown' if it is the
    feed's first day, and 'normal' otherwise. Windows hold at most one row per feed and day.
    """
    arrival_date, row_count, baseline = map(
        F.col, ("arrival_date", "row_count", "usual_rows")
    )
    latest_delivery = F.max("delivery").over(Window.partitionBy())
    daily_counts = (
        union_with_label(
            "table_name",
            {table.name: feeds.feed(table).select(ARRIVED_AT) for table in tables},
        )
        .groupBy("table_name", F.col(ARRIVED_AT).cast("date").alias("delivery"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("as_of", F.lit(as_of) if as_of else latest_delivery)
        .filter("delivery <= as_of")
    )
    window = Window.partitionBy("table_name").orderBy("delivery")
    has_delivery = arrival_date == F.col("delivery")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count > baseline * tolerance, "surge")
        .when(row_count * tolerance < baseline, "slump")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn(
            "last_day", F.coalesce(F.lead("delivery").over(window) - 1, "as_of")
        )
        .withColumn(
            "since",
            F.percentile(row_count, 0.5).over(window.rowsBetween(1 - lookback, 0)),
        )
        .withColumn("until", F.lag("since").over(window))
        .withColumn("arrival_date", F.explode(F.sequence("delivery", "last_day")))
        .withColumn("row_count", F.when(has_delivery, row_count).otherwise(0))
        .withColumn(
            "usual_rows", F.when(has_delivery, F.col("until")).otherwise(F.col("since"))
        )
        .select(
            "table_name", arrival_date, row_count, baseline, status.alias("verdict")
        )
    )


def history_soundness(star: Star, table: StarTable) -> DataFrame:
    """Return one row with a dimension's history size and its count of keys with invalid intervals.

    A key is valid if every interval ends after it starts, each interval but the first starts where
    exactly one other ends, and exactly one is open-ended. Counting starts and ends per timestamp
    verifies this without sorting each key's versions.
    """
    versions = star.history(table).withColumn(
        "backward", F.col(END_DATE) <= F.col(START_DATE)
    )
    starts, ends = F.col("starts"), F.col("ends")
    boundary_counts = (
        versions.unpivot(
            [table.key, "backward"], [START_DATE, END_DATE], "edge", "moment"
        )
        .groupBy(table.key, "moment")
        .agg(
            F.count_if(F.col("edge") == START_DATE).alias("starts"),
            F.count_if(F.col("edge") == END_DATE).alias("ends"),
            F.count_if("backward").alias("backward"),
        )
    )
    is_open_ended = F.col("moment").isNull()
    is_valid_boundary = F.when(is_open_ended, starts == 0).otherwise(starts == 1) & (
        ends <= 1
    )
    per_key = boundary_counts.groupBy(table.key).agg(
        F.sum("starts").alias("versions"),
        F.bool_and(is_valid_boundary & (F.col("backward") == 0)).alias("sound"),
    )
    return per_key.agg(
        F.count("*").alias("key_count"),
        total("versions").alias("versions"),
        F.coalesce(F.max("versions"), F.lit(0)).alias("longest_history"),
        F.count_if(~F.col("sound")).alias("broken_keys"),
    )
