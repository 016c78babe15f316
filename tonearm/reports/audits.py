"""Data quality audits for invalid records, conflicting changes and data loss between layers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.names import column
from tonearm.functions.text import valid_email_rule
from tonearm.functions.times import moment
from tonearm.operators.frames import union_with_label, total, union_all
from tonearm.operators.partitions import repartition_by_keys, choose_num_partitions
from tonearm.session import parallel_map, summary_frame
from tonearm.sources.schemas import TrackedFolder, compare_schemas
from tonearm.star import (
    ARRIVED_AT,
    ARTISTS,
    DAYS,
    PLAYS,
    TRACKS,
    USERS,
    FeedStar,
    Star,
    StarTable,
)

# Maps each table to its foreign keys, as {relationship name: referenced dimension}.
FOREIGN_KEYS = {
    PLAYS: {"play_user": USERS, "play_track": TRACKS, "play_date": DAYS},
    TRACKS: {"track_artist": ARTISTS},
}


def email_quality(rows: DataFrame, email_col: str, group_col: str) -> DataFrame:
    """Count valid, invalid and missing email addresses per group."""
    valid_count = F.count_if(F.expr(valid_email_rule(email_col)))
    non_null_count = F.count(email_col)
    return rows.groupBy(group_col).agg(
        F.count("*").alias("total_rows"),
        valid_count.alias("valid_emails"),
        (non_null_count - valid_count).alias("invalid_emails"),
        (F.count("*") - non_null_count).alias("missing_emails"),
    )


def orphan_references(star: Star) -> DataFrame:
    """Find foreign keys in current rows, including nulls, that have no matching dimension row."""
    references = []
    for table, relationships in FOREIGN_KEYS.items():
        df = star.current(
            table, table.sequence, *(dim.key for dim in relationships.values())
        )
        fk_cols = [
            F.col(dim.key).alias(fk_name) for fk_name, dim in relationships.items()
        ]
        event_time = F.col(table.sequence).alias("time")
        references.append(df.unpivot([event_time], fk_cols, "link_name", "missing_id"))
    dimension_keys = {
        fk_name: star.current(dim).toDF("missing_id")
        for relationships in FOREIGN_KEYS.values()
        for fk_name, dim in relationships.items()
    }
    return (
        union_all(references)
        .groupBy("link_name", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .join(
            union_with_label("link_name", dimension_keys),
            ["link_name", "missing_id"],
            "anti",
        )
    )


def schema_drift(folder: TrackedFolder) -> DataFrame:
    """Report per-column drift between a folder's stored schema and files that arrived later."""
    spark, (initial_df, new_df) = folder.folder.spark, folder.split()
    stored, incoming = parallel_map(spark, _count_non_nulls, [initial_df, new_df])
    changes = compare_schemas(folder.stored_schema(), new_df.schema) if new_df else []
    return summary_frame(
        spark,
        ((*c, c.kind, stored.get(c.name, 0), incoming.get(c.name, 0)) for c in changes),
        "column_name string, stored_type string, incoming_type string, change_kind string,"
        " stored_values bigint, incoming_values bigint",
    )


def _count_non_nulls(rows: DataFrame | None) -> dict[str, int]:
    if rows is None:
        return {}
    return (
        rows.agg(*(F.count(column(name)).alias(name) for name in rows.columns))
        .first()
        .asDict()
    )


def sequence_conflicts(feeds: FeedStar, table: StarTable) -> DataFrame:
    """Find (key, change time) pairs whose rows differ in any column other than arrival time."""
    changes = feeds.changes(table)
    variants = changes.groupBy(*changes.drop(ARRIVED_AT).columns).agg(
        F.count("*").alias("copies"),
        F.min(ARRIVED_AT).alias("first_arrival"),
        F.max(ARRIVED_AT).alias("last_arrival"),
    )
    return (
        variants.groupBy(
            F.col(table.key).alias("key_id"), F.col(table.sequence).alias("change_time")
        )
        .agg(
            F.count("*").alias("variants"),
            F.sum("copies").alias("row_count"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("variants") > 1)
    )


def lost_updates(feeds: FeedStar, table: StarTable) -> DataFrame:
    """Find keys that lose updates when silver deduplicates by keeping each key's first arrival."""
    changes = feeds.changes(table)
    sequence_col = table.sequence
    state = F.struct(*changes.drop(table.key, sequence_col, ARRIVED_AT).columns).alias(
        "state"
    )
    per_key = changes.groupBy(F.col(table.key).alias("key_id")).agg(
        F.min(F.struct(ARRIVED_AT, sequence_col, state)).alias("first"),
        F.max(F.struct(sequence_col, ARRIVED_AT, state)).alias("latest"),
        (F.count_distinct(sequence_col) - 1).alias("lost_versions"),
    )
    return per_key.filter(F.col("lost_versions") > 0).select(
        "key_id",
        F.col("first")[sequence_col].alias("silver_time"),
        F.col("latest")[sequence_col].alias("latest_time"),
        "lost_versions",
        (F.col("first.state") != F.col("latest.state")).alias("is_stale"),
    )


def layer_reconciliation(feeds: FeedStar, table: StarTable) -> DataFrame:
    """Count an SCD type 1 feed's rejected, retained, superseded and tied rows per arrival date.

    The feed is scanned once. Rows are pre-aggregated by key, input split and date, so even a hot
    key sends only a few rows to the window that selects its latest record. Most keys have a single
    row and are not reduced by this, so partitions are sized from the row count in the file footers.
    """
    event_time = F.col(table.sequence)
    arrived_at = F.col(ARRIVED_AT)
    arrival_date = arrived_at.cast("date").alias("arrival_date")
    split_keys = [table.key, "split"]
    df = feeds.feed(table).select(
        table.key, event_time, arrived_at, F.spark_partition_id().alias("split")
    )
    num_partitions = choose_num_partitions(feeds.spark, df.count())
    partitioned = (
        df.repartition(num_partitions, *split_keys)
        if num_partitions
        else df.repartition(*split_keys)
    )
    candidates = (
        partitioned.groupBy(*split_keys, arrival_date, event_time)
        .agg(F.count("*").alias("copies"), F.max(arrived_at).alias(ARRIVED_AT))
        .groupBy(*split_keys, "arrival_date")
        .agg(
            F.sum("copies").alias("landed"),
            F.sum(F.when(event_time.isNull(), F.col("copies"))).alias("rejected"),
            F.max(
                F.when(
                    event_time.isNotNull(), F.struct(event_time, arrived_at, "copies")
                )
            ).alias("best"),
        )
    )
    key_window = Window.partitionBy(table.key).orderBy(F.desc("best"))
    candidate_time = F.col("best")[table.sequence]
    is_latest = candidate_time == F.first(candidate_time).over(key_window)
    classified = repartition_by_keys(candidates, num_partitions, table.key).withColumns(
        {
            "held": (is_latest & (F.row_number().over(key_window) == 1)).cast("long"),
            "latest": F.when(is_latest, F.col("best.copies")),
        }
    )
    ingested, rejected, retained, latest = map(
        total, ("landed", "rejected", "held", "latest")
    )
    return classified.groupBy("arrival_date").agg(
        ingested.alias("bronze_rows"),
        rejected.alias("rejected_rows"),
        retained.alias("gold_rows"),
        (ingested - rejected - latest).alias("superseded_rows"),
        (latest - retained).alias("tied_rows"),
    )


def missed_rows(
    feeds: FeedStar, table: StarTable, run_times: Sequence[datetime]
) -> DataFrame:
    """Find the rows skipped by incremental loads that use a strict high-watermark filter.

    Loads run at ``run_times`` and once more after all data has arrived. A run's watermark is the
    maximum change time that had arrived by the previous run. Watermarks never decrease, so a row
    is missed if and only if it is not above the watermark of the first run that sees it.
    """
    df = feeds.feed(table)
    change_time = F.col(table.sequence)
    visible_by_run = [
        F.col(ARRIVED_AT) <= moment(run_time) for run_time in sorted(run_times)
    ]
    watermarks = df.agg(
        F.array(
            *(
                F.max(F.when(visible, change_time))
                for visible in [F.lit(False), *visible_by_run]
            )
        )
    )
    reason = (
        F.when(change_time.isNull(), "no_time")
        .when(change_time == F.col("mark"), "at_mark")
        .when(change_time < F.col("mark"), "before_mark")
    )
    return (
        df.withColumn(
            "run_no",
            sum(((~visible).cast("int") for visible in visible_by_run), F.lit(1)),
        )
        .withColumn("mark", F.element_at(watermarks.scalar(), F.col("run_no")))
        .select(
            table.key,
            table.sequence,
            ARRIVED_AT,
            "run_no",
            "mark",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
