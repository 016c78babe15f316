"""Incrementally maintained play totals per track that account for corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.lake import Lake
from tonearm.operators.frames import union_with_label, total
from tonearm.operators.merge import merge_totals
from tonearm.operators.versions import prune_trailing_columns
from tonearm.sources.versioned_table import MicroBatch, Version
from tonearm.star import PLAYS
from tonearm.streaming.gold import GoldJob, GoldSpec, ScdType

_COUNTED_PLAYS_SPEC = GoldSpec(
    "counted_plays",
    (PLAYS.key,),
    PLAYS.sequence,
    ScdType.LATEST_ONLY,
    staging=PLAYS.name,
)


class TrackPopularityJob(GoldJob):
    """Upserts plays, then applies the resulting deltas to each track's totals.

    A correction retracts the play's previous contribution, even if it was to a different track.
    If the job stops between the two commits, the replayed batch skips the upsert and recomputes
    the same deltas from the rows that the original merge removed and added.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, _COUNTED_PLAYS_SPEC)
        self.totals = lake.gold("track_totals")

    def plan(self, plays: DataFrame) -> DataFrame:
        return prune_trailing_columns(plays, "track_id", "listen_duration")

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        super().write_batch(df, batch)
        deltas = _compute_track_deltas(self.table.made_by(batch))
        has_plays = F.col("total_streams") > 0
        merge_totals(self.totals.version(), deltas, ["track_id"], batch, keep=has_plays)


def _compute_track_deltas(plays_version: Version) -> DataFrame:
    """Return the change in each track's totals in ``plays_version``. Unchanged rows cancel out."""
    removed, added = plays_version.changes()
    return (
        union_with_label("sign", {-1: removed, 1: added})
        .filter(F.col("track_id").isNotNull())
        .withColumn("seconds", F.col("sign") * F.col("listen_duration").cast("long"))
        .groupBy("track_id")
        .agg(
            total("sign").alias("total_streams"),
            total("seconds").alias("listen_seconds"),
        )
        .filter("total_streams != 0 OR listen_seconds != 0")
    )
