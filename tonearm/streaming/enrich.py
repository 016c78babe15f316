"""Streaming jobs that enrich plays with dimension attributes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.lake import Lake
from tonearm.operators.joins import FactJoiner
from tonearm.operators.merge import merge, merge_latest, upserted, with_keys_of
from tonearm.operators.skew import SkewSample
from tonearm.operators.versions import prune_trailing_columns, all_not_null
from tonearm.session import fits_broadcast, parallel_map, materialize
from tonearm.sources.schemas import TrackedFolder
from tonearm.sources.versioned_table import MicroBatch
from tonearm.star import ARRIVED_AT, ARTISTS, PLAYS, TRACKS, USERS, Star
from tonearm.streaming.job import StreamJob
from tonearm.streaming.silver import SilverSpec

_TRACK_ENRICHMENT_COLUMNS = ("track_name", "artist_id", "track_version", "match_kind")


def enriched_plays(star: Star) -> SilverSpec:
    """Build a silver spec that adds subscription type, track and genre to every incoming play row.

    Dimension attributes are read from ``star`` once, at call time, and not refreshed per batch.
    """
    tracks = star.facts(TRACKS, "track_name", "artist_id")
    track_lookup = tracks.lookup(star.current(ARTISTS, "genre"), "artist_id").rows
    user_lookup = star.current(USERS, "subscription_type")
    user_lookup, track_lookup = parallel_map(
        star.spark, materialize, [user_lookup, track_lookup]
    )

    def enrich(plays: DataFrame) -> DataFrame:
        play_columns = [
            "stream_id",
            "stream_timestamp",
            "user_id",
            "track_id",
            "listen_duration",
        ]
        with_user = FactJoiner.of(plays.select(*play_columns)).lookup(
            user_lookup, "user_id"
        )
        return with_user.lookup(track_lookup, "track_id").rows

    return SilverSpec("enriched_plays", enrich, source=PLAYS.name)


class PlayTrackViewJob(StreamJob):
    """Maintains a materialized view joining each play's latest row to its track's latest row.

    Plays are written immediately, even if unmatched, and are rejoined whenever their track arrives
    or changes. A batch writes only its own plays and those of the tracks it changes, unless it has
    so many plays that a full rewrite is cheaper. Both feeds run through one query, so they advance
    and restart together.
    """

    _FEEDS = (PLAYS, TRACKS)

    def __init__(self, lake: Lake):
        self.view = lake.gold("play_track_view")
        self._tracks = lake.gold("play_track_view_tracks")
        inputs = (lake.silver(table.name).folder for table in self._FEEDS)
        super().__init__("play_track_view", self.view.folder, *inputs)

    def schema_of(self, source: TrackedFolder) -> StructType:
        """Return the declared schema, so neither feed has to wait for the other's first file."""
        source.folder.create_folder()
        return StructType.fromDDL(self._FEEDS[self.inputs.index(source)].ddl)

    def plan(self, plays: DataFrame, tracks: DataFrame) -> DataFrame:
        plays = prune_trailing_columns(plays, "track_id").select(
            F.struct("*").alias("play")
        )
        tracks = prune_trailing_columns(tracks, "track_name", "artist_id").select(
            F.struct("*").alias("track")
        )
        return plays.unionByName(tracks, allowMissingColumns=True)

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        view_version = self.view.version()
        if view_version.has_applied(batch):
            return
        new_plays = _extract_valid_plays(df)
        new_tracks, probe, play_count = _extract_tracks_and_play_stats(df)
        merge_latest(
            self._tracks.version(), new_tracks, [TRACKS.key], TRACKS.sequence, batch
        )
        removed_tracks, added_tracks = self._tracks.made_by(batch).changes()

        def find_affected_plays(plays: DataFrame) -> DataFrame:
            changed_tracks = materialize(
                added_tracks.subtract(removed_tracks).select(TRACKS.key)
            )
            matched_plays = with_keys_of(new_plays, [PLAYS.key], plays)
            if changed_tracks.isEmpty():
                return matched_plays
            stale_plays = (
                FactJoiner.distinct(plays, like=plays)
                .lookup(changed_tracks, TRACKS.key, "semi")
                .rows
            )
            return matched_plays.unionByName(stale_plays).distinct()

        update_plays = partial(
            _merge_and_enrich_plays,
            changes=new_plays,
            probe=probe,
            tracks=self._tracks.read(),
        )
        merge(
            view_version,
            find_affected_plays,
            update_plays,
            [PLAYS.key],
            batch,
            incoming=play_count,
        )


def _extract_valid_plays(df: DataFrame) -> DataFrame:
    return df.select("play.*").filter(all_not_null(PLAYS.key, PLAYS.sequence))


def _extract_tracks_and_play_stats(df: DataFrame) -> tuple[DataFrame, SkewSample, int]:
    """Return a batch's valid tracks, a skew sample of its valid plays and the valid play count.

    Every scan of the batch reads both feeds in full, so all three are computed in a single pass.
    """
    fraction = SkewSample.of(df).fraction
    observation = Observation()
    play = F.col("play")
    is_valid_play = play[PLAYS.key].isNotNull() & play[PLAYS.sequence].isNotNull()
    observed_df = df.observe(observation, F.count_if(is_valid_play).alias("plays"))
    sampled_df = materialize(
        observed_df.filter(F.col("track").isNotNull() | (F.rand(seed=0) < fraction))
    )
    tracks = sampled_df.select("track.*").filter(
        all_not_null(TRACKS.key, TRACKS.sequence)
    )
    return (
        tracks,
        SkewSample(_extract_valid_plays(sampled_df), fraction, is_stored=True),
        observation.get["plays"],
    )


def _merge_and_enrich_plays(
    stored: DataFrame, changes: DataFrame, probe: SkewSample, tracks: DataFrame
) -> DataFrame:
    """Upsert ``changes`` into the stored plays, join their tracks and lay them out for writing."""
    stored = stored.drop(*_TRACK_ENRICHMENT_COLUMNS)
    needs_shuffle = not fits_broadcast(tracks)
    latest_plays = upserted(
        stored, changes, [PLAYS.key], PLAYS.sequence, probe, hashed=needs_shuffle
    )
    plays = FactJoiner.distinct(latest_plays, like=stored)
    sampled_keys = plays.probe.union(probe).rows.select(TRACKS.key)
    joined_df = _join_tracks(
        replace(plays, probe=SkewSample(sampled_keys, probe.fraction)), tracks
    )
    # After a shuffle join, keep the partitioning by track: each file then holds few distinct track
    # names, and the local sort keeps its Parquet pages clustered by play key.
    return joined_df.sortWithinPartitions(PLAYS.key) if needs_shuffle else joined_df


def _join_tracks(plays: FactJoiner, tracks: DataFrame) -> DataFrame:
    track_attributes = tracks.select(
        "track_id",
        "track_name",
        "artist_id",
        F.col(TRACKS.sequence).alias("track_version"),
        F.col(ARRIVED_AT).alias("track_arrival"),
    )
    match_kind = (
        F.when(F.col("track_version").isNull(), "unmatched")
        .when(F.col("track_arrival") > F.col(ARRIVED_AT), "repaired")
        .otherwise("direct")
    )
    joined_df = plays.lookup(track_attributes, "track_id").rows
    return joined_df.withColumn("match_kind", match_kind).drop("track_arrival")
