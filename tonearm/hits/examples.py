"""Build training examples with each track's metadata, play count and hit label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.joins import join_many_to_many
from tonearm.session import materialize
from tonearm.star import ARTISTS, PLAYS, TRACKS, Star

NUMERIC_FEATURES = ("duration_sec", "release_year")
CATEGORICAL_FEATURES = ("genre", "artist_country")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "is_hit"

TRAINING_COLUMNS = (
    "track_id",
    "duration_sec",
    "release_date",
    "genre",
    "artist_country",
    "total_streams",
    "release_year",
    LABEL,
)

# The approximate median has a relative rank error of at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 10_000


def streams_per_track(star: Star) -> DataFrame:
    """Count ``total_streams`` per played track ID, including IDs missing from the catalogue."""
    plays_df = star.current(PLAYS, "track_id")
    return plays_df.groupBy("track_id").agg(F.count("*").alias("total_streams"))


def with_track_features(tracks: DataFrame) -> DataFrame:
    """Add the numeric features. Null durations become 0; null release years stay null."""
    return tracks.fillna({"duration_sec": 0}).withColumn(
        "release_year", F.year("release_date")
    )


def artist_features(star: Star) -> DataFrame:
    """Return the current genre and country of every artist."""
    artists_df = star.current(ARTISTS, "genre", "country")
    return artists_df.withColumnRenamed("country", "artist_country")


def build_track_catalogue(star: Star) -> DataFrame:
    """Build the features for every current track with a matching artist."""
    tracks = star.facts(TRACKS, "artist_id", "duration_sec", "release_date")
    joined_df = tracks.lookup(artist_features(star), "artist_id", "inner").rows
    return with_track_features(joined_df).drop("artist_id")


def with_total_streams(tracks: DataFrame, star: Star) -> DataFrame:
    """Add ``total_streams``, defaulting to 0 for tracks with no plays."""
    return tracks.join(streams_per_track(star), "track_id", "left").fillna(
        {"total_streams": 0}
    )


def labelled_examples(star: Star, approximate: bool = False) -> DataFrame:
    """Label each catalogue track ``is_hit`` if ``total_streams`` exceeds the median ``threshold``.

    The exact median keeps one counter per distinct total. The sum of distinct totals cannot exceed
    the overall play count, so even 10^12 plays need fewer than 1.5 million counters.
    """
    examples_df = with_total_streams(build_track_catalogue(star), star)
    if approximate:
        median = F.percentile_approx("total_streams", 0.5, _MEDIAN_ACCURACY).cast(
            "double"
        )
    else:
        median = F.median("total_streams")
    return _with_hit_label(examples_df, examples_df.agg(median).scalar())


def labelled_version_pairs(star: Star) -> DataFrame:
    """Like ``labelled_examples``, but with one row per pair of track version and artist version.

    The median covers all pairs, but is computed from per-track weights to avoid the full join.
    """
    tracks_df = star.versions(TRACKS, "artist_id", "duration_sec", "release_date")
    tracks_df = materialize(with_total_streams(with_track_features(tracks_df), star))
    artists_df = star.versions(ARTISTS, "genre", "country").select(
        "artist_id", "genre", F.col("country").alias("artist_country")
    )
    weights_df = tracks_df.groupBy("artist_id", "total_streams").agg(
        F.count("*").alias("tracks")
    )
    weights_df = weights_df.join(artists_df.groupBy("artist_id").count(), "artist_id")
    median = F.percentile("total_streams", F.lit(0.5), F.col("tracks") * F.col("count"))
    return _with_hit_label(
        join_many_to_many(tracks_df, artists_df, "artist_id"),
        weights_df.agg(median).scalar(),
    )


def class_balance(examples_df: DataFrame) -> DataFrame:
    """Return the count, share and rank of each non-empty class, along with the hit threshold."""
    counts_df = examples_df.agg(
        F.count_if(F.col(LABEL) == 0).alias("others"),
        F.count_if(F.col(LABEL) == 1).alias("hits"),
        F.max("threshold").alias("threshold"),
    ).withColumns(
        {"all": F.expr("others + hits"), "leader": F.expr("int(hits > others)")}
    )
    classes_df = counts_df.select(
        "*", F.posexplode(F.array("others", "hits")).alias(LABEL, "tracks")
    )
    return classes_df.filter(F.col("tracks") > 0).select(
        LABEL,
        "tracks",
        (F.col("tracks") / F.col("all")).alias("share"),
        "threshold",
        F.when(F.col(LABEL) == F.col("leader"), 1).otherwise(2).alias("rank_no"),
    )


def _with_hit_label(examples_df: DataFrame, threshold: Column) -> DataFrame:
    is_hit = (F.col("total_streams") > F.col("threshold")).cast("int")
    return examples_df.withColumn("threshold", threshold).withColumn(LABEL, is_hit)
