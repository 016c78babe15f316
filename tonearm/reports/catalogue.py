"""Current and point-in-time reports on the track and artist catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.joins import FactJoiner
from tonearm.reports.listening import track_genres
from tonearm.reports.views import build_play_time_lookup
from tonearm.star import ARTISTS, PLAYS, TRACKS, Star


def average_duration(star: Star, genre: str) -> DataFrame:
    """Return one row with the genre's track count, non-null duration count and mean duration."""
    artists = star.current(ARTISTS, "genre").filter(F.col("genre") == genre)
    tracks = star.facts(TRACKS, "artist_id", "duration_sec").lookup(
        artists, "artist_id", "semi"
    )
    return tracks.rows.agg(
        F.lit(genre).alias("genre"),
        F.count("*").alias("tracks"),
        F.count("duration_sec").alias("timed_tracks"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )


def catalogue_as_of(star: Star, as_of: datetime) -> DataFrame:
    """Join tracks to their artists, using the version of each that was valid at ``as_of``."""
    tracks = star.as_of(
        TRACKS, as_of, "track_name", "duration_sec", "artist_id", "updated_at"
    )
    artists = star.as_of(ARTISTS, as_of, "artist_name", "genre", "updated_at")
    tracks = tracks.withColumnRenamed("updated_at", "track_since")
    artists = artists.withColumnRenamed("updated_at", "artist_since")
    return FactJoiner.of(tracks).lookup(artists, "artist_id").rows


def genre_restatement(star: Star) -> DataFrame:
    """Count plays and tracks by their genre at play time and their current genre."""
    track_lookup = build_play_time_lookup(star, TRACKS, "artist_id")
    artist_lookup = build_play_time_lookup(star, ARTISTS, "genre", via=track_lookup)
    return (
        artist_lookup.attach(
            track_lookup.attach(star.facts(PLAYS, "stream_timestamp", "track_id"))
        )
        .rows.groupBy("track_id", F.col("genre").alias("genre_then"))
        .count()
        .join(track_genres(star), "track_id", "left")
        .groupBy("genre_then", F.col("genre").alias("genre_now"))
        .agg(F.sum("count").alias("plays"), F.count("track_id").alias("tracks"))
    )
