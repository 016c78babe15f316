"""Top-N rankings of artists and tracks by play count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.hits.examples import streams_per_track
from tonearm.operators.frames import top_n_per_group, top_n
from tonearm.reports.listening import play_month
from tonearm.session import materialize
from tonearm.star import ARTISTS, PLAYS, TRACKS, USERS, Star

_CHART_KEYS = ("country", "month_start")


def top_artists(star: Star, size: int = 3) -> DataFrame:
    """Return the most played artists, breaking ties by ascending artist ID."""
    totals = (
        streams_per_track(star)
        .join(star.current(TRACKS, "artist_id"), "track_id")
        .groupBy("artist_id")
        .agg(F.sum("total_streams").alias("total_streams"))
        .join(star.current(ARTISTS, "artist_name"), "artist_id")
        .select("artist_id", "artist_name", "total_streams")
    )
    return top_n(totals, "total_streams", "artist_id", size)


def top_tracks_per_genre(star: Star, size: int = 10) -> DataFrame:
    """Return each genre's most played tracks, with their share of the genre's total plays."""
    tracks = (
        star.facts(TRACKS, "track_name", "artist_id")
        .lookup(star.current(ARTISTS, "artist_name", "genre"), "artist_id", "inner")
        .rows.join(streams_per_track(star), "track_id")
    )
    genre_totals = tracks.groupBy(F.col("genre").alias("whole_genre")).agg(
        F.sum("total_streams").alias("genre_streams")
    )
    top_tracks = top_n_per_group(tracks, ["genre"], "total_streams", "track_id", size)
    return top_tracks.join(
        genre_totals, F.col("genre").eqNullSafe(F.col("whole_genre"))
    ).select(
        "genre",
        "rank_no",
        "track_id",
        "track_name",
        "artist_name",
        "total_streams",
        (F.col("total_streams") / F.col("genre_streams")).alias("genre_share"),
    )


def country_artist_chart(star: Star, size: int = 3) -> DataFrame:
    """Return the top artists per listener country and month, with their previous month's rank.

    The previous rank may be outside the top ``size``. To avoid sorting all of a country's artists,
    it is computed only for charted artists, as one plus the number of artists ranked above them.
    """
    artists = star.current(ARTISTS, "artist_name")
    track_artists = (
        star.facts(TRACKS, "artist_id").lookup(artists, "artist_id", "semi").rows
    )
    totals = materialize(
        star.facts(PLAYS, "stream_timestamp", "user_id", "track_id")
        .lookup(star.current(USERS, "country"), "user_id", "inner")
        .lookup(track_artists, "track_id", "inner")
        .rows.groupBy("country", play_month(), "artist_id")
        .agg(F.count("*").alias("total_streams"))
    )
    chart = materialize(
        top_n_per_group(totals, _CHART_KEYS, "total_streams", "artist_id", size)
    )
    ranked = _with_previous_rank(chart, totals).join(artists, "artist_id")
    return ranked.select(
        *_CHART_KEYS,
        "rank_no",
        "artist_id",
        "artist_name",
        "total_streams",
        "previous_rank"
    )


def _with_previous_rank(chart: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``previous_rank`` by counting artists at or above each entry in the previous month."""
    previous_totals = totals.withColumn("month_start", F.add_months("month_start", 1))
    same_entry = """
        now.country <=> own.country AND now.month_start = own.month_start
        AND now.artist_id = own.artist_id"""
    ranked_at_or_above = """
        own.country <=> rival.country AND own.month_start = rival.month_start
        AND (rival.total_streams > own.total_streams
             OR rival.total_streams = own.total_streams AND rival.artist_id <= own.artist_id)"""
    previous_entries = materialize(
        previous_totals.alias("own").join(
            chart.alias("now"), F.expr(same_entry), "semi"
        )
    )
    previous_ranks = (
        previous_entries.alias("own")
        .join(previous_totals.alias("rival"), F.expr(ranked_at_or_above))
        .groupBy("own.country", "own.month_start", "own.artist_id")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    joined = chart.alias("now").join(
        previous_ranks.alias("own"), F.expr(same_entry), "left"
    )
    return joined.select("now.*", "previous_rank")
