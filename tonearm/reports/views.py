"""Denormalized views that join dimension attributes to each play."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.as_of import VersionLookup
from tonearm.operators.joins import FactJoiner
from tonearm.operators.star_view import JoinSpec, build_star_view
from tonearm.session import run_concurrently
from tonearm.star import ARTISTS, DAYS, PLAYS, TRACKS, USERS, Star, StarTable


def business_view(
    spark: SparkSession,
    plays: DataFrame | str,
    users: DataFrame | str,
    tracks: DataFrame | str,
) -> DataFrame:
    """Join user and track names to silver plays, repeating a play per matching silver track row."""
    specs = [
        JoinSpec(plays, "play", ["play.stream_id", "play.listen_duration"]),
        JoinSpec(
            users, "usr", ["usr.user_id", "usr.user_name"], "play.user_id = usr.user_id"
        ),
        JoinSpec(
            tracks,
            "track",
            ["track.track_id", "track.track_name"],
            "play.track_id = track.track_id",
        ),
    ]
    return build_star_view(spark, specs)


def current_view(star: Star) -> DataFrame:
    """Join each play to the current attributes of its user, track, artist and day."""

    def build_join_spec(
        table: StarTable, columns: list[str], via: StarTable, *foreign_keys: str
    ) -> JoinSpec:
        dimension_df = star.current(table, *columns, *foreign_keys)
        condition = f"{via.name}.{table.key} = {table.name}.{table.key}"
        return JoinSpec(dimension_df, table.name, columns, condition)

    fact_columns = ["stream_timestamp", "listen_duration"]
    plays_df = star.facts(PLAYS, *fact_columns, USERS.key, TRACKS.key, DAYS.key)
    specs = [
        JoinSpec(plays_df, PLAYS.name, [PLAYS.key, *fact_columns]),
        build_join_spec(USERS, ["user_name", "subscription_type"], PLAYS),
        build_join_spec(TRACKS, ["track_name"], PLAYS, ARTISTS.key),
        build_join_spec(ARTISTS, ["artist_name", "genre"], TRACKS),
        build_join_spec(DAYS, ["cal_date", "weekday_name"], PLAYS),
    ]
    return build_star_view(star.spark, specs)


def build_play_time_lookup(
    star: Star, table: StarTable, *columns: str, via: VersionLookup | None = None
) -> VersionLookup:
    """Build a lookup of ``columns`` as of each play; ``via`` supplies a join key plays lack."""
    plays_joiner = FactJoiner.of(
        star.changes(PLAYS).select(PLAYS.sequence, USERS.key, TRACKS.key)
    )
    return VersionLookup(
        star.history(table, *columns), table.key, plays_joiner, PLAYS.sequence, via
    )


def point_in_time_view(star: Star) -> DataFrame:
    """Join each play to the user, track and artist versions valid at its event time."""
    user_lookup, track_lookup = run_concurrently(
        star.spark,
        lambda: build_play_time_lookup(star, USERS, "subscription_type", "country"),
        lambda: build_play_time_lookup(star, TRACKS, "duration_sec", "artist_id"),
    )
    artist_lookup = build_play_time_lookup(star, ARTISTS, "genre", via=track_lookup)
    plays_df = star.facts(PLAYS, "stream_timestamp", "user_id", "track_id")
    view = artist_lookup.attach(track_lookup.attach(user_lookup.attach(plays_df)))
    return view.rows.withColumnRenamed("country", "user_country")
