"""Listening metrics by day, plan, genre, country, device and track duration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import duration_flag
from tonearm.functions.times import month_start
from tonearm.operators.frames import total
from tonearm.operators.joins import FactJoiner
from tonearm.operators.partitions import repartition_by_keys, choose_num_partitions
from tonearm.operators.skew import HotKeys
from tonearm.operators.timeline import Timeline
from tonearm.operators.versions import END_DATE, START_DATE
from tonearm.reports.views import build_play_time_lookup
from tonearm.session import materialize
from tonearm.star import ARTISTS, DAYS, PLAYS, TRACKS, USERS, Star, StarTable


def play_month() -> Column:
    """Return the first day of the play's month, aliased as ``month_start``."""
    return month_start(F.col(PLAYS.sequence)).alias("month_start")


def track_genres(star: Star) -> DataFrame:
    """Return the current genre of each track that has a matching artist."""
    tracks = star.facts(TRACKS, "artist_id")
    artists = star.current(ARTISTS, "genre")
    return tracks.lookup(artists, "artist_id", "inner").rows.drop("artist_id")


def daily_summary(star: Star) -> DataFrame:
    """Aggregate plays, distinct listeners and tracks, and listening time for every calendar day."""
    plays = star.current(PLAYS, "user_id", "track_id", "date_key", "listen_duration")
    daily_totals = plays.groupBy("date_key").agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("track_id").alias("tracks"),
        F.sum("listen_duration").alias("listen_seconds"),
    )
    calendar = star.current(DAYS, "cal_date", "weekday_name")
    return calendar.join(daily_totals, "date_key", "left").fillna(
        0, daily_totals.columns[1:]
    )


def monthly_by_plan(star: Star) -> DataFrame:
    """Aggregate monthly plays, listeners and listening time by the user's plan at play time."""
    plan_lookup = build_play_time_lookup(star, USERS, "subscription_type")
    plays = plan_lookup.attach(
        star.facts(PLAYS, "stream_timestamp", "user_id", "listen_duration")
    )
    return plays.rows.groupBy(play_month(), "subscription_type").agg(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        total("listen_duration").alias("listen_seconds"),
    )


def monthly_by_genre_and_plan(star: Star) -> DataFrame:
    """Aggregate plays and listening time by calendar month, current genre and current plan."""
    plays = (
        star.facts(PLAYS, "user_id", "track_id", "date_key", "listen_duration")
        .lookup(track_genres(star), "track_id")
        .lookup(star.current(USERS, "subscription_type"), "user_id")
        .lookup(star.current(DAYS, "cal_year", "cal_month"), "date_key")
    )
    return plays.rows.groupBy(
        "cal_year", "cal_month", "genre", "subscription_type"
    ).agg(F.count("*").alias("plays"), total("listen_duration").alias("listen_seconds"))


def completion_by_band(star: Star) -> DataFrame:
    """Compute track completion rates by duration band and device.

    A play is measured only if its listen duration is non-negative and its track length is positive.
    """
    listened = F.col("listen_duration")
    length = F.col("duration_sec")
    is_measured = (listened >= 0) & (length > 0)
    plays = star.facts(PLAYS, "track_id", "listen_duration", "device_type")
    plays = plays.lookup(star.current(TRACKS, "duration_sec"), "track_id", "inner")
    return plays.rows.groupBy(
        duration_flag(length).alias("duration_flag"), "device_type"
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(is_measured).alias("measured_plays"),
        F.count_if(is_measured & (listened >= length)).alias("full_plays"),
        F.avg(F.when(is_measured, F.least(listened, length) / length)).alias(
            "avg_completion"
        ),
    )


def subtotals(star: Star) -> DataFrame:
    """Compute a cube of listening totals over genre, listener country and plan.

    ``total_level`` is a bitmask of the rolled-up columns: 4 for genre, 2 for country, 1 for plan.
    Each user has one country and one plan, so listener counts are additive across both and only
    need computing twice: per genre and across all genres. This avoids a distinct count over eight
    copies of every play.
    """
    per_user = _user_totals(star)
    genre_cols = ["all_genres", "genre"]
    user_cols = ["country", "subscription_type"]
    grouping_sets = [
        genre_cols,
        [*genre_cols, "country"],
        [*genre_cols, "subscription_type"],
        [*genre_cols, *user_cols],
    ]
    totals = per_user.groupingSets(grouping_sets, *genre_cols, *user_cols).agg(
        F.grouping_id().alias("user_level"),
        F.sum("plays").alias("plays"),
        F.count("user_id").alias("listeners"),
        total("seconds").alias("listen_seconds"),
    )
    level = (
        (4 * F.col("all_genres") + F.col("user_level")).cast("int").alias("total_level")
    )
    return totals.select(
        level, "genre", *user_cols, "plays", "listeners", "listen_seconds"
    )


def _user_totals(star: Star) -> DataFrame:
    """Return each user's country, plan, plays and seconds, per genre and across ``all_genres``.

    Both shuffles scale their partition count with the number of plays. Hot user keys are salted
    and aggregated in two stages to mitigate skew.
    """
    plays = star.facts(PLAYS, "user_id", "track_id", "listen_duration").probed()
    num_partitions = choose_num_partitions(star.spark, plays.probe.row_count())
    user_id = F.col("user_id")
    df = plays.lookup(track_genres(star), "track_id").rows
    partition_keys = [user_id]
    if num_partitions and (hot_keys := plays.probe.heavy_keys([user_id])):
        salt = F.pmod(F.xxhash64(PLAYS.key), hot_keys.pieces_of([user_id]))
        df = df.withColumn("piece", salt)
        partition_keys = [user_id, F.col("piece")]
    per_genre = (
        repartition_by_keys(df, num_partitions, *partition_keys)
        .groupBy(*partition_keys, "genre")
        .agg(F.count("*").alias("plays"), F.sum("listen_duration").alias("seconds"))
    )
    partitioned = (
        per_genre.repartition(num_partitions, user_id)
        if num_partitions
        else per_genre.repartition(user_id)
    )
    users = repartition_by_keys(
        star.current(USERS, "country", "subscription_type"), num_partitions, user_id
    )
    # Unlike grouping sets, explode preserves the partitioning by user, which avoids a shuffle.
    return (
        partitioned.withColumn("all_genres", F.explode(F.lit([0, 1])))
        .withColumn("genre", F.when(F.col("all_genres") == 0, F.col("genre")))
        .groupBy(user_id, "all_genres", "genre")
        .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
        .join(users, "user_id", "left")
    )


def sessions(star: Star, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessionize each user's plays, splitting where consecutive plays are more than ``gap`` apart.

    Plays of hot user keys are partitioned into time slices so that no single task sorts them all.
    """
    play_time = F.col(PLAYS.sequence)
    is_signed_in = F.col(USERS.key).isNotNull()
    plays = star.current(
        PLAYS, PLAYS.sequence, USERS.key, TRACKS.key, "listen_duration"
    )
    plays = plays.filter(is_signed_in)
    hot_keys = HotKeys.find(
        star.changes(PLAYS).select(USERS.key).filter(is_signed_in), [USERS.key]
    )
    plays = materialize(plays) if hot_keys else plays
    new_session_start = F.when(
        F.col("before").isNull() | (play_time - F.col("before") > F.lit(gap)), play_time
    )
    return (
        Timeline.slicing(hot_keys, plays, [USERS.key], [PLAYS.sequence, PLAYS.key])
        .with_previous("before", play_time)
        .with_previous("opened", new_session_start)
        .rows()
        .groupBy(
            USERS.key, F.coalesce(new_session_start, "opened").alias("session_start")
        )
        .agg(
            F.max(play_time).alias("session_end"),
            F.count("*").alias("plays"),
            F.count_distinct(TRACKS.key).alias("tracks"),
            total("listen_duration").alias("listen_seconds"),
        )
    )


def plays_per_version(star: Star) -> DataFrame:
    """Count the plays within the validity interval of every user and artist version.

    Each play is attributed to the artist on the track version that was valid at play time.
    """
    user_lookup = build_play_time_lookup(star, USERS, USERS.sequence)
    track_lookup = build_play_time_lookup(star, TRACKS, ARTISTS.key)
    artist_lookup = build_play_time_lookup(
        star, ARTISTS, ARTISTS.sequence, via=track_lookup
    )
    plays = star.facts(PLAYS, PLAYS.sequence, USERS.key, TRACKS.key)
    if not user_lookup.is_broadcast():
        # The user join needs a sample of the plays, which the other two joins can reuse.
        plays = plays.probed()
    # Drop the unused key explicitly: joins distribute rows by all columns, so Spark can't prune it.
    by_user = user_lookup.attach(plays.transform(lambda df: df.drop(TRACKS.key)))
    by_artist = artist_lookup.attach(
        track_lookup.attach(plays.transform(lambda df: df.drop(USERS.key)))
    )

    def count_plays(
        joined: FactJoiner, table: StarTable, name_col: str, attribute_col: str
    ) -> DataFrame:
        counts = joined.rows.groupBy(
            table.key, F.col(table.sequence).alias(START_DATE)
        ).count()
        versions = star.history(table, name_col, "country", attribute_col)
        return versions.join(counts, [table.key, START_DATE], "left").select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("key_id"),
            START_DATE,
            END_DATE,
            F.col(name_col).alias("display_name"),
            "country",
            attribute_col,
            F.coalesce("count", F.lit(0)).alias("plays"),
        )

    combined = count_plays(
        by_user, USERS, "user_name", "subscription_type"
    ).unionByName(
        count_plays(by_artist, ARTISTS, "artist_name", "genre"),
        allowMissingColumns=True,
    )
    return combined.selectExpr("* EXCEPT (plays)", "plays")
