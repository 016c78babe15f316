"""Query plan tests: column pruning, shuffles, and joins on a hot key with a third of all plays."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_query_plan, collect_sorted_rows
from tests.rows import artist, land, play, track, user
from tonearm.ask.scope import build_gold_scope
from tonearm.plans import features, ingest, questions
from tonearm.reports import catalogue, estimates, listening, views
from tonearm.settings import TASK_ROWS
from tonearm.star import ARTISTS, PLAYS, TRACKS, USERS, FeedStar


@pytest.fixture(scope="module")
def skewed_star(spark, medium_feeds) -> FeedStar:
    """Return the recorded feeds, skewed so one track and one user each get a third of the plays."""
    base_star = FeedStar.in_folder(spark, medium_feeds)
    plays_df = base_star.feed(PLAYS).withColumns(
        {
            "track_id": F.expr("if(stream_id % 3 = 0, 1, track_id)"),
            "user_id": F.expr("if(stream_id % 3 = 1, 1, user_id)"),
        }
    )
    return FeedStar(
        spark, lambda table: plays_df if table is PLAYS else base_star.feed(table)
    )


@pytest.mark.parametrize(
    ("report", "hot_keys"),
    [
        (views.current_view, {"user_id", "track_id", "artist_id"}),
        (views.point_in_time_view, {"user_id", "track_id", "artist_id"}),
        (listening.monthly_by_plan, {"user_id"}),
        (listening.monthly_by_genre_and_plan, {"user_id", "track_id"}),
        (listening.completion_by_band, {"track_id"}),
        (listening.subtotals, {"track_id"}),
        (catalogue.genre_restatement, {"track_id", "artist_id"}),
        (estimates.monthly_listener_sketches, {"track_id"}),
    ],
)
def test_reports_salt_hot_join_keys(unaided, skewed_star, report, hot_keys):
    salted_keys = re.findall(
        r"SortMergeJoin \[(\w+)#\w+, _piece", get_query_plan(report(skewed_star))
    )
    assert hot_keys <= set(salted_keys)


@pytest.mark.parametrize(("plays", "tasks"), [(100, 10), (300, 30)])
def test_subtotals_join_partitions_scale_with_play_count(
    lake, as_if_large, configure, plays, tasks
):
    configure({TASK_ROWS.key: 10})
    land(
        lake.bronze(PLAYS.name), PLAYS, *(play(n, 1, user=n % 50) for n in range(plays))
    )
    for table, make_row in ((USERS, user), (TRACKS, track), (ARTISTS, artist)):
        land(lake.bronze(table.name), table, make_row(1, 1))

    totals_df = listening.subtotals(lake.bronze_star())

    partition_counts = re.findall(
        r"hashpartitioning\(track_id#\w+, _piece#\w+, (\d+)\)",
        get_query_plan(totals_df),
    )
    assert partition_counts == [str(tasks)]
    assert collect_sorted_rows(totals_df)[-1] == (
        7,
        None,
        None,
        None,
        plays,
        50,
        60 * plays,
    )


@pytest.mark.parametrize(("plays", "tasks"), [(100, 10), (300, 30)])
def test_subtotals_sort_and_aggregation_partitions_scale_with_play_count(
    lake, as_if_large, configure, plays, tasks
):
    user_ids = [None, 1, *range(2, 7)] * plays
    land(
        lake.bronze(PLAYS.name),
        PLAYS,
        *(play(n, 1, user=user_ids[n]) for n in range(plays))
    )
    for table, make_row in ((USERS, user), (TRACKS, track), (ARTISTS, artist)):
        land(lake.bronze(table.name), table, make_row(1, 1))
    expected = collect_sorted_rows(listening.subtotals(lake.bronze_star()))
    configure({TASK_ROWS.key: 10})

    totals_df = listening.subtotals(lake.bronze_star())

    plan = re.sub(r"#\w+", "", get_query_plan(totals_df))
    shuffles = set(
        re.findall(r"hashpartitioning\(((?:stream|user)_id.*), (\d+)\), REPART", plan)
    )
    assert shuffles == {
        (keys, str(tasks)) for keys in ("stream_id", "user_id, piece", "user_id")
    }
    assert plan.count("hashpartitioning(stream_id") == 1
    assert collect_sorted_rows(totals_df) == expected
    assert expected[-1] == (7, None, None, None, plays, 6, 60 * plays)


def test_hot_key_in_large_feed_is_pre_aggregated_before_shuffle(
    lake, as_if_large, configure
):
    configure({TASK_ROWS.key: 10})
    hot_key_plays = [play(0, 1 + n // 2, track=n) for n in range(60)]
    other_plays = [
        play(n, day_num, track=day_num) for n in range(1, 21) for day_num in (1, 2)
    ]
    land(lake.bronze(PLAYS.name), PLAYS, *hot_key_plays, *other_plays)

    current_df = lake.bronze_star().current(PLAYS, "track_id")

    assert re.findall(
        r"hashpartitioning\(stream_id#\w+, (\d+)\)", get_query_plan(current_df)
    ) == ["10", "3"]
    assert collect_sorted_rows(current_df) == [(0, 59), *((n, 2) for n in range(1, 21))]


def test_aqe_splits_skewed_joins_in_ad_hoc_queries(configure, skewed_star):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    statement = "SELECT stream_id, track_name FROM fact_streams JOIN dim_tracks USING (track_id)"
    result = build_gold_scope(skewed_star).run(statement)

    result.toArrow()

    assert "Join(skew=true)" in get_query_plan(result)


def test_track_popularity_prunes_unused_columns(spark, small_feeds):
    plan = get_query_plan(features.track_popularity(spark, small_feeds), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "track_id" in read_schema
        and "listen_duration" not in read_schema
        and "device_type" not in read_schema
    )


def test_top_artists_uses_top_k_instead_of_global_sort(spark, small_feeds):
    plan = get_query_plan(questions.top_artists(spark, small_feeds))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_ingest_missed_rows_avoids_hash_partitioning(spark, small_feeds):
    assert "hashpartitioning" not in get_query_plan(
        ingest.ingest_missed_rows(spark, small_feeds)
    )
