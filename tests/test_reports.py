"""Tests for reports and audits against hand-computed expected rows."""

import re
from datetime import date, timedelta

import pytest

from tests.comparison import get_query_plan, collect_sorted_rows
from tests.reads import ScanCounter
from tests.rows import artist, day, frame, land, play, track, user
from tonearm.operators.versions import history
from tonearm.reports import audits, health, listening, subscribers
from tonearm.session import materialize
from tonearm.settings import SHORT_HISTORY_VERSIONS, TASK_ROWS
from tonearm.star import ARTISTS, PLAYS, TRACKS, USERS, GoldStar


def run_volume_check(lake, volumes: dict, **options) -> dict:
    """Write the given daily row counts and return (baseline, status) by (feed, day number)."""
    for table, make_row in ((PLAYS, play), (USERS, user)):
        rows = [
            make_row(n, day_num)
            for day_num, count in volumes.get(table, {}).items()
            for n in range(count)
        ]
        land(lake.bronze(table.name), table, *rows)
    report = health.delivery_volumes(lake.bronze_star(), [PLAYS, USERS], **options)
    return {
        (row[0], (row[1] - day(0).date()).days): row[3:]
        for row in collect_sorted_rows(report)
    }


def test_stopped_feed_is_flagged_missing_while_others_continue(lake):
    actual = run_volume_check(
        lake, {PLAYS: {1: 4, 2: 6}, USERS: dict.fromkeys(range(1, 13), 2)}
    )
    assert [actual[PLAYS.name, day_num] for day_num in range(1, 13)] == [
        (None, "unknown"),
        (4, "normal"),
        *[(5, "missing")] * 10,
    ]


def test_volume_check_with_as_of_date_detects_outage_of_all_feeds(lake):
    actual = run_volume_check(lake, {PLAYS: {1: 3, 9: 3}}, as_of=day(2).date())
    assert actual == {
        (PLAYS.name, 1): (None, "unknown"),
        (PLAYS.name, 2): (3, "missing"),
    }


def test_volume_baseline_still_applies_after_long_outage(lake):
    volumes = dict.fromkeys(range(1, 11), 9) | {41: 28, 42: 27, 43: 3, 44: 2}
    actual = run_volume_check(lake, {PLAYS: volumes})
    expected = [*["missing"] * 30, "surge", "normal", "normal", "slump"]
    assert [actual[PLAYS.name, day_num] for day_num in range(11, 45)] == [
        (9, status) for status in expected
    ]


def test_reconciliation_accounts_for_every_row_in_one_scan(lake):
    land(
        lake.bronze(PLAYS.name),
        PLAYS,
        play(1, 1),
        play(1, 2),
        play(2, None),
        play(3, 1),
    )
    land(
        lake.bronze(PLAYS.name),
        PLAYS,
        *[play(1, 2, arrived=3)] * 2,
        play(1, None, arrived=3)
    )

    report = audits.layer_reconciliation(lake.bronze_star(), PLAYS)

    assert get_query_plan(report).count("FileScan") == 1
    counts = [row[1:] for row in collect_sorted_rows(report)]
    assert counts == [(3, 1, 1, 1, 0), (1, 0, 0, 0, 1), (3, 1, 1, 0, 1)]


@pytest.mark.parametrize(("plays", "tasks"), [(100, 20), (300, 60)])
def test_reconciliation_shuffle_partitions_scale_with_row_count(
    lake, configure, plays, tasks
):
    configure({TASK_ROWS.key: 10})
    land(
        lake.bronze(PLAYS.name),
        PLAYS,
        *(play(n, day_num) for n in range(plays) for day_num in (1, 2))
    )

    report = audits.layer_reconciliation(lake.bronze_star(), PLAYS)

    partition_counts = re.findall(
        r"hashpartitioning\(stream_id.*, (\d+)\)", get_query_plan(report)
    )
    assert partition_counts == [str(tasks)] * 2
    counts = [row[1:] for row in collect_sorted_rows(report)]
    assert counts == [(plays, 0, 0, plays, 0), (plays, 0, plays, 0, 0)]


def test_session_ends_only_when_inactivity_exceeds_gap(lake, either_size):
    first_session = [play(n, 1 + n / 4, track=n % 2) for n in range(40)]
    second_session = [
        play(50, 11.5, track=None, seconds=None),
        play(51, 11.5, seconds=-5),
    ]
    other_plays = [
        play(60, 11, user=None),
        play(61, 11),
        play(61, 12, user=2, seconds=None),
    ]
    land(lake.bronze(PLAYS.name), PLAYS, *first_session, *second_session, *other_plays)

    assert collect_sorted_rows(
        listening.sessions(lake.bronze_star(), timedelta(hours=6))
    ) == [
        (1, day(1), day(10.75), 40, 2, 2400),
        (1, day(11.5), day(11.5), 2, 1, -5),
        (2, day(12), day(12), 1, 1, 0),
    ]


def test_retention_counts_returning_users_and_ignores_pre_cohort_plays(lake):
    land(
        lake.bronze(USERS.name),
        USERS,
        user(1, 40),
        user(1, 100),
        user(2, 45),
        user(3, None),
    )
    plays = [play(1, 5), play(2, 33), play(3, 34), play(4, 100), play(5, 70, user=3)]
    land(lake.bronze(PLAYS.name), PLAYS, *plays)

    retention = collect_sorted_rows(subscribers.cohort_retention(lake.bronze_star()))

    assert retention == [
        (date(2024, 2, 1), 0, 2, 1, 0.5),
        (date(2024, 2, 1), 2, 2, 1, 0.5),
    ]


def test_plays_are_attributed_to_versions_valid_at_event_time(lake):
    land(lake.bronze(USERS.name), USERS, user(1, 2), user(1, 5, plan="Premium"))
    land(
        lake.bronze(ARTISTS.name),
        ARTISTS,
        artist(1, 1),
        artist(2, 1),
        artist(2, 9, genre="Rock"),
    )
    land(lake.bronze(TRACKS.name), TRACKS, track(1, 1, artist=1), track(1, 6, artist=2))
    land(
        lake.bronze(PLAYS.name),
        PLAYS,
        *(play(day_num, day_num) for day_num in (1, 4, 5, 6))
    )

    assert collect_sorted_rows(listening.plays_per_version(lake.bronze_star())) == [
        ("dim_artist", 1, day(1), None, "The Band", "DE", None, "Pop", 3),
        ("dim_artist", 2, day(1), day(9), "The Band", "DE", None, "Pop", 1),
        ("dim_artist", 2, day(9), None, "The Band", "DE", None, "Rock", 0),
        ("dim_user", 1, day(2), day(5), "ann", "DE", "Free", None, 1),
        ("dim_user", 1, day(5), None, "ann", "DE", "Premium", None, 2),
    ]


EDGE_CASE_PLAYS = [
    *(play(n, 6) for n in range(20)),
    play(20, 3),
    play(20, 3),
    play(21, 1),
    play(22, None),
    play(23, 3, user=None),
    play(24, 3, track=None),
    play(25, 5, user=9, track=2),
]
EDGE_CASE_PLAYS_PER_VERSION = [
    (ARTISTS.name, 1, day(2), 3),
    (ARTISTS.name, 1, day(6), 20),
    (USERS.name, 1, day(2), 3),
    (USERS.name, 1, day(5), 20),
    (USERS.name, 2, day(2), 0),
]


def make_star_with_plays(plays_df) -> GoldStar:
    changes = {
        USERS: [user(1, 2), user(1, 5), user(2, 2, name=None)],
        TRACKS: [track(1, 2), track(2, 2, artist=None)],
        ARTISTS: [artist(1, 2), artist(1, 6, genre=None)],
    }
    dimensions = {
        table: materialize(
            history(
                frame(plays_df.sparkSession, table, *rows), [table.key], table.sequence
            )
        )
        for table, rows in changes.items()
    }
    return GoldStar(plays_df.sparkSession, (dimensions | {PLAYS: plays_df}).get)


def collect_play_counts(versions_df) -> list:
    return collect_sorted_rows(
        versions_df.select("table_name", "key_id", "start_date", "plays")
    )


@pytest.mark.parametrize(("threshold", "samples"), [(-1, 1), ("10m", 0)])
def test_plays_per_version_samples_plays_at_most_once(
    spark, as_if_large, configure, threshold, samples
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    scan_counter = ScanCounter(frame(spark, PLAYS, *EDGE_CASE_PLAYS))

    versions_df = listening.plays_per_version(make_star_with_plays(scan_counter.rows))

    assert scan_counter.passes == samples
    assert collect_play_counts(versions_df) == EDGE_CASE_PLAYS_PER_VERSION


def test_plays_per_version_reads_one_join_key_per_scan(spark, as_if_large):
    star = make_star_with_plays(materialize(frame(spark, PLAYS, *EDGE_CASE_PLAYS)))
    plan = get_query_plan(listening.plays_per_version(star), "formatted")
    scans = re.findall(r"ReadSchema: (.*stream_timestamp.*)", plan)
    assert [re.findall("user_id|track_id", scan) for scan in scans] == [
        ["user_id"],
        ["track_id"],
    ]


def test_plays_join_to_long_artist_history_via_track(spark, as_if_large, configure):
    configure({SHORT_HISTORY_VERSIONS.key: 1})
    star = make_star_with_plays(frame(spark, PLAYS, *EDGE_CASE_PLAYS))
    assert (
        collect_play_counts(listening.plays_per_version(star))
        == EDGE_CASE_PLAYS_PER_VERSION
    )
