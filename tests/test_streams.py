"""Tests for streaming jobs that maintain derived tables: state retention, eviction and updates."""

import re
from datetime import timedelta
from unittest.mock import patch

from tests.comparison import get_query_plan, collect_sorted_rows, collect_sorted_values
from tests.crashes import crash_after
from tests.reads import ScanCounter
from tests.rows import day, frame, land, play, rows_written, track, user
from tonearm.sources.versioned_table import MicroBatch, Version
from tonearm.star import PLAYS, TRACKS, USERS
from tonearm.streaming.enrich import PlayTrackViewJob
from tonearm.streaming.horizon import HorizonDedupJob, HourlyListeningJob
from tonearm.streaming.monitor import validate_feeds, validation_metrics
from tonearm.streaming.popularity import TrackPopularityJob


def test_dedup_state_is_retained_only_within_allowed_lateness(lake):
    def ingest_and_get_state(*rows) -> list:
        land(lake.bronze(PLAYS.name), PLAYS, *rows)
        job.run()
        return collect_sorted_values(job.remembered(), "stream_timestamp")

    job = HorizonDedupJob(lake)
    assert ingest_and_get_state(play(1, 1), play(1, 1, arrived=2), play(9, None)) == [
        day(1)
    ]
    assert ingest_and_get_state(play(2, 8)) == [day(1), day(8)]
    assert ingest_and_get_state(play(1, 1, arrived=8), play(1, 3, arrived=9)) == [
        day(3),
        day(8),
    ]
    assert ingest_and_get_state(play(1, 1, arrived=30)) == []

    assert collect_sorted_rows(job.plays.read()) == [
        play(1, 1),
        play(1, 3, arrived=9),
        play(2, 8),
    ]
    assert collect_sorted_rows(job.set_aside.read()) == [
        play(1, 1, arrived=30),
        play(9, None),
    ]


def test_dedup_state_keeps_only_unexpired_days_after_backlog_with_future_dated_play(
    lake,
):
    job = HorizonDedupJob(lake)
    bronze = lake.bronze(PLAYS.name)
    land(bronze, PLAYS, *(play(n, n) for n in range(1, 181)), play(999, 300, arrived=2))
    job.run()
    assert collect_sorted_values(job.remembered(), "stream_id") == [
        *range(173, 181),
        999,
    ]
    assert len(job.remembered(day(180).date(), day(181).date()).inputFiles()) == 1

    land(bronze, PLAYS, play(200, 200), play(999, 300, arrived=200))
    job.run()

    assert collect_sorted_values(job.remembered(), "stream_id") == [200, 999]
    assert job.plays.read().count() == 182


def test_horizon_dedup_batch_replay_is_idempotent(lake):
    job = HorizonDedupJob(lake)
    land(lake.bronze(PLAYS.name), PLAYS, play(1, 1), play(2, None))
    with crash_after(HorizonDedupJob, "write_batch"):
        job.run()
    land(lake.bronze(PLAYS.name), PLAYS, play(1, 1, arrived=3))

    job.run()

    assert collect_sorted_rows(job.plays.read()) == [play(1, 1)]
    assert collect_sorted_rows(job.set_aside.read()) == [play(2, None)]


def test_hourly_windows_stay_open_for_a_week_despite_future_dated_play(lake):
    job = HourlyListeningJob(lake)
    bronze = lake.bronze(PLAYS.name)
    land(bronze, PLAYS, play(1, 1), play(2, 300, arrived=2))
    with crash_after(HourlyListeningJob, "write_batch"):
        job.run()
    job.run()
    land(bronze, PLAYS, play(3, 1, arrived=8, seconds=None), play(4, 1, arrived=9))

    job.run()

    assert collect_sorted_rows(job.hours.read()) == [
        (day(1), "TV", 2, 60),
        (day(300), "TV", 1, 60),
    ]
    assert collect_sorted_rows(job.set_aside.read()) == [(day(9), 1)]


def test_closed_windows_are_evicted_from_state_store_but_remain_in_table(lake):
    job = HourlyListeningJob(lake)
    land(lake.bronze(PLAYS.name), PLAYS, *(play(n, n) for n in (1, 2, 3, 30)))
    with job.running(timedelta(milliseconds=50)):
        job.run()
        (state,) = job.query.lastProgress.stateOperators

    # Only the last day's event-time and delivery-time windows remain in state.
    assert state.numRowsTotal == 2
    assert collect_sorted_values(job.hours.read(), "hour_start") == [
        day(1),
        day(2),
        day(3),
        day(30),
    ]


def test_correction_reassigns_play_despite_crash_between_commits(lake, either_size):
    job = TrackPopularityJob(lake)
    staging = lake.silver(PLAYS.name)
    land(
        staging,
        PLAYS,
        play(1, 5, track=10),
        play(2, 5, track=20),
        play(3, 5, track=None),
    )
    job.run()
    land(staging, PLAYS, play(1, 6, track=20, seconds=5), play(2, 4, track=30))
    with crash_after(Version, "commit"):
        job.run()

    job.run()

    assert collect_sorted_rows(job.totals.read()) == [(20, 2, 65)]


def test_stored_plays_are_repaired_when_their_track_arrives_or_changes(
    lake, either_size
):
    def refresh_and_collect_view() -> list:
        PlayTrackViewJob(lake).run()
        view_df = lake.gold("play_track_view").read()
        return collect_sorted_rows(
            view_df.select("stream_id", "track_name", "match_kind")
        )

    plays = lake.silver(PLAYS.name)
    tracks = lake.silver(TRACKS.name)
    land(plays, PLAYS, play(1, 5, track=10), play(90_000, 5, track=20))
    assert refresh_and_collect_view() == [
        (1, None, "unmatched"),
        (90_000, None, "unmatched"),
    ]

    land(tracks, TRACKS, track(10, 6, name="Late"), track(20, 1, name="Early"))
    assert refresh_and_collect_view() == [
        (1, "Late", "repaired"),
        (90_000, "Early", "direct"),
    ]

    land(
        tracks,
        TRACKS,
        track(10, 2, arrived=9, name="Stale"),
        track(20, 9, name="Renamed"),
    )
    assert refresh_and_collect_view() == [
        (1, "Late", "repaired"),
        (90_000, "Renamed", "repaired"),
    ]


def test_updating_rarely_played_track_writes_only_affected_plays(lake, as_if_large):
    job = PlayTrackViewJob(lake)
    tracks = lake.silver(TRACKS.name)
    land(
        lake.silver(PLAYS.name),
        PLAYS,
        *(play(n, 5, track=min(n % 100, 1)) for n in range(300)),
    )
    land(tracks, TRACKS, track(0, 2), track(1, 2))
    job.run()
    land(
        tracks,
        TRACKS,
        track(0, 9, name="Renamed"),
        track(1, 1, arrived=9, name="Stale"),
    )

    job.run()

    _, added_df = job.view.version().changes()
    assert collect_sorted_values(
        added_df.filter("track_name = 'Renamed'"), "stream_id"
    ) == [0, 100, 200]
    assert rows_written(job.view.version()) == 6 and job.view.read().count() == 300


def test_view_is_read_without_shuffle_after_play_backlog(lake, as_if_large):
    job = PlayTrackViewJob(lake)
    plays = lake.silver(PLAYS.name)
    tracks = lake.silver(TRACKS.name)
    land(plays, PLAYS, play(1, 5, track=10), play(2, 5, track=20), play(3, 5, track=20))
    land(tracks, TRACKS, track(20, 2, name="Early"))
    job.run()
    land(
        plays,
        PLAYS,
        play(2, 8, track=30),
        play(3, 4, 8, track=10),
        play(4, 9, track=10),
    )
    land(tracks, TRACKS, track(10, 7, name="Late"))

    job.run()

    assert collect_sorted_rows(
        job.view.read().select("stream_id", "track_name", "match_kind")
    ) == [
        (1, "Late", "repaired"),
        (2, None, "unmatched"),
        (3, "Early", "direct"),
        (4, "Late", "direct"),
    ]
    assert rows_written(job.view.version()) == 4 and "Exchange" not in get_query_plan(
        job.view.read()
    )


def test_backlog_of_plays_and_tracks_is_scanned_twice(spark, lake, as_if_large):
    job = PlayTrackViewJob(lake)
    for batch_id in range(2):
        plays_df = frame(
            spark, PLAYS, *(play(n + 5 * batch_id, 5 + batch_id) for n in range(10))
        )
        scan_counter = ScanCounter(
            job.plan(plays_df, frame(spark, TRACKS, track(1, 1 + batch_id)))
        )

        job.write_batch(scan_counter.rows, MicroBatch(job.name, batch_id))

        assert scan_counter.passes == 2
    assert collect_sorted_values(job.view.read(), "track_version") == [day(2)] * 15


def test_track_key_is_salted_when_stored_and_new_plays_make_it_hot(
    spark, lake, as_if_large
):
    job = PlayTrackViewJob(lake)
    tracks_df = frame(spark, TRACKS, track(1, 1))
    salted_keys = []
    for batch_id in range(2):
        plays_df = frame(spark, PLAYS, *(play(n + 5 * batch_id, 5) for n in range(5)))
        with patch.object(
            Version, "rewrite", autospec=True, side_effect=Version.rewrite
        ) as rewrite_spy:
            job.write_batch(
                job.plan(plays_df, tracks_df), MicroBatch(job.name, batch_id)
            )
        plan = get_query_plan(rewrite_spy.call_args.args[1])
        salted_keys.append(re.findall(r"Join \[(\w+)#\w+, _piece", plan))

    assert salted_keys == [[], ["track_id"]]


def test_view_handles_nulls_duplicates_and_empty_batches(lake, either_size):
    null_plays = [
        play(None, 5),
        play(1, None),
        play(2, 5, track=None),
        play(3, 5, track=30),
    ]
    duplicates = [
        play(4, 5, track=10),
        play(4, 5, track=10),
        play(4, 5, user=None, track=20),
    ]
    tracks = [
        track(None, 1),
        track(30, None),
        track(10, 6, name=None),
        track(10, 6, name=None),
    ]
    job = PlayTrackViewJob(lake)
    for new_plays, new_tracks in (
        ([], []),
        (null_plays + duplicates, tracks),
        ([], []),
        (duplicates, []),
    ):
        land(lake.silver(PLAYS.name), PLAYS, *new_plays)
        land(lake.silver(TRACKS.name), TRACKS, *new_tracks)
        job.run()

    assert collect_sorted_rows(
        job.view.read().select("stream_id", "track_id", "track_name", "match_kind")
    ) == [
        (2, None, None, "unmatched"),
        (3, 30, None, "unmatched"),
        (4, 10, None, "repaired"),
    ]


def test_validation_counts_a_replayed_batch_once(lake):
    land(lake.bronze(USERS.name), USERS, user(1, 1), user(None, 1), user(None, None))
    with crash_after(Version, "commit"):
        validate_feeds(lake, [USERS])
    land(lake.bronze(USERS.name), USERS, user(2, 1))

    validate_feeds(lake, [USERS])

    assert collect_sorted_rows(validation_metrics(lake)) == [
        (USERS.name, day(1).date(), 4, 2, 1, 2, 0.5)
    ]
    assert collect_sorted_values(lake.silver("dim_user_staging").read(), "user_id") == [
        1,
        2,
    ]
