"""Bronze-to-silver tests: exactly-once writes across crashes, deduplication and schema drift."""

import json
from datetime import timedelta

import pytest

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.crashes import crash_after
from tests.rows import day, land, play, track, user
from tonearm.lake import Lake
from tonearm.settings import BATCH_BYTES
from tonearm.sources.append_table import AppendTable
from tonearm.sources.schemas import SchemaConflict
from tonearm.star import PLAYS, TRACKS, USERS
from tonearm.streaming.silver import (
    SchemaDriftPolicy,
    SilverRunMetrics,
    SilverSpec,
    refresh_silver,
    create_silver_job,
)
from tonearm.warehouse import build_silver_spec


def silver(lake, name):
    return lake.spark.table(lake.silver_name(name))


def test_refresh_without_input_files_processes_no_rows(lake):
    assert refresh_silver(lake, [build_silver_spec(PLAYS)]) == [
        SilverRunMetrics(PLAYS.name, 0, 0)
    ]


def test_refresh_without_new_files_registers_table_in_catalog(spark, lake):
    land(lake.bronze(PLAYS.name), PLAYS, play(1, 1))
    refresh_silver(lake, [build_silver_spec(PLAYS)])
    reopened_lake = Lake(spark, lake.root.path, f"{lake.database}_later")

    refresh_silver(reopened_lake, [build_silver_spec(PLAYS)])

    assert collect_sorted_rows(silver(reopened_lake, PLAYS.name)) == [play(1, 1)]


def test_tracks_are_cleaned_without_deduplication(lake):
    land(
        lake.bronze(TRACKS.name),
        TRACKS,
        *[track(1, 1, name=" a--b–c", seconds=None)] * 2,
    )
    refresh_silver(lake, [build_silver_spec(TRACKS)])
    cleaned_df = silver(lake, TRACKS.name).select("track_name", "duration_flag")
    assert collect_sorted_rows(cleaned_df) == [(" a  b–c", "high")] * 2


@pytest.mark.parametrize(
    ("keep_changes", "later"),
    [(False, []), (True, [(None, day(9), "ANN"), (1, day(9), "NEW")])],
)
def test_users_are_deduplicated_across_restarts(lake, keep_changes, later):
    bronze = lake.bronze(USERS.name)
    spec = build_silver_spec(USERS, keep_changes)
    land(bronze, USERS, user(1, 1, 3, "again"), user(1, 1, 2, "straße"), user(None, 1))
    refresh_silver(lake, [spec])
    land(bronze, USERS, user(1, 1, 8, "again"), user(1, 9, name="new"), user(None, 9))

    (metrics,) = refresh_silver(lake, [spec])

    actual = collect_sorted_rows(
        silver(lake, USERS.name).select("user_id", "updated_at", "user_name")
    )
    assert set(actual) == {(None, day(1), "ANN"), (1, day(1), "STRASSE"), *later}
    assert (metrics.rows_read, metrics.rows_written, len(actual)) == (
        3,
        len(later),
        2 + len(later),
    )


@pytest.mark.parametrize("step", ["stage", "append"])
@pytest.mark.parametrize("spec", [build_silver_spec(USERS), SilverSpec(USERS.name)])
def test_writes_exactly_once_despite_crash_before_or_after_publish(lake, step, spec):
    land(lake.bronze(USERS.name), USERS, user(1, 1), user(2, 1))
    with crash_after(AppendTable, step):
        refresh_silver(lake, [spec])
    land(lake.bronze(USERS.name), USERS, user(3, 2))

    refresh_silver(lake, [spec])

    assert collect_sorted_values(silver(lake, USERS.name), "user_id") == [1, 2, 3]


def test_backlog_is_split_into_batches_only_for_order_independent_tables(
    lake, configure
):
    configure({BATCH_BYTES.key: 1})
    for key in range(3):
        land(lake.bronze(PLAYS.name), PLAYS, play(key, 1))
        land(lake.bronze(USERS.name), USERS, user(key, 1))

    refresh_silver(lake, [build_silver_spec(PLAYS), build_silver_spec(USERS)])

    assert [len(lake.silver(table.name).batches()) for table in (PLAYS, USERS)] == [
        3,
        1,
    ]


def test_upstream_rescued_data_column_is_dropped(lake):
    land(lake.bronze("things"), "id int, _rescued_data string", (1, "{}"))
    refresh_silver(lake, [SilverSpec("things")])
    assert collect_sorted_rows(silver(lake, "things")) == [(1,)]


def test_running_stream_evolves_schema_with_new_columns(lake):
    job = create_silver_job(lake, SilverSpec("things"))
    land(lake.bronze("things"), "id int", (1,))
    with job.running(timedelta(milliseconds=50)):
        job.run()
        land(lake.bronze("things"), "id int, extra string", (2, "new"))
        job.run()

    assert collect_sorted_rows(silver(lake, "things")) == [(1, None), (2, "new")]
    assert lake.spark.streams.active == []


def test_type_change_raises_under_additive_schema_evolution(lake):
    land(lake.bronze("things"), "id int", (1,))
    refresh_silver(lake, [SilverSpec("things")])
    land(lake.bronze("things"), "id string", ("2",))
    with pytest.raises(SchemaConflict):
        refresh_silver(lake, [SilverSpec("things")])


def test_rescue_policy_reads_mixed_schema_batch_and_keeps_stored_schema(lake):
    bronze = lake.bronze("things")
    spec = SilverSpec("things", on_drift=SchemaDriftPolicy.RESCUE)
    land(bronze, "id int, size int", (1, 10))
    land(
        bronze,
        "id int, size string, note string",
        (2, " 20 ", None),
        (3, "big", 'a "b"'),
    )
    land(bronze, "id int", (4,))
    with crash_after(AppendTable, "append"):
        refresh_silver(lake, [spec])

    refresh_silver(lake, [spec])

    rows = [
        (*row[:3], row[3] and json.loads(row[3]))
        for row in collect_sorted_rows(silver(lake, "things"))
    ]
    assert rows == [
        (1, 10, None, None),
        (2, 20, None, None),
        (3, None, "note,size", {"note": 'a "b"', "size": "big"}),
        (4, None, None, None),
    ]
    assert create_silver_job(lake, spec).inputs[0].stored_schema().names == [
        "id",
        "size",
    ]


def test_add_and_rescue_policy_adds_columns_and_rescues_uncastable_values(lake):
    bronze = lake.bronze("things")
    spec = SilverSpec("things", on_drift=SchemaDriftPolicy.ADD_AND_RESCUE)
    land(bronze, "id int, size int", (1, 10))
    refresh_silver(lake, [spec])
    land(bronze, "id int, size string, rank int", (2, " 20 ", 1), (3, "big", 2))
    land(bronze, "id int, rank string", (4, "3"), (5, "top"))
    with crash_after(AppendTable, "append"):
        refresh_silver(lake, [spec])

    refresh_silver(lake, [spec])

    assert collect_sorted_rows(
        silver(lake, "things").select("id", "size", "rank", "rescued_data")
    ) == [
        (1, 10, None, None),
        (2, 20, 1, None),
        (3, None, 2, '{"size":"big"}'),
        (4, None, 3, None),
        (5, None, None, '{"rank":"top"}'),
    ]


def test_table_without_delivery_time_is_deduplicated_by_custom_order_column(lake):
    bronze = lake.bronze("things")
    spec = SilverSpec("things", identity=("id",), order="step")
    first_batch = [(1, "a", 5), (1, "b", 4), (2, "a", 1), (2, "b", None)]
    for rows in (first_batch, [(1, "c", 0), (3, "a", 9)]):
        land(bronze, "id int, name string, step int", *rows)
        refresh_silver(lake, [spec])
    assert collect_sorted_rows(silver(lake, "things")) == [
        (1, "b", 4),
        (2, "b", None),
        (3, "a", 9),
    ]
