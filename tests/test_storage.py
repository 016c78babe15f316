"""Tests for record logs, tables, stored schemas and the session's checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import collect_sorted_rows
from tests.rows import day, frame, land
from tonearm.functions.times import moment
from tonearm.lake import Lake
from tonearm.session import (
    run_concurrently,
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from tonearm.sources.records import RecordLog
from tonearm.sources.scans import filter_with_file_skipping
from tonearm.sources.schemas import (
    SchemaConflict,
    TrackedFolder,
    compare_schemas,
    read_grouped_by_schema,
)
from tonearm.sources.versioned_table import MicroBatch


def test_record_log_latest_returns_last_appended_record(lake):
    log = RecordLog(lake.root / "log")
    assert log.latest() == {}
    for number in range(11):
        log.append({"number": number, "text": "é"})
    assert log.latest() == {"number": 10, "text": "é"}


def test_staged_batch_is_invisible_until_published(spark, lake):
    table = lake.bronze("things")
    land(table, "id bigint", (7,))

    staged = table.stage(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(7,)]

    staged.publish("second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (7,)]


def test_batch_append_is_idempotent(spark, lake):
    table = lake.silver("things")
    assert [table.append(spark.range(3), "only") for _ in range(2)] == [3, 0]
    assert table.read().count() == 3


def test_readers_have_snapshot_isolation(spark, lake):
    table = lake.gold("things")
    snapshot_df = table.replace(spark.range(1)).read()
    table.replace(spark.range(5, 6))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,)],
        [(5,)],
    )


def test_second_write_from_same_base_version_fails(spark, lake):
    table = lake.gold("things")
    base_version = table.version()
    base_version.rewrite(spark.range(1))

    with pytest.raises(FileExistsError):
        base_version.rewrite(spark.range(9))

    assert collect_sorted_rows(table.read()) == [(0,)]


def test_stream_managed_table_cannot_be_replaced(spark, lake):
    table = lake.gold("things")
    table.version().rewrite(spark.range(1), MicroBatch("its_stream", 0))
    with pytest.raises(ValueError, match="its_stream"):
        table.replace(spark.range(2))


def test_retired_paths_lists_files_unreferenced_by_retained_versions(spark, lake):
    table = lake.gold("things")
    single_partition_df = spark.range(1, numPartitions=1)
    first_version = table.replace(single_partition_df)
    second_version = table.replace(single_partition_df)
    second_version.amend(second_version.locate(), ["id"])

    retired = [(table.folder / file).path for file in first_version.whole]
    assert [table.retired_paths(num_retained) for num_retained in (1, 2, 3)] == [
        retired,
        retired,
        [],
    ]


def test_reading_unwritten_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.gold("things").read()


def test_two_lakes_cannot_share_a_catalog_database(spark, lake, tmp_path):
    other_lake = Lake(spark, str(tmp_path / "other"), lake.database)
    for target_lake in (lake, other_lake):
        land(target_lake.silver("things"), "id int", (1,))
    lake.register_silver("things", StructType.fromDDL("id int"))

    with pytest.raises(ValueError, match="another lake"):
        other_lake.register_silver("things", StructType.fromDDL("id int"))


def test_schemas_are_compared_by_column_name(spark):
    stored = StructType.fromDDL("a int, b int, c int")
    incoming = StructType.fromDDL("d date, b string, a int")
    kinds = {change.name: change.kind for change in compare_schemas(stored, incoming)}
    assert kinds == {"a": "same", "b": "retyped", "c": "missing", "d": "added"}


def test_stored_schema_evolves_with_out_of_order_files(spark, lake):
    table = lake.bronze("things")
    tracked_folder = TrackedFolder(table.folder, RecordLog(lake.root / "schema"))
    table.append(frame(spark, "a int", (1,)), "m")
    assert tracked_folder.widened_schema().names == ["a"]

    table.append(frame(spark, "b int, a int", (1, 1)), "c")
    assert tracked_folder.widened_schema().names == ["a", "b"]

    table.append(frame(spark, "a string", ("1",)), "z")
    with pytest.raises(SchemaConflict, match="a changed from int to string"):
        tracked_folder.widened_schema()
    assert tracked_folder.stored_schema().names == ["a", "b"]


def test_files_in_one_directory_are_read_grouped_by_schema(spark, tmp_path):
    for data_type, value in (("int", 1), ("string", "x"), ("int", 2)):
        frame(spark, f"a {data_type}", (value,)).write.parquet(
            str(tmp_path), mode="append"
        )

    dfs = read_grouped_by_schema(
        spark, [str(file) for file in tmp_path.glob("*.parquet")]
    )

    rows_by_type = {df.dtypes[0][1]: collect_sorted_rows(df) for df in dfs}
    assert rows_by_type == {"int": [(1,), (2,)], "string": [("x",)]}


def test_timestamp_filter_skips_files_without_matching_rows(lake, as_if_large):
    table = lake.bronze("things")
    for day_num in (1, 2):
        land(table, "id int, time timestamp_ntz", (day_num, day(day_num)))

    recent_df = filter_with_file_skipping(table.read(), F.col("time") > moment(day(1)))

    (older_file,) = Path(table.folder.path).glob(f"*{table.batches()[0]}/*.parquet")
    # Deliberately corrupt the file so the query fails unless it is skipped.
    older_file.write_bytes(b"not Parquet")
    assert collect_sorted_rows(recent_df) == [(2, day(2))]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert df.count() == 3


def test_scratch_cleanup_deletes_only_files_created_in_scope(spark):
    def input_file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with short_lived_scratch():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert input_file_exists(scoped_df)
    assert input_file_exists(unscoped_df) and not input_file_exists(scoped_df)


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_discarding_staged_batch_deletes_its_files(spark, lake):
    table = lake.bronze("things")
    table.stage(spark.range(2)).discard()
    assert list(Path(table.folder.path).iterdir()) == []
