"""Comparing DataFrames with each other and with DuckDB, ignoring row order."""

import math
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str):
    """An in-process DuckDB with a view for every table in ``data_dir``."""
    # Held by this module until exit, DuckDB would report its own types as leaked.
    connection = import_module("duckdb").connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """The rows as tuples, in a fixed order with nulls first."""
    columns = [column.to_pylist() for column in frame.toArrow().columns]
    return sort_rows(list(zip(*columns, strict=True)))


def collect_sorted_values(frame: DataFrame, name: str) -> list:
    """One column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(frame.select(name))]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    def comparable(value):
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(comparable, row)))


def assert_same_rows(frame: DataFrame, expected: list[tuple]) -> None:
    found = collect_sorted_rows(frame)
    expected = sort_rows(expected)
    for found_row, expected_row in zip(found, expected, strict=False):
        same = found_row == expected_row or all(map(_is_close, found_row, expected_row))
        assert same and len(found_row) == len(
            expected_row
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(frame: DataFrame, data_dir: str, statement: str) -> None:
    """Column names, types and rows all equal those of ``statement``."""
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        types = [_DUCKDB_TYPES[str(kind)] for kind in result.types]
        assert frame.dtypes == list(zip(result.columns, types, strict=True))
        assert_same_rows(frame, result.fetchall())


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def get_query_plan(frame: DataFrame, mode: str = "simple") -> str:
    """What ``explain`` prints. After the frame has been collected, that is the plan as it ran."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), mode
    )
