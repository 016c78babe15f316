"""Test the JDBC source against Spark's bundled Derby database, embedded in the driver JVM."""

import json
from uuid import uuid4

import pytest

from tests.comparison import collect_sorted_values
from tests.rows import day, frame
from tonearm.cli import main
from tonearm.sources.systems import SourceTable

TABLE = SourceTable("music", "changes", "changed")
ROWS = [(n, day(n)) for n in range(1, 31)] + [(None, day(20)), (99, None)]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_path))
    jdbc_url = f"jdbc:derby:memory:source_{uuid4().hex}"
    df = frame(spark, "ID bigint, CHANGED timestamp_ntz", *ROWS)
    df.coalesce(1).write.jdbc(f"{jdbc_url};create=true", "music.changes")
    return jdbc_url


def test_cli_loads_from_jdbc_using_connection_file(spark, lake, url, tmp_path):
    connection_path = tmp_path / "source.json"
    control_path = str(tmp_path / "control")
    connection_path.write_text(json.dumps({"url": url, "readers": 2}))
    ddl = "schema_name string, table_name string, cdc_col string, from_date string, cdc string"
    frame(
        spark, ddl, ("music", "changes", "changed", None, "2024-01-28")
    ).write.parquet(control_path)

    args = ["load", "--connection", str(connection_path), "--control", control_path]

    assert main(["--lake", lake.root.path, *args]) == 0
    assert collect_sorted_values(lake.bronze("changes").read(), "id") == [29, 30]
