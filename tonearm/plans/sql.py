"""DuckDB subqueries shared by the plans' SQL statements."""

from tonearm.star import ARTISTS, DAYS, PLAYS, TRACKS, USERS, StarTable


def _descending(columns: list[str]) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def _valid_changes(table: StarTable, source: str | None) -> str:
    return (
        f"SELECT * FROM {source or table.name}"
        f" WHERE {table.key} IS NOT NULL AND {table.sequence} IS NOT NULL"
    )


def current_rows(table: StarTable, source: str | None = None) -> str:
    """Build SQL for the latest row per key in ``table``, or in a ``source`` with the same schema."""
    order_by = _descending(table.columns[1:])
    return (
        f"({_valid_changes(table, source)}"
        f" QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY {order_by}) = 1)"
    )


def history_rows(
    table: StarTable, source: str | None = None, extra_cols: tuple[str, ...] = ()
) -> str:
    """Build SQL for the SCD2 history; ``extra_cols`` lists additional columns in ``source``."""
    key = table.key
    sequence_col = table.sequence
    order_by = _descending([*table.columns[2:], *extra_cols])
    return (
        f"(SELECT *, {sequence_col} AS start_date,"
        f" lead({sequence_col}) OVER (PARTITION BY {key} ORDER BY {sequence_col}) AS end_date"
        f" FROM ({_valid_changes(table, source)}"
        f" QUALIFY row_number() OVER (PARTITION BY {key}, {sequence_col} ORDER BY {order_by}) = 1))"
    )


def first_arrivals(
    table: StarTable,
    dedup_keys: str,
    source: str | None = None,
    extra_cols: tuple[str, ...] = (),
) -> str:
    """Build SQL that deduplicates on ``dedup_keys``, keeping the first row to arrive."""
    order_by = ", ".join(
        f"{name} NULLS FIRST" for name in ["arrived_at", *table.columns, *extra_cols]
    )
    return (
        f"(SELECT * FROM {source or table.name}"
        f" QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY {order_by}) = 1)"
    )


def union_for_tables(tables: tuple[StarTable, ...], template: str) -> str:
    """Render ``template`` with each table's {name}, {key} and {time}, and UNION ALL the queries."""
    queries = (template.format(name=t.name, key=t.key, time=t.sequence) for t in tables)
    return " UNION ALL ".join(f"({query})" for query in queries)


def cleaned_users(source: str) -> str:
    """Build SQL that uppercases user names.

    DuckDB's case mapping is one-to-one, so the German sharp s is expanded to "ss" first.
    """
    return f"(SELECT * REPLACE (upper(replace(user_name, 'ß', 'ss')) AS user_name) FROM {source})"


def cleaned_tracks(source: str) -> str:
    """Build SQL that replaces hyphens in track titles with spaces and adds the duration band."""
    return (
        "(SELECT * REPLACE (replace(track_name, '-', ' ') AS track_name),"
        f" {DURATION_FLAG} AS duration_flag FROM {source})"
    )


def cast_drifted_columns(number_pattern: str) -> str:
    """Build SQL that casts the drifted track string columns to typed ``new_*`` columns.

    ``number_pattern`` is the regex used to extract numeric values.
    """

    def build_cast(name: str, pattern: str, data_type: str) -> str:
        return f"TRY_CAST(nullif(regexp_extract({name}, '^ *{pattern} *$', 1), '') AS {data_type})"

    date_pattern = r"(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
    timestamp_pattern = (
        rf"({date_pattern} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)"
    )
    return f"""(SELECT *,
        {build_cast("updated_at", timestamp_pattern, "TIMESTAMP")} AS new_updated_at,
        {build_cast("artist_id", number_pattern, "BIGINT")} AS new_artist_id,
        {build_cast("duration_sec", number_pattern, "INT")} AS new_duration_sec,
        {build_cast("release_date", f"({date_pattern})", "DATE")} AS new_release_date
    FROM dim_track_drift)"""


DURATION_FLAG = "CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END"
LISTEN_SECONDS = "coalesce(sum(listen_duration), 0)::BIGINT AS listen_seconds"
WIDE_USER_COLUMNS = ("language_code", "marketing_opt_in")

CURRENT_PLAYS = current_rows(PLAYS)
CURRENT_USERS = current_rows(USERS)
CURRENT_ARTISTS = current_rows(ARTISTS)
CURRENT_TRACKS = current_rows(TRACKS)
CURRENT_DAYS = current_rows(DAYS)
