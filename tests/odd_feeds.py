"""Generate small feeds with realistic edge cases. All names and addresses are synthetic.

Each feed is skewed, with about a third of its rows sharing one id. The data includes duplicates,
ties, nulls, late and early arrivals, and timestamps exactly on the plans' run boundaries.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tonearm.plans.replay import APRIL, DECEMBER, JULY, OCTOBER

TICK = timedelta.resolution

_BOUNDARY_TIMESTAMPS = [
    cutoff + step * TICK
    for cutoff in (APRIL, JULY, OCTOBER, DECEMBER)
    for step in (-1, 0, 1)
]
_REGULAR_TIMESTAMPS = [
    datetime(2024, 1, 1) + n * timedelta(days=6, minutes=77) for n in range(60)
]
_TIMESTAMPS = [
    None,
    None,
    datetime(1969, 12, 31, 23, 30),
    datetime(2031, 5, 5),
    *_BOUNDARY_TIMESTAMPS,
    *_REGULAR_TIMESTAMPS,
]
_ARRIVAL_DELAYS = [timedelta(days=days) for days in (-3, 0, 1, 1, 7, 40, 200)] + [
    timedelta(days=7) + TICK
]

_IDS = [1] * 12 + [-5, 0, 2**62, *range(2, 23)]
_FOREIGN_KEYS = [None, 999, *_IDS]
_NAMES = [
    None,
    "",
    " a-b ",
    "A--B",
    "Straße",
    "émile",
    "x–y",
    "\U0001f3b5",
    "Ａ",
    "é" * 230,
]
_COUNTRIES = [None, "", "DE", "de", "DE ", "JP"]
_GENRES = [None, "", "Pop", "Pop", "pop", "Rock"]
_DURATIONS_SEC = [None, -4, 0, 149, 150, 299, 300, 86400, 86401, 2**31 - 1]
_RELEASE_DATES = [None, date(1950, 1, 1), date(1999, 12, 31), date(2024, 2, 29)]
_EMAILS = [
    None,
    "",
    "a@example.org",
    "a@example.org\n",
    "a@example.org\n\n",
    "a@example.org\r",
]
_NUMBER_STRINGS = [
    None,
    "",
    "7",
    " +7 ",
    "-7.9",
    "7.",
    ".5",
    "\t7",
    "1e3",
    "3:20",
    "٣",
    "9" * 11,
]
_VALID_DATE_STRINGS = [
    "2024-02-29",
    " 2024-03-01 ",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
_DATE_STRINGS = [
    None,
    *_VALID_DATE_STRINGS,
    "2023-02-29",
    "2024-3-1",
    "0000-01-01",
    "n/a",
]
_TIMESTAMP_STRINGS = [
    None,
    "2024-02-29 23:59:59",
    " 2024-03-31 02:30:00.000001 ",
    "2024-02-29 24:00:00",
    "2024-02-29 23:59:60",
    "2024-02-29T10:00:00",
    "2024-02-29 10:00:00.1234567",
    "2024-02-29",
]

_BIGINT = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_USER_COLUMN_SPECS = {
    "user_id": (_BIGINT, [None, *_IDS]),
    "updated_at": (_TIME, _TIMESTAMPS),
    "user_name": (_TEXT, _NAMES),
    "email": (_TEXT, _EMAILS),
    "country": (_TEXT, _COUNTRIES),
    "subscription_type": (_TEXT, [None, "Free", "free", "Premium"]),
}

# Data type and candidate values for each feed's columns, excluding arrived_at.
_FEEDS = {
    "fact_stream": {
        "stream_id": (_BIGINT, [1] * 200 + [-(2**63), *range(0, 400_000, 1000)]),
        "stream_timestamp": (_TIME, _TIMESTAMPS),
        "user_id": (_BIGINT, _FOREIGN_KEYS),
        "track_id": (_BIGINT, _FOREIGN_KEYS),
        "date_key": (_BIGINT, _FOREIGN_KEYS),
        "listen_duration": (_INT, _DURATIONS_SEC),
        "device_type": (_TEXT, [None, "", "TV", "tv"]),
    },
    "dim_user": _USER_COLUMN_SPECS,
    "dim_user_wide": _USER_COLUMN_SPECS
    | {
        "user_id": (_BIGINT, [None, 1, 2, 3, 101, 102, 103]),
        "language_code": (_TEXT, [None, "de"]),
        "marketing_opt_in": (pa.bool_(), [None, True, False]),
    },
    "dim_artist": {
        "artist_id": (_BIGINT, [None, *_IDS]),
        "updated_at": (_TIME, _TIMESTAMPS),
        "artist_name": (_TEXT, _NAMES),
        "genre": (_TEXT, _GENRES),
        "country": (_TEXT, _COUNTRIES),
    },
    "dim_track": {
        "track_id": (_BIGINT, [*_IDS, 50, 51]),
        "updated_at": (_TIME, _TIMESTAMPS),
        "track_name": (_TEXT, _NAMES),
        "artist_id": (_BIGINT, _FOREIGN_KEYS),
        "duration_sec": (_INT, _DURATIONS_SEC),
        "release_date": (pa.date32(), _RELEASE_DATES),
    },
    "dim_track_drift": {
        "track_id": (_BIGINT, _IDS),
        "updated_at": (_TEXT, _TIMESTAMP_STRINGS),
        "track_name": (_TEXT, _NAMES),
        "artist_id": (_TEXT, [*_NUMBER_STRINGS, "9" * 20]),
        "duration_sec": (_TEXT, _NUMBER_STRINGS),
        "release_date": (_TEXT, _DATE_STRINGS),
        "is_explicit": (pa.bool_(), [None, None, True, False]),
        "label_name": (_TEXT, [None, None, "", 'Back\\slash "Records"']),
    },
    "dim_date": {
        "date_key": (_BIGINT, _IDS),
        "cal_date": (pa.date32(), [ts and ts.date() for ts in _TIMESTAMPS]),
        "cal_year": (_INT, [None, 2024]),
        "cal_month": (_INT, [None, 1, 2]),
        "weekday_name": (_TEXT, [None, "Monday", "Friday"]),
    },
}

_LOAD_CONTROL = [
    ("fact_stream", "music", "stream_timestamp", "", "2024-07-01T00:00:00.000001"),
    ("dim_user", "music", "updated_at", "2024-04-01", "never read"),
    ("dim_artist", "music", "updated_at", None, "2024-02-30"),
    ("dim_track", "music", "arrived_at", None, None),
    ("dim_date", "any schema", "cal_date", None, "2040-01-01"),
    ("../DIM_USER", "music", "updated_at", None, None),
]


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> None:
    """Write each of the plans' input tables to ``<output_dir>/<table>.parquet``."""
    rng = Random(seed)
    tables = {
        name: _generate_feed(rng, column_specs, 600 if name == "fact_stream" else 120)
        for name, column_specs in _FEEDS.items()
    }
    tables["candidate_tracks"] = _candidates(rng)
    tables["events"] = _generate_events(rng)
    tables["load_control"] = pa.table(
        list(map(list, zip(*_LOAD_CONTROL, strict=True))),
        ["table_name", "schema_name", "cdc_col", "from_date", "cdc"],
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_feed(rng: Random, column_specs: dict, size: int) -> pa.Table:
    key_col, sequence_col = list(column_specs)[:2]

    def make_row(**overrides) -> dict:
        row = {
            name: rng.choice(values) for name, (_, values) in column_specs.items()
        } | overrides
        changed_at = row[sequence_col]
        is_in_2024 = isinstance(changed_at, datetime) and changed_at.year == 2024
        arrived_at = (
            changed_at + rng.choice(_ARRIVAL_DELAYS)
            if is_in_2024
            else rng.choice(_BOUNDARY_TIMESTAMPS)
        )
        return {"arrived_at": arrived_at} | row

    rows = [make_row() for _ in range(size)]
    for row in rows[: size // 6]:
        version_key = {key_col: row[key_col], sequence_col: row[sequence_col]}
        rows += [
            row,
            row | {"arrived_at": row["arrived_at"] + rng.choice(_ARRIVAL_DELAYS)},
            make_row(**version_key),
            make_row(**version_key, arrived_at=row["arrived_at"]),
        ]
    rng.shuffle(rows)
    schema = pa.schema((name, dtype) for name, (dtype, _) in column_specs.items())
    return pa.Table.from_pylist(rows, schema.insert(2, pa.field("arrived_at", _TIME)))


def _candidates(rng: Random, size: int = 60) -> pa.Table:
    column_specs = {
        "track_name": (_TEXT, _NAMES),
        "duration_sec": (_INT, _DURATIONS_SEC),
        "release_date": (pa.date32(), _RELEASE_DATES),
        "genre": (_TEXT, [*_GENRES, "Polka", "Zydeco"]),
        "artist_country": (_TEXT, [*_COUNTRIES, "AQ"]),
    }
    arrays = {
        n: pa.array(rng.choices(values, k=size), dtype)
        for n, (dtype, values) in column_specs.items()
    }
    return pa.table({"track_id": pa.array(range(size), _BIGINT)} | arrays)


def _generate_events(rng: Random, size: int = 300) -> pa.Table:
    cutoff = datetime(2024, 1, 16)
    column_specs = {
        "event_id": (_BIGINT, [*_IDS, *range(100, 160)]),
        "ts": (_TIME, [None, cutoff - TICK, cutoff, cutoff + TICK]),
        "user_id": (_BIGINT, [None, 1]),
        "event_type": (_TEXT, [None, "click"]),
        "value": (pa.float64(), [None, 0.5, -1.0]),
        "props": (_TEXT, _NAMES),
    }
    arrays = {
        n: pa.array(rng.choices(values, k=size), dtype)
        for n, (dtype, values) in column_specs.items()
    }
    return pa.table(arrays)
