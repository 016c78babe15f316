"""Data quality expectations and audits for the source feeds and warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.expectations import FAILED_RULES, quarantine, build_rule_report
from tonearm.operators.frames import union_with_label
from tonearm.plans.replay import JULY, Replay
from tonearm.plans.sql import (
    CURRENT_PLAYS,
    current_rows,
    first_arrivals,
    union_for_tables,
)
from tonearm.reports import audits, health
from tonearm.star import (
    ARTISTS,
    DAYS,
    DIMENSIONS,
    NIGHTLY_FEEDS,
    PLAYS,
    TRACKS,
    USERS,
    FeedStar,
    union_table_reports,
)
from tonearm.streaming.gold import refresh_gold
from tonearm.warehouse import GOLD_SPECS

PLAY_RULES = {
    "has_time": "stream_timestamp IS NOT NULL",
    "has_user": "user_id IS NOT NULL",
    "has_track": "track_id IS NOT NULL",
    "sane_duration": "listen_duration BETWEEN 0 AND 86400",
}

REPORTED_RULES = {
    USERS: {"has_id": "user_id IS NOT NULL", "has_time": "updated_at IS NOT NULL"},
    ARTISTS: {"has_id": "artist_id IS NOT NULL", "has_time": "updated_at IS NOT NULL"},
    TRACKS: {
        "has_artist": "artist_id IS NOT NULL",
        "sane_duration": "duration_sec > 0",
    },
    PLAYS: {name: PLAY_RULES[name] for name in ("has_track", "sane_duration")},
}


def expect_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays into valid and quarantine tables and return their union with the failed rules."""
    replay = Replay(spark, data_dir)
    valid_table = replay.lake.silver("clean_plays")
    quarantine_table = replay.lake.silver("quarantined_plays")
    quarantine(
        replay.feeds.feed(PLAYS), PLAY_RULES, valid_table, quarantine_table, batch="all"
    )
    outcomes = {
        "kept": valid_table.read(schema=quarantine_table.read().schema),
        "dropped": quarantine_table.read(),
    }
    return union_with_label("outcome", outcomes).select(
        *PLAYS.columns, "outcome", FAILED_RULES
    )


EXPECT_QUARANTINE_SQL = """
SELECT * EXCLUDE (failed), if(failed = '', 'kept', 'dropped') AS outcome,
    nullif(failed, '') AS failed_rules
FROM (
    SELECT *, concat_ws(',',
        if(stream_timestamp IS NULL, 'has_time', NULL),
        if(user_id IS NULL, 'has_user', NULL),
        if(track_id IS NULL, 'has_track', NULL),
        if(listen_duration BETWEEN 0 AND 86400, NULL, 'sane_duration')) AS failed
    FROM fact_stream
)
"""


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass and fail counts per table and rule, along with total kept and dropped rows."""
    feeds = FeedStar.in_folder(spark, data_dir)
    reports = {
        t.name: build_rule_report(feeds.feed(t), rules)
        for t, rules in REPORTED_RULES.items()
    }
    return union_with_label("table_name", reports)


EXPECTATION_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS rule_name,
        count(*) FILTER ({rule}) AS passed, count(*) - passed AS failed,
        count(*) FILTER ({" AND ".join(rules.values())}) AS kept_rows,
        count(*) - kept_rows AS dropped_rows
    FROM {table.name}
    """ for table, rules in REPORTED_RULES.items() for name, rule in rules.items())


def email_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and missing email addresses per country across all user rows."""
    return audits.email_quality(
        FeedStar.in_folder(spark, data_dir).feed(USERS), "email", "country"
    )


EMAIL_QUALITY_SQL = r"""
SELECT country, count(*) AS total_rows,
    count(*) FILTER (regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'))
        AS valid_emails,
    count(email) - valid_emails AS invalid_emails, count(*) - count(email) AS missing_emails
FROM dim_user GROUP BY country
"""


def sequence_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting changes with the same key and timestamp, which need a merge tiebreaker."""
    return union_table_reports(
        audits.sequence_conflicts, FeedStar.in_folder(spark, data_dir), NIGHTLY_FEEDS
    )


SEQUENCE_CONFLICT_AUDIT_SQL = union_for_tables(
    NIGHTLY_FEEDS,
    """
    SELECT '{name}' AS table_name, {key} AS key_id, {time} AS change_time,
        count(DISTINCT row(*COLUMNS(* EXCLUDE (arrived_at)))) AS variants, count(*) AS row_count,
        min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM {name} WHERE {key} IS NOT NULL AND {time} IS NOT NULL
    GROUP BY {key}, {time} HAVING variants > 1
    """,
)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in current plays and tracks that have no matching dimension row."""
    return audits.orphan_references(FeedStar.in_folder(spark, data_dir))


ORPHAN_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link_name, {dimension.key} AS missing_id, count(*) AS row_count,
        min({table.sequence}) AS first_time, max({table.sequence}) AS last_time
    FROM {current_rows(table)} r ANTI JOIN {current_rows(dimension)} d USING ({dimension.key})
    GROUP BY ALL
    """
    for relationship, table, dimension in (
        ("play_user", PLAYS, USERS),
        ("play_track", PLAYS, TRACKS),
        ("play_date", PLAYS, DAYS),
        ("track_artist", TRACKS, ARTISTS),
    )
)


def dedup_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and artists whose updates are lost to first-arrival deduplication in silver."""
    return union_table_reports(
        audits.lost_updates, FeedStar.in_folder(spark, data_dir), (USERS, ARTISTS)
    )


DEDUP_LOST_UPDATES_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS key_id, s.updated_at AS silver_time,
        l.updated_at AS latest_time, lost_versions,
        {" OR ".join(f"s.{name} IS DISTINCT FROM l.{name}" for name in table.columns[3:])}
            AS is_stale
    FROM {first_arrivals(table, table.key, f"(FROM {table.name} WHERE updated_at IS NOT NULL)")} s
    JOIN {current_rows(table)} l USING ({table.key})
    JOIN (
        SELECT {table.key}, count(DISTINCT updated_at) - 1 AS lost_versions
        FROM {table.name} GROUP BY ALL
    ) USING ({table.key})
    WHERE lost_versions > 0
    """ for table in (USERS, ARTISTS))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and gold play counts per arrival date, counting dropped rows by reason."""
    return audits.layer_reconciliation(FeedStar.in_folder(spark, data_dir), PLAYS)


LAYER_RECONCILIATION_SQL = f"""
SELECT f.arrived_at::DATE AS arrival_date, count(*) AS bronze_rows,
    count(*) FILTER (f.stream_timestamp IS NULL) AS rejected_rows,
    count(DISTINCT stream_id)
        FILTER (f.stream_timestamp = g.stream_timestamp AND f.arrived_at = g.arrived_at)
        AS gold_rows,
    count(*) FILTER (f.stream_timestamp < g.stream_timestamp) AS superseded_rows,
    count(*) FILTER (f.stream_timestamp = g.stream_timestamp) - gold_rows AS tied_rows
FROM fact_stream f LEFT JOIN {CURRENT_PLAYS} g USING (stream_id)
GROUP BY arrival_date
"""


def delivery_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily row count to its trailing median; flag gaps, drops and spikes."""
    return health.delivery_volumes(FeedStar.in_folder(spark, data_dir), NIGHTLY_FEEDS)


_LAST_DELIVERY_SQL = "SELECT max(day) FROM ({})".format(
    union_for_tables(NIGHTLY_FEEDS, "SELECT max(arrived_at)::DATE AS day FROM {name}")
)
DELIVERY_VOLUME_AUDIT_SQL = union_for_tables(
    NIGHTLY_FEEDS,
    f"""
    WITH deliveries AS (SELECT arrived_at::DATE AS day, count(*) AS n FROM {{name}} GROUP BY day),
    days AS (
        SELECT unnest(generate_series(min(day), ({_LAST_DELIVERY_SQL}), INTERVAL 1 DAY))::DATE
            AS arrival_date
        FROM deliveries
    ),
    volumes AS (
        SELECT arrival_date, coalesce(max(n) FILTER (day = arrival_date), 0) AS row_count,
            list_median((list(n ORDER BY day DESC) FILTER (day < arrival_date))[:28]) AS usual_rows
        FROM days JOIN deliveries ON day <= arrival_date GROUP BY arrival_date
    )
    SELECT '{{name}}' AS table_name, *,
        CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
             WHEN row_count > 3 * usual_rows THEN 'surge'
             WHEN 3 * row_count < usual_rows THEN 'slump' ELSE 'normal' END AS verdict
    FROM volumes
    """,
)


def gold_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dimensions in two runs, then check their SCD2 intervals for gaps and overlaps."""
    replay = Replay(spark, data_dir)
    for _ in replay.deliver(replay.lake.silver, DIMENSIONS, JULY):
        refresh_gold(replay.lake, [GOLD_SPECS[table] for table in DIMENSIONS])
    return union_table_reports(
        health.history_soundness, replay.lake.gold_star(), DIMENSIONS
    )


GOLD_HISTORY_AUDIT_SQL = union_for_tables(
    DIMENSIONS,
    """
    SELECT '{name}' AS table_name, count(*) AS key_count, coalesce(sum(n), 0)::BIGINT AS versions,
        coalesce(max(n), 0) AS longest_history, 0::BIGINT AS broken_keys
    FROM (
        SELECT count(DISTINCT {time}) AS n FROM {name}
        WHERE {key} IS NOT NULL AND {time} IS NOT NULL GROUP BY {key}
    )
    """,
)
