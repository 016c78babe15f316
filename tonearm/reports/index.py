"""Registry of named reports that can be run against a lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tonearm.hits.examples import class_balance, labelled_examples, streams_per_track
from tonearm.lake import Lake
from tonearm.reports import (
    audits,
    catalogue,
    charts,
    estimates,
    health,
    listening,
    subscribers,
    views,
)
from tonearm.star import (
    ARTISTS,
    DIMENSIONS,
    NIGHTLY_FEEDS,
    PLAYS,
    USERS,
    Star,
    union_table_reports,
)
from tonearm.streaming.gold import row_accounts
from tonearm.warehouse import GOLD_SPECS

Report = Callable[[Lake], DataFrame]


def _from_gold_star(report: Callable[[Star], DataFrame]) -> Report:
    return lambda lake: report(lake.gold_star())


REPORTS: dict[str, Report] = {
    "plays_wide": _from_gold_star(views.current_view),
    "plays_point_in_time": _from_gold_star(views.point_in_time_view),
    "daily_listening": _from_gold_star(listening.daily_summary),
    "monthly_listening_by_plan": _from_gold_star(listening.monthly_by_plan),
    "monthly_listening_by_genre": _from_gold_star(listening.monthly_by_genre_and_plan),
    "listening_subtotals": _from_gold_star(listening.subtotals),
    "listening_sessions": _from_gold_star(listening.sessions),
    "plays_per_version": _from_gold_star(listening.plays_per_version),
    "completion_by_band": _from_gold_star(listening.completion_by_band),
    "track_popularity": _from_gold_star(streams_per_track),
    "top_artists": _from_gold_star(charts.top_artists),
    "top_tracks_per_genre": _from_gold_star(charts.top_tracks_per_genre),
    "country_artist_chart": _from_gold_star(charts.country_artist_chart),
    "genre_restatement": _from_gold_star(catalogue.genre_restatement),
    "plan_transitions": _from_gold_star(subscribers.plan_transitions),
    "monthly_subscribers": _from_gold_star(subscribers.monthly_subscribers),
    "cohort_retention": _from_gold_star(subscribers.cohort_retention),
    "listener_sketches": _from_gold_star(estimates.monthly_listener_sketches),
    "hit_examples": _from_gold_star(labelled_examples),
    "hit_class_balance": lambda lake: class_balance(
        labelled_examples(lake.gold_star())
    ),
    "orphan_references": _from_gold_star(audits.orphan_references),
    "row_accounts": lambda lake: row_accounts(lake, list(GOLD_SPECS.values())),
    "history_soundness": lambda lake: union_table_reports(
        health.history_soundness, lake.gold_star(), DIMENSIONS
    ),
    "delivery_volumes": lambda lake: health.delivery_volumes(
        lake.bronze_star(), NIGHTLY_FEEDS
    ),
    "arrival_lag": lambda lake: union_table_reports(
        estimates.arrival_lag, lake.bronze_star(), NIGHTLY_FEEDS
    ),
    "sequence_conflicts": lambda lake: union_table_reports(
        audits.sequence_conflicts, lake.bronze_star(), NIGHTLY_FEEDS
    ),
    "lost_updates": lambda lake: union_table_reports(
        audits.lost_updates, lake.bronze_star(), (USERS, ARTISTS)
    ),
    "layer_reconciliation": lambda lake: audits.layer_reconciliation(
        lake.bronze_star(), PLAYS
    ),
    "email_quality": lambda lake: audits.email_quality(
        lake.bronze_star().feed(USERS), "email", "country"
    ),
}
