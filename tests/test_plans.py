"""Tests that every plan with a SQL equivalent exactly matches DuckDB's result for that query."""

import pkgutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import tonearm.plans
from tests.comparison import assert_matches_sql, get_query_plan
from tests.sizes import LARGE_TABLE_CONF
from tonearm.plans import gold, questions
from tonearm.streaming.job import Mode

_UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _plans_with_sql() -> dict:
    """Map each plan to its reference query, normally the `<PLAN_NAME>_SQL` constant."""
    queries = {
        questions.ask_scoped_sql: questions.GENRE_YEAR_PLAYS_SQL,
        questions.ask_natural_language: questions.MOST_STREAMED_ARTISTS_SQL,
    }
    for module_info in pkgutil.iter_modules(tonearm.plans.__path__, "tonearm.plans."):
        members = vars(import_module(module_info.name))
        for name, plan in members.items():
            if callable(plan) and f"{name.upper()}_SQL" in members:
                queries[plan] = members[f"{name.upper()}_SQL"]
    return queries


SQL_BY_PLAN = _plans_with_sql()


def _check(spark, feeds: str, plan) -> None:
    result_df = plan(spark, feeds)
    physical_plan = get_query_plan(result_df)
    assert [
        operator for operator in _UNSCALABLE_OPERATORS if operator in physical_plan
    ] == []
    assert_matches_sql(result_df, feeds, SQL_BY_PLAN[plan])


@pytest.fixture(scope="module")
def checks(request, spark, small_feeds, odd_feeds) -> Iterator[dict]:
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    stress_session = spark.newSession()
    for key, value in (
        LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "Australia/Adelaide"}
    ).items():
        stress_session.conf.set(key, value)
    setups = {
        "recorded": (spark, small_feeds),
        "odd_as_if_large": (stress_session, odd_feeds),
    }
    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if "checks" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["setup"], case["plan"]): pool.submit(
            _check, *setups[case["setup"]], case["plan"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
@pytest.mark.parametrize("setup", ["recorded", "odd_as_if_large"])
def test_plan_matches_reference_sql(checks, setup, plan):
    checks[setup, plan].result()


def test_triggered_mode_history_matches_continuous_mode(spark, odd_feeds):
    result_df = gold.gold_continuous_tracks(spark, odd_feeds, Mode.TRIGGERED)
    assert_matches_sql(result_df, odd_feeds, gold.GOLD_CONTINUOUS_TRACKS_SQL)
