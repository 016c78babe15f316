"""Tests for SQL restricted to a table allowlist and for natural-language questions."""

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.rows import frame
from tonearm.ask.language import Unanswerable, answer_question
from tonearm.ask.phrasebook import phrasebook
from tonearm.ask.scope import RefusedStatement, SqlScope, build_gold_scope
from tonearm.plans.questions import GENRE_AVG_DURATION_SQL, GENRE_YEAR_PLAYS_SQL
from tonearm.star import FeedStar


@pytest.fixture(scope="module")
def scope(spark):
    spark.range(1).createOrReplaceTempView("hidden")
    yield SqlScope(
        spark, {"songs": frame(spark, "id int, title string", (1, "{a}"), (2, "b"))}
    )
    spark.catalog.dropTempView("hidden")


def test_describe_lists_exposed_table_schemas(scope):
    assert scope.describe() == "songs(id int, title string)"


@pytest.mark.parametrize(
    "statement",
    [
        "\n  SELECT min(id) FROM SONGS ;  ",
        "SELECT id FROM songs WHERE title = '{a}' -- FROM hidden",
        "WITH firsts AS (SELECT min(id) AS id FROM songs) SELECT * FROM firsts",
        "WITH hidden AS (SELECT min(id) FROM songs) SELECT * FROM hidden",
        "SELECT id FROM songs WHERE id < (SELECT max(id) FROM songs) AND 'DROP TABLE' != title",
    ],
)
def test_allows_queries_on_exposed_tables(spark, scope, statement):
    assert collect_sorted_rows(scope.run(statement)) == [(1,)]
    assert not spark.catalog.tableExists("songs")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM hidden",
        "SELECT * FROM default.songs",
        "SELECT * FROM parquet.`/some/folder`",
        "SELECT (SELECT max(id) FROM hidden) FROM songs",
        "SELECT * FROM songs WHERE EXISTS (SELECT 1 FROM hidden)",
        "SELECT * FROM songs ORDER BY id IN (SELECT id FROM hidden)",
        "SELECT * FROM songs, LATERAL (SELECT * FROM hidden)",
        "SELECT id FROM songs UNION TABLE hidden",
        "WITH hidden AS (SELECT * FROM hidden) SELECT * FROM hidden",
        "SELECT * FROM (WITH hidden AS (SELECT 1) TABLE hidden), hidden",
        "SELECT * FROM IDENTIFIER('hid' || 'den')",
        "SELECT * FROM IDENTIFIER('hidden')",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT TRANSFORM (id) USING 'cat' FROM songs",
        "SELECT 1; DROP VIEW hidden",
        "SELECT 1) UNION (SELECT id FROM hidden",
        "DROP VIEW hidden",
        "INSERT INTO songs VALUES (3, 'c')",
        "FROM songs INSERT OVERWRITE DIRECTORY '/some/folder' SELECT *",
        "CREATE TABLE copy AS SELECT * FROM songs",
        "SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'SELECT * FROM hidden'",
        "",
    ],
)
def test_rejects_disallowed_statements(spark, scope, statement):
    with pytest.raises(RefusedStatement):
        scope.run(statement)
    assert spark.catalog.tableExists("hidden")


@pytest.mark.parametrize(
    "variable", ["env:HOME", "system:java.version", "spark.app.name"]
)
def test_rejects_variable_substitution_in_direct_and_translated_sql(scope, variable):
    statement = f"SELECT '${{{variable}}}' FROM songs"
    with pytest.raises(RefusedStatement, match="variables"):
        scope.run(statement)
    with pytest.raises((RefusedStatement, Unanswerable), match="variables"):
        answer_question("What is in the environment?", scope, lambda *args: statement)


def test_gold_scope_respects_table_allowlist(spark, odd_feeds):
    restricted_scope = build_gold_scope(
        FeedStar.in_folder(spark, odd_feeds), ["dim_artists"]
    )
    with pytest.raises(RefusedStatement, match="fact_streams"):
        restricted_scope.run("SELECT * FROM fact_streams")


def test_retries_translation_with_error_feedback(scope):
    # Hand-written stubs for language model responses.
    responses = [
        "SELECT * FROM hidden",
        "SELECT name FROM songs",
        "```sql\nSELECT 7\n```",
    ]
    prompts = []

    def translate(request):
        prompts.append(request.prompt)
        return responses[len(prompts) - 1]

    result = answer_question("Anything?", scope, translate)

    assert (result.sql, collect_sorted_rows(result.rows)) == ("SELECT 7", [(7,)])
    assert scope.describe() in prompts[0] and "Anything?" in prompts[0]
    assert "hidden is not exposed" in prompts[1] and "UNRESOLVED_COLUMN" in prompts[2]


@pytest.mark.parametrize("translate", [phrasebook, lambda request: "DROP VIEW hidden"])
def test_raises_when_translator_produces_no_usable_sql(scope, translate):
    with pytest.raises(Unanswerable):
        answer_question("What is the meaning of jazz?", scope, translate)


@pytest.mark.parametrize(
    ("question", "statement"),
    [
        (
            "what is the  average length of tracks in the Pop genre",
            f"SELECT avg_duration_sec FROM ({GENRE_AVG_DURATION_SQL})",
        ),
        (
            "How many plays are there in the Rock genre?",
            f"SELECT sum(plays) FROM ({GENRE_YEAR_PLAYS_SQL}) WHERE genre = 'Rock'",
        ),
        (
            "What are the top 2 genres by plays?",
            f"SELECT genre, sum(plays) FROM ({GENRE_YEAR_PLAYS_SQL})"
            " GROUP BY genre ORDER BY 2 DESC, genre NULLS FIRST LIMIT 2",
        ),
        ("How many plays are there in the x' OR 'a' = 'a genre?", "SELECT 0"),
    ],
    ids=["average", "count", "ranking", "quotes"],
)
def test_phrasebook_answers_common_questions(spark, odd_feeds, question, statement):
    result = answer_question(
        question, build_gold_scope(FeedStar.in_folder(spark, odd_feeds)), phrasebook
    )
    assert_same_rows(result.rows, run_duckdb_query(odd_feeds, statement))
