"""Catalogue queries: two predefined reports, ad hoc SQL and natural-language questions."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.ask.language import Translator, answer_question
from tonearm.ask.phrasebook import phrasebook
from tonearm.ask.scope import build_gold_scope
from tonearm.plans.sql import CURRENT_ARTISTS, CURRENT_PLAYS, CURRENT_TRACKS
from tonearm.reports import catalogue, charts
from tonearm.star import FeedStar

# Salt the join key with a hash of user_id (`lot`) so that popular tracks do not cause skew.
PLAYS_BY_GENRE_AND_YEAR = """
WITH heard AS (
    SELECT track_id, user_id, pmod(hash(user_id), 64) AS lot FROM fact_streams
),
lots AS (
    SELECT track_id, lot, genre, year(release_date) AS release_year
    FROM (SELECT DISTINCT track_id, lot FROM heard)
    JOIN (dim_tracks JOIN dim_artists USING (artist_id)) USING (track_id)
)
SELECT genre, release_year, count(*) AS plays,
    count(DISTINCT track_id) AS tracks, count(DISTINCT user_id) AS listeners
FROM heard JOIN lots USING (track_id, lot)
GROUP BY genre, release_year
"""

_KNOWN_PLAYS_SQL = f"""
{CURRENT_PLAYS} p
JOIN {CURRENT_TRACKS} t USING (track_id)
JOIN {CURRENT_ARTISTS} a USING (artist_id)
"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists by play count."""
    return charts.top_artists(FeedStar.in_folder(spark, data_dir))


TOP_ARTISTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, artist_id)::INT AS rank_no, artist_id,
    artist_name, count(*) AS total_streams
FROM {_KNOWN_PLAYS_SQL} GROUP BY artist_id, artist_name QUALIFY rank_no <= 3
"""


def genre_avg_duration(
    spark: SparkSession, data_dir: str, genre: str = "Pop"
) -> DataFrame:
    """Return the average track duration for a genre."""
    return catalogue.average_duration(FeedStar.in_folder(spark, data_dir), genre)


GENRE_AVG_DURATION_SQL = f"""
SELECT 'Pop' AS genre, count(*) AS tracks, count(duration_sec) AS timed_tracks,
    avg(duration_sec) AS avg_duration_sec
FROM {CURRENT_TRACKS} t JOIN {CURRENT_ARTISTS} a USING (artist_id) WHERE a.genre = 'Pop'
"""


def ask_scoped_sql(
    spark: SparkSession, data_dir: str, statement: str = PLAYS_BY_GENRE_AND_YEAR
) -> DataFrame:
    """Run SQL restricted to current plays, tracks and artists (default: plays by genre and year)."""
    return build_gold_scope(FeedStar.in_folder(spark, data_dir)).run(statement)


GENRE_YEAR_PLAYS_SQL = f"""
SELECT genre, year(release_date)::INT AS release_year, count(*) AS plays,
    count(DISTINCT track_id) AS tracks, count(DISTINCT user_id) AS listeners
FROM {_KNOWN_PLAYS_SQL} GROUP BY ALL
"""


def ask_natural_language(
    spark: SparkSession,
    data_dir: str,
    question: str = "Which are the top 3 artists by total streams?",
    translate: Translator = phrasebook,
) -> DataFrame:
    """Answer a natural-language question. Pass an LLM as ``translate`` for free-form questions."""
    return answer_question(
        question, build_gold_scope(FeedStar.in_folder(spark, data_dir)), translate
    ).rows


MOST_STREAMED_ARTISTS_SQL = f"SELECT * EXCLUDE (rank_no) FROM ({TOP_ARTISTS_SQL})"
