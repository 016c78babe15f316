"""Template-based SQL translator for common questions. Requires no language model."""

import re

from tonearm.ask.language import TranslationRequest, Unanswerable

_PLAYED_TRACKS_SQL = """
    (SELECT track_id, count(*) AS plays FROM fact_streams GROUP BY track_id)
    JOIN dim_tracks USING (track_id)
    JOIN dim_artists USING (artist_id)"""

_RANKING_SQL = f"""
SELECT {{columns}}, sum(plays) AS total_streams
FROM {_PLAYED_TRACKS_SQL}
WHERE {{in_genre}}
GROUP BY {{columns}}
ORDER BY total_streams DESC, {{columns}}
LIMIT {{size}}"""

_STREAM_COUNT_SQL = f"""
SELECT coalesce(sum(plays), 0) AS total_streams
FROM {_PLAYED_TRACKS_SQL}
WHERE {{in_genre}}"""

_AVERAGE_DURATION_SQL = """
SELECT avg(duration_sec) AS avg_duration_sec
FROM dim_tracks JOIN dim_artists USING (artist_id)
WHERE {in_genre}"""

_RANKED_COLUMNS = {
    "artists": "artist_id, artist_name",
    "tracks": "track_id, track_name",
    "songs": "track_id, track_name",
    "genres": "genre",
}

_GENRE_PATTERN = r"(?: in the (?P<genre>.+) genre)?\??"
_QUESTION_TEMPLATES = {
    rf"(?:who|what|which) are the top (?P<size>\d+) (?P<things>{'|'.join(_RANKED_COLUMNS)})"
    rf" by (?:total )?(?:streams|plays){_GENRE_PATTERN}": _RANKING_SQL,
    rf"how many (?:streams|plays) are there{_GENRE_PATTERN}": _STREAM_COUNT_SQL,
    rf"what is the average (?:duration|length) of (?:songs|tracks){_GENRE_PATTERN}": _AVERAGE_DURATION_SQL,
}


def phrasebook(request: TranslationRequest) -> str:
    """Build SQL for a top-N, stream count or average duration question, optionally for one genre."""
    question = " ".join(request.question.split())
    for pattern, template in _QUESTION_TEMPLATES.items():
        if match := re.fullmatch(pattern, question, re.IGNORECASE):
            groups = match.groupdict()
            return template.format(
                size=groups.get("size"),
                columns=_RANKED_COLUMNS.get(groups.get("things", "").lower()),
                in_genre=(
                    f"genre = {_quote_sql_literal(groups['genre'])}"
                    if groups["genre"]
                    else "true"
                ),
            )
    raise Unanswerable(f"the phrasebook has no entry for {request.question!r}")


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
