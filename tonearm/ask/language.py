"""Answer natural-language questions by translating them to SQL."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tonearm.ask.scope import RefusedStatement, SqlScope


class Unanswerable(Exception):
    """Raised when a question cannot be translated to valid, allowed SQL."""


@dataclass(frozen=True)
class TranslationRequest:
    """Translator input: the question, the table schemas, and any previous failed attempts."""

    question: str
    tables: str
    failures: tuple[tuple[str, str], ...] = ()

    @property
    def prompt(self) -> str:
        """The request formatted as a language model prompt."""
        parts = [
            "Write one Spark SQL query that answers the question. Reply with the query alone.",
            f"These tables exist, each with one row per id:\n{self.tables}",
            f"Question: {self.question}",
            *(
                f"This query failed:\n{sql}\nReason: {reason}"
                for sql, reason in self.failures
            ),
        ]
        return "\n\n".join(parts)


Translator = Callable[[TranslationRequest], str]
"""Translates a request to SQL, for example ``lambda request: model.complete(request.prompt)``."""


@dataclass(frozen=True)
class Answer:
    """A query result and its generated SQL, included so the caller can verify it."""

    sql: str
    rows: DataFrame


def answer_question(
    question: str, scope: SqlScope, translate: Translator, max_attempts: int = 3
) -> Answer:
    """Translate ``question`` and run the SQL inside ``scope``.

    The translator receives column names and types but no row data. Its SQL is untrusted: if the
    scope rejects it or Spark analysis fails, translation is retried with the error message.
    """
    request = TranslationRequest(question, scope.describe())
    for _ in range(max_attempts):
        sql = _strip_code_fence(translate(request))
        try:
            return Answer(sql, scope.run(sql))
        except (RefusedStatement, AnalysisException) as error:
            reason = str(error).partition(";\n")[0]
            request = replace(request, failures=(*request.failures, (sql, reason)))
    reasons = "; ".join(reason for _, reason in request.failures)
    raise Unanswerable(f"no usable SQL for {question!r}: {reasons}")


def _strip_code_fence(response: str) -> str:
    """Extract the SQL from a response; language models often wrap it in a Markdown code block."""
    match = re.search(r"```(?:sql)?(.*?)```", response, re.DOTALL | re.IGNORECASE)
    return (match[1] if match else response).strip()
