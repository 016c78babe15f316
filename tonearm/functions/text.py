"""Validation and binning expressions for scalar values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.names import quoted

# A well-formed email address: local part, '@', host, and an alphabetic top-level domain.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Bin edges (in seconds) and labels for track duration. Each edge belongs to the bin above it.
DURATION_EDGES = (150, 300)
DURATION_LABELS = ("low", "medium", "high")


def valid_email_rule(col_name: str) -> str:
    """Build a SQL predicate checking that ``col_name`` is a valid email, for use as an expectation.

    The predicate is false for null and allows a single trailing newline.
    """
    return rf"coalesce({quoted(col_name)} RLIKE r'\A{EMAIL_PATTERN}\n?\z', false)"


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the first bin whose upper edge exceeds ``value``.

    Nulls and values at or above every edge get the last label.
    """
    cases = [
        F.when(value < edge, label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))


def duration_flag(seconds: Column) -> Column:
    """Bin a track's duration as 'low', 'medium' or 'high'. Null durations map to 'high'."""
    return band(seconds, DURATION_EDGES, DURATION_LABELS)
