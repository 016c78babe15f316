"""Random change feed generator and pure-Python reference implementations."""

from itertools import pairwise
from random import Random

from tests.comparison import sort_rows

CHANGE_SCHEMA = "id bigint, time int, label string, size int"


def generate_random_changes(seed: int, num_rows: int = 150) -> list[tuple]:
    """Generate change records with ties, nulls and duplicates. About a third have id 0."""
    rng = Random(seed)
    keys = [0] * 15 + [*range(1, 11), *range(10_000, 210_000, 10_000)]
    column_values = (keys, [None, *range(40)], [None, "a", "a", "B"], [None, 1, 2])
    changes = [tuple(map(rng.choice, column_values)) for _ in range(num_rows)]
    return changes + changes[:10]


def expected_latest(changes: list[tuple]) -> list[tuple]:
    return list(
        {row[0]: row for row in sort_rows(changes) if row[1] is not None}.values()
    )


def expected_history(changes: list[tuple]) -> list[tuple]:
    """Return SCD Type 2 versions ordered by id and time, with start and end times appended."""
    versions = {
        row[:2]: row for row in sort_rows(changes) if row[1] is not None
    }.values()
    return [
        (*row, row[1], next_row[1] if next_row and next_row[0] == row[0] else None)
        for row, next_row in pairwise([*versions, None])
    ]
