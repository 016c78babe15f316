"""Lightweight JSON state storage for watermarks, schemas, table versions and alerts."""

import json

from tonearm.sources.files import Location


class RecordLog:
    """A directory of sequentially numbered JSON records; the latest holds the current state.

    The log is append-only, so an interrupted run leaves the previous state readable.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty."""
        file_names = self.folder.entries()
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def get(self, sequence_number: int) -> dict:
        return json.loads((self.folder / _file_name(sequence_number)).read_text())

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        sequence_number = self.last_number()
        return self.get(sequence_number) if sequence_number else {}

    def append(self, record: dict, after: int | None = None) -> int:
        """Append a record and return its sequence number.

        For optimistic concurrency, set ``after`` to the number of the record this one is based on.
        If another writer has appended since, ``FileExistsError`` is raised and nothing changes.
        """
        sequence_number = (self.last_number() if after is None else after) + 1
        self.folder.add_text(_file_name(sequence_number), json.dumps(record) + "\n")
        return sequence_number


def _file_name(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
