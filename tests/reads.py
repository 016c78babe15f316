"""Test helper for counting how many times a job scans its input."""

from pyspark.sql import DataFrame


class ScanCounter:
    """Wrap a DataFrame, exposed as ``rows``, and count how many times it is scanned."""

    def __init__(self, rows: DataFrame):
        self._size = rows.count()
        self._read = rows_read = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.rows = rows.mapInArrow(count_rows, rows.schema)

    @property
    def passes(self) -> float:
        return self._read.value / self._size
