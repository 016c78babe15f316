"""Helpers for running NumPy and tokenizer code in Spark tasks on size-limited batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tonearm
from tonearm.functions.names import column
from tonearm.llm.ragged import batch_slices
from tonearm.session import new_temp_dir

# Intermediate arrays use roughly 50 times as much memory as the input text.
BATCH_BYTES = 1 << 19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def as_column(value: str | Column) -> Column:
    return column(value) if isinstance(value, str) else value


def sanitize_text(text: str | Column) -> Column:
    """Normalize ``text`` for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    package_dir = Path(tonearm.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    temp_dir = new_temp_dir(spark, "code")
    archive_name = f"{temp_dir.name}.zip"
    temp_dir.add_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((temp_dir / archive_name).uri)
    _shipped_contexts.add(spark.sparkContext)


def row_sizes(values: pa.Array) -> np.ndarray:
    """Return bytes per string or elements per list, plus one so that empty rows count too."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy() + 1


def apply_in_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *cols: Column,
    portion_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``cols`` as an Arrow UDF and return the resulting column.

    Each call receives whole rows, totalling about ``portion_bytes`` of the first column. ``func``
    is broadcast with its bound fixed-size model, so each worker deserializes it once per job.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(row_sizes(batch.field(0)), portion_bytes):
                yield broadcast_func.value(*batch[batch_slice].flatten())

    input_struct = F.struct(*(col.alias(f"_{i}") for i, col in enumerate(cols)))
    return F.arrow_udf(process_batches, return_type)(input_struct)
