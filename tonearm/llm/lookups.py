"""Joins on skewed keys (one may cover a third of all rows) and document filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tasks import as_column
from tonearm.session import fits_broadcast, materialize

_SALT_COLUMN = "_salt"
_NUM_SALTS = 4096


def attach(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
    is_small: bool = False,
) -> DataFrame:
    """Join ``lookup`` to ``df`` without shuffling all rows of a hot key into one partition.

    The lookup is broadcast if it is within the session's threshold, or if the caller has checked
    its size and sets ``is_small``. Otherwise rows are salted by a hash of ``spread_by``, and lookup
    rows are replicated only to the salts that occur with their key, so rare keys add few copies.
    In that case ``df`` is read twice and should be materialized.
    """
    if is_small or fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS))
    )
    salted_lookup = (
        salted_df.select(join_key, _SALT_COLUMN).distinct().join(lookup, join_key)
    )
    return salted_df.join(salted_lookup, [join_key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def document_key(
    doc_id: str | Column = "doc_id", text: str | Column = "text"
) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, with nulls last.
    """
    doc_id = as_column(doc_id)
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        F.xxhash64(as_column(text)).alias("text_hash"),
    )


def semi_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``key`` is in the single-column DataFrame ``keys``."""
    return _filter_by_keys(docs, key, keys, "left_semi")


def anti_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``key`` is not in the single-column DataFrame ``keys``."""
    return _filter_by_keys(docs, key, keys, "left_anti")


def _filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    # Materialized keys have a known size, so texts are shuffled only if keys can't be broadcast.
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(materialize(keys.toDF("key").distinct()), "key", how).select(
        "row.*"
    )
