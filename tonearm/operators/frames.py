"""DataFrame helpers shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def top_n(df: DataFrame, score_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``score_col``, ranked from 1 in ``rank_no``."""
    sort_key = F.struct((-F.col(score_col)).alias("behind"), tiebreak_col)
    top_df = df.orderBy(F.desc(score_col), tiebreak_col).limit(n)
    ranking = F.sort_array(
        F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
    )
    ranked_df = top_df.agg(ranking.alias("ranking")).select(F.posexplode("ranking.row"))
    return ranked_df.select((F.col("pos") + 1).alias("rank_no"), "col.*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows in each group, ranked as in ``top_n``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(score_col), tiebreak_col)
    )
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def total(name: str) -> Column:
    """Return the sum of a column's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(name), F.lit(0))
