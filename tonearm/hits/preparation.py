"""Feature scaling and encoding that can be fitted once, saved, and applied to new data."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.joins import FactJoiner
from tonearm.session import materialize, summary_frame
from tonearm.sources.files import Location

_STATS_FILE = "preparation.json"
_CATEGORIES_DIR = "categories"
_CATEGORY_DDL = "name string, value string, index int"


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Standardizes numeric columns and one-hot encodes categorical columns.

    ``categories`` is an arbitrarily large lookup table of column ``name``, ``value`` and ``index``;
    ``widths`` holds each column's cardinality. MLlib's scaler and indexer are not used: the scaler
    divides by the sample standard deviation, and the indexer collects all values and cannot
    distinguish null from an unseen value. Numeric columns with ``edges``, given in scaled units,
    are binned at those edges.

    The one-hot entries of a ``paired`` column are packed two per slot, as -1 and 1. A threshold on
    such a slot still isolates exactly one category, so a tree has the same candidate splits and
    half as many slots to search.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]
    widths: dict[str, int]
    categories: DataFrame
    edges: dict[str, list[float]] = field(default_factory=dict)
    paired: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> FeaturePreprocessor:
        """Fit on ``df``. Categories are indexed in byte order, with null last if present."""
        return cls(
            *_compute_mean_and_stddev(df, numeric), *_index_categories(df, categorical)
        )

    @classmethod
    def load(cls, folder: Location) -> FeaturePreprocessor:
        categories = folder.spark.read.schema(_CATEGORY_DDL).parquet(
            (folder / _CATEGORIES_DIR).path
        )
        return cls(
            **json.loads((folder / _STATS_FILE).read_text()), categories=categories
        )

    def save(self, folder: Location) -> None:
        self.categories.write.parquet((folder / _CATEGORIES_DIR).path)
        stats = {
            "means": self.means,
            "deviations": self.deviations,
            "widths": self.widths,
        }
        layout = {"edges": self.edges, "paired": self.paired}
        folder.add_text(_STATS_FILE, json.dumps(stats | layout))

    def scaled(self, name: str) -> Column:
        """Return the population z-score, or 0 if the fitted column was constant. Keeps nulls."""
        if not self.deviations[name]:
            return F.when(F.col(name).isNotNull(), 0.0)
        return (F.col(name) - self.means[name]) / self.deviations[name]

    def entry(self, name: str) -> Column:
        """Return a numeric column's feature value: its z-score, or 1-based bin index if binned."""
        value = F.coalesce(self.scaled(name), F.lit(0.0))
        return _find_bin_index(value, self.edges[name]) if name in self.edges else value

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add an index for each categorical column. Unseen values get the last index plus one."""
        joiner = FactJoiner.of(df)
        for name in self.widths:
            lookup_df = self.categories.filter(F.col("name") == name)
            lookup_df = lookup_df.select("value", "index").toDF(
                f"_{name}_value", _index(name)
            )
            fact_key = F.col(name)
            lookup_key = F.col(f"_{name}_value")
            joiner = joiner.join(
                lookup_df, fact_key.eqNullSafe(lookup_key), [fact_key], [lookup_key]
            )
        unseen_indices = {
            _index(name): cardinality for name, cardinality in self.widths.items()
        }
        return joiner.rows.drop(*(f"_{name}_value" for name in self.widths)).fillna(
            unseen_indices
        )

    def one_hot(self, name: str) -> Column:
        """Return a column's one-hot array, all zeros if unseen. Requires ``indexed`` rows."""
        zeros = F.array_repeat(F.lit(0), self.widths[name])
        return F.slice(
            F.array_insert(zeros, F.col(_index(name)) + 1, 1), 1, self.widths[name]
        )

    def slot_sources(self) -> list[str]:
        """Return the source column name for each slot of the feature vector."""
        return [
            *self.means,
            *(name for name in self.widths for _ in range(self._slots(name))),
        ]

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector, imputing missing numeric values with the mean."""
        numeric_exprs = {f"_{name}": self.entry(name) for name in self.means}
        slot_exprs = {_index(name): self._slot(name) for name in self.widths}
        sign_exprs = {
            f"_{name}_sign": F.col(_index(name)) % 2 * 2 - 1 for name in self.paired
        }
        index_columns = list(slot_exprs)
        vector_columns = [f"_{name}" for name in self.widths]
        indexed_df = self.indexed(df).withColumns(
            numeric_exprs | slot_exprs | sign_exprs
        )
        # The encoder drops the last index, which is reserved for unseen values.
        encoder = OneHotEncoder(
            inputCols=index_columns, outputCols=vector_columns, dropLast=True
        ).fit(indexed_df)
        encoded_df = encoder.transform(indexed_df)
        encoded_columns = dict(zip(self.widths, vector_columns, strict=True))
        for name in self.paired:
            input_columns, encoded_columns[name] = [
                encoded_columns[name],
                f"_{name}_sign",
            ], f"_{name}_signed"
            encoded_df = Interaction(
                inputCols=input_columns, outputCol=encoded_columns[name]
            ).transform(encoded_df)
        feature_columns = [*numeric_exprs, *encoded_columns.values()]
        assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
        return assembler.transform(encoded_df).drop(
            *feature_columns, *index_columns, *sign_exprs, *vector_columns
        )

    def _slots(self, name: str) -> int:
        return (
            math.ceil(self.widths[name] / 2)
            if name in self.paired
            else self.widths[name]
        )

    def _slot(self, name: str) -> Column:
        """Return a column's slot for ``indexed`` rows. Unseen values get the last slot plus one."""
        slot = F.col(_index(name))
        if name in self.paired:
            slot = F.when(slot < self.widths[name], F.floor(slot / 2)).otherwise(
                self._slots(name)
            )
        return nominal(slot, _index(name), self._slots(name) + 1)


def nominal(index: Column, name: str, cardinality: int) -> Column:
    """Alias a column with nominal metadata so MLlib doesn't have to compute its cardinality."""
    return index.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


def _compute_mean_and_stddev(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict, dict]:
    if not columns:
        return {}, {}
    means, stddevs = df.agg(
        F.struct(*(F.avg(name).alias(name) for name in columns)),
        F.struct(*(F.stddev_pop(name).alias(name) for name in columns)),
    ).first()
    return means.asDict(), stddevs.asDict()


def _find_bin_index(
    value: Column, edges: Sequence[float], first_bin: int = 1
) -> Column:
    """Return ``first_bin`` plus the count of sorted ``edges`` below ``value``, by binary search."""
    if not edges:
        return F.lit(float(first_bin))
    middle = len(edges) // 2
    lower = _find_bin_index(value, edges[:middle], first_bin)
    upper = _find_bin_index(value, edges[middle + 1 :], first_bin + middle + 1)
    return F.when(value <= edges[middle], lower).otherwise(upper)


def _index(name: str) -> str:
    return f"_{name}_index"


def _index_categories(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], DataFrame]:
    """Index distinct values with a distributed sort. Collects one row per partition and column."""
    if not columns:
        return {}, summary_frame(df.sparkSession, [], _CATEGORY_DDL)
    distinct_df = df.unpivot([], list(columns), "name", "value").distinct()
    id_exprs = {
        "place": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
    }
    sorted_df = materialize(
        distinct_df.orderBy("name", F.asc_nulls_last("value")).withColumns(id_exprs)
    )
    cardinalities = dict.fromkeys(columns, 0)
    offsets = {}
    partition_stats = (
        sorted_df.groupBy("name", "task").agg(F.min("place"), F.count("*")).collect()
    )
    for name, partition_id, min_id, row_count in sorted(partition_stats):
        offsets[f"{partition_id}:{name}"] = cardinalities[name] - min_id
        cardinalities[name] += row_count
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string, long>")
    index = F.col("place") + offset_map[F.concat_ws(":", "task", "name")]
    return cardinalities, sorted_df.select(
        "name", "value", index.cast("int").alias("index")
    )
