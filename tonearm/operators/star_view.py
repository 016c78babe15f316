"""Build denormalized views from a declarative list of tables and join conditions."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.joins import FactJoiner

_EQUI_JOIN_PATTERN = re.compile(r"\s*(\w+\.\w+)\s*=\s*(\w+\.\w+)\s*")


@dataclass(frozen=True)
class JoinSpec:
    """One table in a view, with its output columns and join condition.

    ``table`` is a DataFrame or a catalog table name; the first spec may also use a ``FactJoiner``.
    ``columns`` and ``condition`` are SQL expressions that may reference this spec's ``alias`` and
    those of earlier specs. A list of conditions is combined with AND.
    """

    table: DataFrame | FactJoiner | str
    alias: str
    columns: Sequence[str]
    condition: str | Sequence[str] | None = None

    @property
    def conditions(self) -> Sequence[str]:
        return (
            [self.condition]
            if isinstance(self.condition, str)
            else self.condition or []
        )


def build_star_view(spark: SparkSession, specs: Sequence[JoinSpec]) -> DataFrame:
    """Left-join each subsequent table to the first and select their columns in spec order.

    Joins with an equi-join condition such as ``play.user_id = usr.user_id``, alone or in a list,
    salt their hot keys. Other joins rely on AQE to handle skew.
    """
    _validate_specs(specs)
    base_spec, *dim_specs = specs
    sql_text = " ".join(
        expression for spec in specs for expression in (*spec.columns, *spec.conditions)
    )
    view = (
        base_spec.table
        if isinstance(base_spec.table, FactJoiner)
        else FactJoiner.of(_rows(spark, base_spec))
    )
    view = view.transform(
        lambda df: _prune_unreferenced_columns(df, sql_text).alias(base_spec.alias)
    )
    for spec in dim_specs:
        view = _apply_join(
            view,
            _prune_unreferenced_columns(_rows(spark, spec), sql_text).alias(spec.alias),
            spec,
        )
    return view.rows.selectExpr(
        *(expression for spec in specs for expression in spec.columns)
    )


def _apply_join(view: FactJoiner, dim_df: DataFrame, spec: JoinSpec) -> FactJoiner:
    condition = reduce(and_, map(F.expr, spec.conditions))
    key_pairs = list(_extract_join_keys(spec))
    if not key_pairs:
        return view.transform(lambda df: df.join(dim_df, condition, "left"))
    fact_keys, dim_keys = zip(*key_pairs, strict=True)
    return view.join(dim_df, condition, fact_keys, dim_keys)


def _extract_join_keys(spec: JoinSpec) -> Iterator[tuple[Column, Column]]:
    """Yield equi-join key pairs as (earlier table's column, this table's column)."""
    for match in filter(None, map(_EQUI_JOIN_PATTERN.fullmatch, spec.conditions)):
        keys_by_side = {
            name.lower().startswith(f"{spec.alias.lower()}."): F.expr(name)
            for name in match.groups()
        }
        if len(keys_by_side) == 2:
            yield keys_by_side[False], keys_by_side[True]


def _rows(spark: SparkSession, spec: JoinSpec) -> DataFrame:
    return spark.table(spec.table) if isinstance(spec.table, str) else spec.table


def _prune_unreferenced_columns(df: DataFrame, sql_text: str) -> DataFrame:
    """Drop columns that ``sql_text`` cannot reference so they don't inflate the size estimate."""
    if "*" in sql_text or "`" in sql_text:
        return df
    return df.drop(
        *(name for name in df.columns if name.lower() not in sql_text.lower())
    )


def _validate_specs(specs: Sequence[JoinSpec]) -> None:
    if not specs or specs[0].condition:
        raise ValueError(
            "a view starts with its base table, which has no join condition"
        )
    if len({spec.alias.lower() for spec in specs}) < len(specs):
        raise ValueError("every entry of a view needs an alias of its own")
    for spec in specs[1:]:
        if not spec.condition:
            raise ValueError(f"{spec.alias} needs a join condition")
