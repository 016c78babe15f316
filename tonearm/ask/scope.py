"""Run user-supplied SQL against an allowlist of tables."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tonearm.functions.names import validate_identifier
from tonearm.star import ARTISTS, PLAYS, TRACKS, Star

EXPOSED_TABLES = {"fact_streams": PLAYS, "dim_tracks": TRACKS, "dim_artists": ARTISTS}

# Built-in functions that call arbitrary Java methods.
_REFLECTION_FUNCTIONS = {"java_method", "reflect", "try_reflect"}

# Plan nodes that run an external program or resolve their target only at runtime.
_DISALLOWED_NODES = {
    "ScriptTransformation": "TRANSFORM",
    "PlanWithUnresolvedIdentifier": "IDENTIFIER()",
    "ExpressionWithUnresolvedIdentifier": "IDENTIFIER()",
}


class RefusedStatement(Exception):
    """Raised when a statement is not a single query over the exposed tables."""


class SqlScope:
    """A set of named tables that SQL queries are allowed to read.

    Each statement is parsed by Spark and validated before name resolution, so a rejected
    statement never accesses the catalog or any file. Tables are bound for that statement only.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        if not tables:
            raise ValueError("expose at least one table")
        self._spark = spark
        self._tables = {
            validate_identifier(name).lower(): df for name, df in tables.items()
        }

    def describe(self) -> str:
        """Return one line per table listing its column names and types."""
        lines = []
        for name, df in self._tables.items():
            columns = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
            lines.append(f"{name}({columns})")
        return "\n".join(lines)

    def run(self, statement: str) -> DataFrame:
        """Run ``statement``, raising ``RefusedStatement`` if it fails validation."""
        statement = re.sub(r"[\s;]+\Z", "", statement).strip()
        if "${" in statement:
            # Spark would substitute config values and environment variables, even inside quotes.
            raise RefusedStatement("variables such as ${...} are not allowed")
        parser = self._spark._jsparkSession.sessionState().sqlParser()
        try:
            plan = parser.parseQuery(statement)
        except ParseException as error:
            raise RefusedStatement(
                f"not a single read-only query: {error.getMessage()}"
            ) from None
        self._check(plan, frozenset(self._tables))

        ctes = ", ".join(f"{name} AS (TABLE {{table_{name}}})" for name in self._tables)
        escaped = statement.replace("{", "{{").replace("}", "}}")
        table_dfs = {f"table_{name}": df for name, df in self._tables.items()}
        return self._spark.sql(f"WITH {ctes} (\n{escaped} \n)", **table_dfs)

    def _check(self, node: JavaObject, visible_tables: frozenset[str]) -> None:
        node_type = node.getClass().getSimpleName()
        if node_type in _DISALLOWED_NODES:
            raise RefusedStatement(f"{_DISALLOWED_NODES[node_type]} is not allowed")
        if node_type == "UnresolvedWith":
            self._check_with(node, visible_tables)
            return
        if node_type == "UnresolvedRelation":
            _require_allowed_name(node.multipartIdentifier(), visible_tables, "table")
        elif node_type == "UnresolvedFunction":
            _require_allowed_name(node.nameParts(), self._functions, "function")
        elif node_type == "UnresolvedTableValuedFunction":
            _require_allowed_name(node.name(), self._functions, "function")
        elif node_type == "UnresolvedGenerator":
            _require_allowed_name(node.name().nameParts(), self._functions, "function")
        if node_type not in ("UnresolvedAttribute", "Literal"):
            for child in self._parts(node):
                self._check(child, visible_tables)

    def _check_with(self, node: JavaObject, visible_tables: frozenset[str]) -> None:
        """Validate a WITH clause. A CTE is visible only after its definition, unless recursive."""
        for cte in self._parts(node.cteRelations()):
            visible_with_cte = visible_tables | {cte._1().lower()}
            self._check(
                cte._2(), visible_with_cte if node.allowRecursion() else visible_tables
            )
            visible_tables = visible_with_cte
        self._check(node.child(), visible_tables)

    def _parts(self, node: JavaObject) -> Iterator[JavaObject]:
        """Yield every field or element of a plan node, since any of them may contain a subquery."""
        iterable_class, product_class = self._containers
        if iterable_class.isInstance(node):
            children = node.iterator()
        elif product_class.isInstance(node):
            children = node.productIterator()
        else:
            return
        while children.hasNext():
            if isinstance(child := children.next(), JavaObject):
                yield child

    @cached_property
    def _containers(self) -> tuple[JavaObject, JavaObject]:
        for_name = self._spark._jvm.java.lang.Class.forName
        return for_name("scala.collection.Iterable"), for_name("scala.Product")

    @cached_property
    def _functions(self) -> frozenset[str]:
        builtin_functions = self._spark.sql("SHOW SYSTEM FUNCTIONS").collect()
        return (
            frozenset(row.function for row in builtin_functions) - _REFLECTION_FUNCTIONS
        )


def _require_allowed_name(
    name_parts: JavaObject, allowed: frozenset[str], kind: str
) -> None:
    name = name_parts.mkString(".")
    if name_parts.size() > 1 or name.lower() not in allowed:
        raise RefusedStatement(f"{kind} {name} is not exposed")


def build_gold_scope(
    star: Star, table_names: Sequence[str] = tuple(EXPOSED_TABLES)
) -> SqlScope:
    """Build a scope over the current plays, tracks and artists, limited to ``table_names``."""
    tables = {name: EXPOSED_TABLES[name] for name in table_names}
    return SqlScope(
        star.spark, {n: star.current(t, *t.columns[1:]) for n, t in tables.items()}
    )
