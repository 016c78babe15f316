"""Named data quality rules. A rule fails when it evaluates to false or null."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.names import column
from tonearm.session import run_concurrently
from tonearm.sources.append_table import AppendTable

Rules = Mapping[str, str]
"""SQL conditions by rule name."""

FAILED_RULES = "failed_rules"


def passes(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def passes_all(rules: Rules) -> Column:
    """Return a non-null boolean column that is true where every rule passes."""
    return reduce(and_, map(passes, rules.values()), F.lit(True))


def failure_counts(rules: Rules) -> list[Column]:
    """Return one aggregate per rule that counts failing rows, aliased to the rule name."""
    return [
        F.count_if(~passes(condition)).alias(name) for name, condition in rules.items()
    ]


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that fail any rule, with those rules' names comma-separated in ``failed_rules``."""
    failed_names = [
        F.when(~passes(condition), name) for name, condition in rules.items()
    ]
    return df.filter(~passes_all(rules)).withColumn(
        FAILED_RULES, F.concat_ws(",", *failed_names)
    )


def quarantine(
    df: DataFrame,
    rules: Rules,
    valid_table: AppendTable,
    quarantine_table: AppendTable,
    batch: str,
) -> tuple[int, int]:
    """Append valid rows to ``valid_table``, the rest to ``quarantine_table``; return both counts."""
    valid_count, quarantined_count = run_concurrently(
        df.sparkSession,
        lambda: valid_table.append(df.filter(passes_all(rules)), batch),
        lambda: quarantine_table.append(find_violations(df, rules), batch),
    )
    return valid_count, quarantined_count


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return pass and fail counts per rule, along with overall kept and dropped row counts."""
    counts_df = df.agg(
        F.count("*").alias("_rows"),
        F.count_if(passes_all(rules)).alias("_kept"),
        *failure_counts(rules),
    )
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule_name"),
            (F.col("_rows") - column(name)).alias("passed"),
            column(name).alias("failed"),
        )
        for name in rules
    ]
    return counts_df.select(
        F.inline(F.array(*rule_stats)),
        F.col("_kept").alias("kept_rows"),
        (F.col("_rows") - F.col("_kept")).alias("dropped_rows"),
    )
