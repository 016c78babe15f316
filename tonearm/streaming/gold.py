"""Silver to gold: validate changes and merge them into keyed tables."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tonearm.functions.names import quoted
from tonearm.lake import Lake
from tonearm.operators.expectations import Rules, failure_counts, passes, passes_all
from tonearm.operators.frames import union_with_label
from tonearm.operators.merge import merge_history, merge_latest
from tonearm.operators.skew import SkewSample
from tonearm.operators.versions import END_DATE, all_not_null
from tonearm.session import parallel_map, fits_size_limit
from tonearm.settings import SKEW_CHECK_BYTES
from tonearm.sources.versioned_table import MicroBatch, Version
from tonearm.streaming.job import StreamJob


class ScdType(IntEnum):
    """Slowly changing dimension (SCD) type of a gold table."""

    LATEST_ONLY = 1
    ALL_VERSIONS = 2


@dataclass(frozen=True)
class GoldSpec:
    """A gold table definition. ``staging`` names its silver source and falls back to ``name``."""

    name: str
    keys: tuple[str, ...]
    sequence: str
    history_type: ScdType
    expectations: Rules = field(default_factory=dict)
    staging: str | None = None


class GoldJob(StreamJob):
    """Merges each batch of a staging stream into a gold table.

    Rows that fail an expectation or have a null key are dropped, and rows with a null sequence
    value are rejected. Batch counts and running totals are committed with the data, in the
    version's notes, so a restart cannot double-count rows.
    """

    def __init__(self, lake: Lake, spec: GoldSpec):
        self.lake = lake
        self.spec = spec
        self.table = lake.gold(spec.name)
        staging = lake.silver(spec.staging or spec.name)
        super().__init__(f"gold_{spec.name}", self.table.folder, staging.folder)

    def run(self) -> None:
        super().run()
        # If this run had no new data, an existing table may still be missing from the catalog.
        is_registered = self.spark.catalog.tableExists(
            self.lake.gold_name(self.spec.name)
        )
        if not is_registered and self.table.version().number:
            self.lake.register_gold(self.spec.name)

    def write_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        self.apply(df, batch)
        self.lake.register_gold(self.spec.name)

    def apply(self, df: DataFrame, batch: MicroBatch) -> Version:
        """Merge ``df`` unless the batch was already applied, and return the current version."""
        spec = self.spec
        base_version = self.table.version()
        if base_version.has_applied(batch):
            return base_version
        is_valid = passes_all(spec.expectations) & all_not_null(*spec.keys)
        counts, probe = _compute_counts_and_probe(df, is_valid, spec)
        totals = Counter(base_version.notes.get("totals"))
        totals.update(counts)
        metadata = {"batch": counts, "totals": totals}
        merge_fn = (
            merge_history if spec.history_type is ScdType.ALL_VERSIONS else merge_latest
        )
        changes = self.prepare(df.filter(is_valid))
        return merge_fn(
            base_version, changes, spec.keys, spec.sequence, batch, metadata, probe
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        """Transform a batch of valid changes before merging. The default is a no-op."""
        return changes


def _compute_counts_and_probe(
    df: DataFrame, is_valid: Column, spec: GoldSpec
) -> tuple[dict, SkewSample | None]:
    """Return batch counts and a skew sample of the merge keys (``None`` if ``df`` fits one task).

    Both come from a single pass. Rows are counted in the final stage, where Spark counts a retried
    task only once.
    """
    rules = {f"failed_{name}": rule for name, rule in spec.expectations.items()}
    keys = list(map(quoted, spec.keys))
    # Rules may contain subqueries, which Spark evaluates in a projection but not in an observation.
    flagged_df = df.select(
        *keys,
        is_valid.alias("_valid"),
        all_not_null(spec.sequence).alias("_timed"),
        *(passes(rule).alias(name) for name, rule in rules.items()),
    )
    count_exprs = [
        F.count("*").alias("rows_read"),
        F.count_if(~F.col("_valid")).alias("dropped"),
        F.count_if(F.col("_valid") & ~F.col("_timed")).alias("rejected"),
        *failure_counts({name: quoted(name) for name in rules}),
    ]
    if fits_size_limit(df, SKEW_CHECK_BYTES):
        return flagged_df.agg(*count_exprs).first().asDict(), None
    observation = Observation()
    probe = SkewSample.of(flagged_df.observe(observation, *count_exprs)).stored()
    return observation.get, replace(
        probe, rows=probe.rows.filter("_valid AND _timed").select(*keys)
    )


def refresh_gold(lake: Lake, specs: Sequence[GoldSpec]) -> None:
    """Refresh gold tables in parallel."""
    parallel_map(lake.spark, lambda spec: GoldJob(lake, spec).run(), specs)


def compact_gold(lake: Lake, specs: Sequence[GoldSpec]) -> None:
    """Compact incrementally updated gold tables. No stream may merge into them concurrently."""

    def compact(spec: GoldSpec) -> None:
        if lake.gold(spec.name).version().compact([*spec.keys, spec.sequence]).number:
            lake.register_gold(spec.name)

    parallel_map(lake.spark, compact, specs)


def row_accounts(lake: Lake, specs: Sequence[GoldSpec]) -> DataFrame:
    """Return a cumulative row count reconciliation for each gold table.

    Every row read is counted as dropped, rejected, stored or absorbed (duplicate or superseded).
    """
    metrics = {
        spec.name: _aggregate_batch_metrics(lake.gold(spec.name).version())
        for spec in specs
    }
    return union_with_label("table_name", metrics)


def _aggregate_batch_metrics(version: Version) -> DataFrame:
    totals = Counter(version.notes.get("totals"))
    df = version.read()
    rows_read, dropped, rejected = (
        F.lit(totals[name]).cast("long")
        for name in ("rows_read", "dropped", "rejected")
    )
    is_current = F.col(END_DATE).isNull() if END_DATE in df.columns else F.lit(True)
    return df.agg(
        rows_read.alias("rows_read"),
        dropped.alias("dropped"),
        rejected.alias("rejected"),
        (rows_read - dropped - rejected - F.count("*")).alias("rows_absorbed"),
        F.count("*").alias("rows_stored"),
        F.count_if(is_current).alias("current_rows"),
    )
