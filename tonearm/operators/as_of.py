"""Point-in-time joins between events and SCD Type 2 dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.names import column, quoted
from tonearm.operators.joins import FactJoiner
from tonearm.operators.skew import HotKeys
from tonearm.operators.timeline import Timeline
from tonearm.operators.versions import END_DATE, START_DATE
from tonearm.session import fits_broadcast, materialize
from tonearm.settings import SHORT_HISTORY_VERSIONS

# An event with the same timestamp as a change sorts after it, so it matches the new version.
_TIMELINE_ORDER_COLUMNS = ("_moment", "_asked")


class VersionLookup:
    """An SCD Type 2 dimension prepared for point-in-time joins on ``key`` and event ``time``.

    Joining on the key and filtering by validity period compares each event with every version of
    its key. That is cheapest for short histories but quadratic for long ones, so a job first finds
    the keys with long histories. For those keys, event timestamps are sorted together with the
    versions, and each event then joins to exactly one row on key and timestamp.
    The constructor reads ``events`` only if such keys exist. If the events lack the join key, the
    ``via`` lookup supplies it.
    """

    def __init__(
        self,
        versions_df: DataFrame,
        key: str,
        events: FactJoiner,
        time: str,
        via: VersionLookup | None = None,
    ):
        self._key, self._time = key, time
        self._attributes = [
            quoted(n)
            for n in versions_df.columns
            if n not in (key, START_DATE, END_DATE)
        ]
        self._long_keys = _find_long_history_keys(versions_df, key)
        if self._long_keys is None:
            self._candidates = self._as_periods(versions_df)
        else:
            events = via.attach(events) if via else events
            self._candidates = self._pin_long_histories(
                materialize(versions_df), events
            )

    def is_broadcast(self) -> bool:
        """Return whether the versions can be broadcast, which avoids shuffling the events."""
        return fits_broadcast(self._candidates)

    def attach(self, events: FactJoiner) -> FactJoiner:
        """Add the attributes of the version valid at each event's time, or nulls if there is none.

        ``events`` must be a subset of the events the lookup was built for.
        """
        key = column(self._key)
        event_time = column(self._time)
        output_cols = [*map(quoted, events.rows.columns), *self._attributes]
        in_period = (F.col("_from") <= event_time) & (
            F.col("_until").isNull() | (event_time < F.col("_until"))
        )
        join_condition = (key == F.col("_key")) & in_period
        if self._long_keys is None:
            joined = events.join(
                self._candidates, join_condition, [key], [F.col("_key")]
            )
        else:
            lookup_time = F.when(F.col("_long"), event_time)
            resolved_time = F.col("_moment")
            joined = self._flagged(events).join(
                self._candidates,
                join_condition & lookup_time.eqNullSafe(resolved_time),
                own_keys=[key, lookup_time],
                its_keys=[F.col("_key"), resolved_time],
            )
        return joined.transform(lambda df: df.select(*output_cols))

    def _flagged(self, joiner: FactJoiner) -> FactJoiner:
        return joiner.lookup(self._long_keys, self._key)

    def _as_periods(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.select(
            column(self._key).alias("_key"),
            F.col(START_DATE).alias("_from"),
            F.col(END_DATE).alias("_until"),
            *self._attributes,
        )

    def _pin_long_histories(
        self, versions_df: DataFrame, events: FactJoiner
    ) -> DataFrame:
        """Return validity periods, with long histories resolved to one row per key and event time."""
        versions_df = self._flagged(FactJoiner.of(versions_df)).rows
        changes_df = self._as_periods(versions_df.filter("_long")).select(
            "_key",
            F.col("_from").alias("_moment"),
            F.lit(False).alias("_asked"),
            F.struct("_from", "_until", *self._attributes).alias("_version"),
        )
        event_times_df = (
            self._flagged(events)
            .rows.filter(F.col("_long") & column(self._time).isNotNull())
            .select(
                column(self._key).alias("_key"), column(self._time).alias("_moment")
            )
            .distinct()
            .withColumn("_asked", F.lit(True))
        )
        timeline_df = materialize(
            changes_df.unionByName(event_times_df, allowMissingColumns=True)
        )
        resolved_df = (
            Timeline.slicing(
                HotKeys.find(timeline_df, ["_key"]),
                timeline_df,
                ["_key"],
                _TIMELINE_ORDER_COLUMNS,
            )
            .with_previous("_valid", F.col("_version"))
            .rows()
            .filter("_asked")
            .select("_key", "_moment", "_valid.*")
        )
        short_history_df = self._as_periods(versions_df.filter("_long IS NULL"))
        return materialize(
            resolved_df.unionByName(short_history_df, allowMissingColumns=True)
        )


def _find_long_history_keys(versions_df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys with long histories, flagged with ``_long``, or None if there are none."""
    threshold = SHORT_HISTORY_VERSIONS.value(versions_df.sparkSession)
    keys_df = (
        versions_df.groupBy(quoted(key))
        .agg((F.count("*") > threshold).alias("_long"))
        .filter("_long")
    )
    return None if keys_df.isEmpty() else materialize(keys_df)
