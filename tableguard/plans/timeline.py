"""Skew-resistant ordered windows and as-of joins.

``Window.partitionBy(key).orderBy(time)`` processes a key's entire history in one task. A :class:`Timeline` instead
partitions each key's rows into short time slots. Slots are windowed independently, and state is carried between them
by a second window over one pre-aggregated row per slot. A task therefore processes either ten seconds of a key's data
or at most 3.2 million narrow rows per year of the key's history.

Each measure defines three steps: ``summary`` aggregates a slot into one value, ``carry`` combines the summaries of the
preceding slots in sort order, and ``result`` combines the carried value with a window over the row's own slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tableguard.functions.times import time_bucket

SLOT_WIDTH = timedelta(seconds=10)
_GROUP_HASH, _SLOT = "_group_hash", "_slot"


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Cumulative sum of ``value`` through the current row. ``whole_instant`` includes all rows with its timestamp."""

    value: Column
    whole_instant: bool = False

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, key_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            key_window.orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(
        self, carry: Column, slot_window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        running_window = slot_window.orderBy(
            *(order_by[:1] if self.whole_instant else order_by)
        )
        return F.sum(self.value).over(running_window) + coalesce(carry, lit(0))


@dataclass(frozen=True, eq=False)
class NearestNonNull:
    """Nearest non-null ``value`` strictly before the current row, or strictly after it if ``later`` is set."""

    value: Column
    later: bool = False

    def summary(self, order_by: Sequence[str]) -> Column:
        agg_func = min_by if self.later else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def carry(self, summary: Column, key_window: WindowSpec) -> Column:
        return self._last_passed(summary, key_window, [_SLOT])

    def result(
        self, carry: Column, slot_window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        return coalesce(self._last_passed(self.value, slot_window, order_by), carry)

    def _last_passed(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        # Sort descending to look ahead, because Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
        ordered_window = window.orderBy(
            *(desc(name) if self.later else asc(name) for name in order_by)
        )
        return last(value, ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def position() -> RunningSum:
    """Return a measure for the 1-based row number. The timeline's ordering must have no ties."""
    return RunningSum(lit(1))


def preceding(value: Column) -> NearestNonNull:
    """Return a measure for the last non-null ``value`` before the current row."""
    return NearestNonNull(value)


def following(value: Column) -> NearestNonNull:
    """Return a measure for the first non-null ``value`` after the current row."""
    return NearestNonNull(value, later=True)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by the ``time`` column, with ``ties`` as tiebreakers.

    ``keys`` must be string columns. The key and ``time`` columns must not contain nulls.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()

    def annotate(
        self, rows: DataFrame, **measures: RunningSum | NearestNonNull
    ) -> DataFrame:
        """Add one column per measure to ``rows``."""
        order_by = [self.time, *self.ties]
        group_keys = [_GROUP_HASH, *self.keys]
        key_window = Window.partitionBy(*group_keys)
        slot_window = Window.partitionBy(*group_keys, _SLOT)
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }

        slotted = self._slotted(rows)
        carries = (
            slotted.groupBy(*group_keys, _SLOT)
            .agg(
                *(
                    measure.summary(order_by).alias(name)
                    for name, measure in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: measure.carry(col(name), key_window)
                    for name, measure in carry_measures.items()
                }
            )
            .dropna("all", subset=list(carry_measures))
        )
        results = {
            name: measure.result(col(f"_carry_{name}"), slot_window, order_by)
            for name, measure in measures.items()
        }
        return (
            slotted.join(carries, [*group_keys, _SLOT], "left")
            .withColumns(results)
            .drop(_GROUP_HASH, _SLOT, *carry_measures)
        )

    def as_of(
        self,
        rows: DataFrame,
        time_column: str,
        events: DataFrame,
        **measures: NearestNonNull,
    ) -> DataFrame:
        """As-of join ``rows`` to the values of the nearest event strictly before or strictly after ``time_column``.

        The timeline describes ``events``. All measures must use the same direction.
        """
        (is_forward,) = {measure.later for measure in measures.values()}
        probe_rows = rows.withColumns(
            {"_at": col(time_column), "_turn": lit(1 if is_forward else -1)}
        )
        event_rows = events.select(
            *self.keys,
            col(self.time).alias("_at"),
            lit(0).alias("_turn"),
            struct(*self.ties).alias("_ties"),
            *(measure.value.alias(name) for name, measure in measures.items()),
        )
        merged = Timeline(self.keys, "_at", ["_turn", "_ties"]).annotate(
            probe_rows.unionByName(event_rows, allowMissingColumns=True),
            **{name: NearestNonNull(col(name), is_forward) for name in measures},
        )
        return merged.filter(col("_turn") != 0).drop("_at", "_turn", "_ties")

    def _slotted(self, rows: DataFrame) -> DataFrame:
        """Add the time slot and a hash of the group keys, which serves as the leading sort key.

        The ``coalesce`` defaults only mark the join keys as non-nullable. Without them, the planner would push
        different null filters into the two branches that read ``rows`` and could not reuse their upstream shuffles.
        """
        keyed = rows.withColumns({name: coalesce(name, lit("")) for name in self.keys})
        slot = coalesce(time_bucket(col(self.time), SLOT_WIDTH), lit(0))
        return keyed.withColumns({_GROUP_HASH: xxhash64(*self.keys), _SLOT: slot})
