"""Neighbours, running sums and carried values within groups of any size.

A window function gives each group to a single task. Where a group is too large for that, the order column is cut
into ranges. The window then runs within each range, and a second window over one summary row per range supplies
what the other ranges contribute. The result is the same either way::

    order = Ordering.measured(snapshots, ["table_name"], "version_no")
    order.add(snapshots, earlier=previous("snapshot_id"), position=running_sum(F.lit(1)))
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from meterhouse.functions.wallclock import seconds_between, timestamp_ntz_lit
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.limits import MAX_GROUP_ROWS
from meterhouse.sources.scratch import materialize

MAX_RANGES = 20_000

_RANGE = "_range"
_POSITION = "_position"
_CARRIED = "_carried"


@dataclass(frozen=True)
class WindowFunction:
    """A window function, in the parts that let it be computed range by range.

    Attributes:
        within: The function itself, over the given window of rows.
        summary: The aggregate that stands for one range, given the order column.
        carried: What a range needs from the others, given that summary and the window of a group's ranges.
        combine: The final value, given that of ``within`` and the carried one, which is null for a lone range.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> WindowFunction:
    """A struct of ``columns`` from the row before, null for the first. The order must have no ties."""
    value = struct(*columns)
    return WindowFunction(
        within=lag(value).over,
        summary=lambda order: max_by(value, order),
        carried=lambda summary, ranges: lag(summary).over(ranges),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> WindowFunction:
    """A struct of ``columns`` from the row after, null for the last. The order must have no ties."""
    value = struct(*columns)
    return WindowFunction(
        within=lead(value).over,
        summary=lambda order: min_by(value, order),
        carried=lambda summary, ranges: lead(summary).over(ranges),
        combine=coalesce,
    )


def running_sum(term: Column) -> WindowFunction:
    """The sum of a non-null term over the rows up to and including this one."""
    return WindowFunction(
        within=F.sum(term).over,
        summary=lambda _order: F.sum(term),
        carried=lambda summary, ranges: F.sum(summary).over(_preceding_frame(ranges)),
        combine=lambda own, earlier: own + zeroifnull(earlier),
    )


def last_non_null(value: Column) -> WindowFunction:
    """The last non-null ``value`` up to this row, counting the rows that tie with it."""
    return WindowFunction(
        within=last(value, ignorenulls=True).over,
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        carried=lambda summary, ranges: last(summary, ignorenulls=True).over(
            _preceding_frame(ranges)
        ),
        combine=coalesce,
    )


def group_size() -> WindowFunction:
    """The number of rows in the whole group."""
    return WindowFunction(
        within=lambda rows: count("*").over(_unbounded_frame(rows)),
        summary=lambda _order: count("*"),
        carried=lambda summary, ranges: F.sum(summary).over(_unbounded_frame(ranges)),
        combine=lambda own, total: coalesce(total, own),
    )


@dataclass(frozen=True)
class Ordering:
    """The order of rows within their groups.

    Attributes:
        keys: The columns that form the groups.
        column: A column of numbers or wall-clock times that is never null.
        cuts: Where to cut that column into ranges; nowhere if all groups are small.
    """

    keys: Sequence[str]
    column: str
    cuts: tuple[float, ...] = ()

    @classmethod
    def measured(cls, rows: DataFrame, keys: Sequence[str], column: str) -> Ordering:
        """Count the groups of ``rows``, and cut at quantiles of those above ``MAX_GROUP_ROWS``."""
        limit = MAX_GROUP_ROWS.of(rows.sparkSession)
        large_groups = rows.groupBy(*keys).count().filter(col("count") > limit)
        large_rows = large_groups.agg(F.sum("count")).first()[0]
        if not large_rows:
            return cls(keys, column)
        ranges = min(math.ceil(2 * large_rows / limit), MAX_RANGES)
        members = lookup_join(rows, large_groups, keys, "left_semi", nulls_match=True)
        fractions = [step / ranges for step in range(1, ranges)]
        cuts = _with_position(members, column).approxQuantile(
            _POSITION, fractions, 0.25 / ranges
        )
        return cls(keys, column, tuple(sorted(set(cuts))))

    def add(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column to ``rows`` for each named function."""
        if not self.cuts:
            return self._add_within(rows, self.keys, functions)
        cutter = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=_POSITION,
            outputCol=_RANGE,
        )
        ranged = materialize(
            cutter.transform(_with_position(rows, self.column)).drop(_POSITION)
        )
        range_key = [*self.keys, _RANGE]
        partial = self._add_within(ranged, range_key, functions)
        final = {
            name: function.combine(col(name), col(_CARRIED)[name])
            for name, function in functions.items()
        }
        joined = lookup_join(
            partial, self._carried(ranged, functions), range_key, nulls_match=True
        )
        return joined.withColumns(final).drop(_RANGE, _CARRIED)

    def _add_within(
        self, rows: DataFrame, keys: Sequence[str], functions: dict[str, WindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(self.column)
        return rows.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )

    def _carried(
        self, ranged: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """What each function needs from the other ranges, for each range of the groups that have several."""
        ranges = Window.partitionBy(*self.keys).orderBy(_RANGE)
        summaries = (
            function.summary(col(self.column)).alias(name)
            for name, function in functions.items()
        )
        carried = (
            function.carried(col(name), ranges).alias(name)
            for name, function in functions.items()
        )
        return materialize(
            ranged.groupBy(*self.keys, _RANGE)
            .agg(*summaries)
            .withColumn("_ranges", count("*").over(_unbounded_frame(ranges)))
            .filter("_ranges > 1")
            .select(*self.keys, _RANGE, struct(*carried).alias(_CARRIED))
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_position(rows: DataFrame, column: str) -> DataFrame:
    position = col(column)
    if dict(rows.dtypes)[column] == "timestamp_ntz":
        position = seconds_between(timestamp_ntz_lit(date(1970, 1, 1)), position)
    return rows.withColumn(_POSITION, position.cast("double"))
