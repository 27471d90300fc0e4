"""Table partition layouts. Partition columns are hidden from readers and writers."""

from collections.abc import Mapping, Set
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from meterhouse.functions.wallclock import day_of, month_of

# Maximum number of partitions a task writes concurrently. Above this limit, it sorts the remaining rows first.
MAX_OPEN_FILES = 16

# Optional flag column on rows written to a table; it is not persisted. It marks stray rows: the few that fall outside
# the write's main partitions and would otherwise produce a small file per task and partition.
STRAY_FLAG = "_is_stray"


@dataclass(frozen=True)
class Layout:
    """A partition spec: by month or day of a timestamp column, or by value of a low-cardinality column.

    A partition's name is its start date or value as a string. Nulls and empty strings go to the ``None`` partition.
    """

    column: str
    grain: Literal["month", "day", "value"]

    def __post_init__(self):
        if self.grain not in ("month", "day", "value"):
            raise ValueError(f"Unknown partition grain {self.grain!r}")

    @property
    def label(self) -> str:
        """The partition column name used in directory paths."""
        return f"{self.column}_{self.grain}"

    @property
    def by_time(self) -> bool:
        """Whether the partitioning is time-based."""
        return self.grain != "value"

    def partition(self) -> Column:
        """Return an expression for a row's partition value."""
        source_col = col(self.column)
        if self.by_time:
            return month_of(source_col) if self.grain == "month" else day_of(source_col)
        return nullif(source_col.cast("string"), lit(""))

    def row_counts(self, df: DataFrame) -> dict[str | None, int]:
        """Count the rows of ``df`` by partition name."""
        counts_df = df.groupBy(self.partition().alias("name")).count()
        return dict(counts_df.selectExpr("CAST(name AS string)", "count").collect())

    def within(self, partitions: Set[str | None]) -> Column:
        """Return a predicate matching rows in the given partitions. It never evaluates to null."""
        values = sorted(partitions - {None})
        if self.by_time:
            partition_col, values = self.partition(), [
                lit(value).cast("date") for value in values
            ]
        else:
            # Filter on the source column so the scan can skip row groups using their statistics.
            partition_col = col(self.column).cast("string")
        is_match = partition_col.isNotNull() & partition_col.isin(values)
        return is_match | self.partition().isNull() if None in partitions else is_match

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition value to reduce the number of output files.

        Large partitions are split across multiple tasks according to their size.
        """
        return (
            df.withColumn(self.label, self.partition())
            .hint("rebalance", self.label)
            .drop(self.label)
        )

    def overlaps(self, partition: str | None, start: datetime, end: datetime) -> bool:
        """Return whether a time partition overlaps the half-open interval ``[start, end)``."""
        first_day = (
            start.date().replace(day=1) if self.grain == "month" else start.date()
        )
        last_day = (end - timedelta(microseconds=1)).date()
        return (
            partition is not None
            and first_day.isoformat() <= partition <= last_day.isoformat()
        )


def find_large_partitions(partition_sizes: Mapping[str | None, int]) -> set[str | None]:
    """Return the partitions large enough to justify one file per task. Sizes may be in rows or bytes."""
    total_size = sum(partition_sizes.values())
    return {
        name
        for name, size in partition_sizes.items()
        if size * MAX_OPEN_FILES > total_size
    }
