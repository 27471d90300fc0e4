"""Commit history for all tables in a data lake, and the live file sets derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from meterhouse.operators.ordering import Ordering, lag_struct, running_sum

TABLE = ["table_name"]
TABLE_FILE = ["table_name", "file_path"]


@dataclass(frozen=True)
class CommitLog:
    """Table snapshots and the files each one added or removed.

    A file is live in a snapshot if its latest log entry for that table, as of that version, is an ``add``. That entry
    holds its metadata. Entries without a snapshot come from failed commits and are ignored. Commits are ordered by
    ``version_no`` only, since commit timestamps can be tied or out of order.

    Attributes:
        snapshots: ``snapshot_id``, ``table_name``, ``version_no``, ``parent_id``, ``committed_at``, ``operation``
            and ``tags``.
        file_log: ``snapshot_id``, ``file_path``, ``file_action``, ``partition_month``, ``record_count``,
            ``file_size``, ``min_pickup`` and ``max_pickup``, with one row per snapshot and path.
    """

    snapshots: DataFrame
    file_log: DataFrame

    @cached_property
    def order(self) -> Ordering:
        """The ordering of each table's snapshots by version."""
        return Ordering.measured(self.snapshots, TABLE, "version_no")

    @cached_property
    def file_order(self) -> Ordering:
        """The ordering of each file's log entries. Skew is only possible in tables with very many commits."""
        if not self.order.cuts:
            return Ordering(TABLE_FILE, "version_no")
        return Ordering.measured(self.events(), TABLE_FILE, "version_no")

    def events(self, snapshots: DataFrame | None = None) -> DataFrame:
        """Return the committed log entries joined to ``snapshots``, with an ``is_add`` flag."""
        log = self.file_log.withColumn("is_add", col("file_action") == "add")
        return log.join(
            self.snapshots if snapshots is None else snapshots, "snapshot_id"
        )

    def last_events(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return ``is_add`` and ``columns`` from the latest log entry for each table and file."""
        latest_values = (
            max_by(name, "version_no").alias(name) for name in ("is_add", *columns)
        )
        return self.events().groupBy(*TABLE_FILE).agg(*latest_values)

    def current_files(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the live files in each table's latest version, with the requested log ``columns``."""
        return self.last_events(columns).filter("is_add").drop("is_add")

    def totals(self) -> DataFrame:
        """Return each snapshot with its table size metrics and their deltas.

        The metrics are ``live_files``, ``live_bytes`` and ``live_records``, plus ``retained_files`` and
        ``retained_bytes``, which cover all paths ever added. Each has a ``<metric>_change`` delta from the previous
        version, and ``added_files`` counts the paths that became live. Metrics are running sums of the deltas, which
        avoids enumerating each snapshot's files.
        """
        events = self.events().select(
            "snapshot_id",
            *TABLE_FILE,
            "version_no",
            "is_add",
            "file_size",
            "record_count",
        )
        prev_event = lag_struct("is_add", "file_size", "record_count")
        add_count = running_sum(col("is_add").cast("int"))
        events = self.file_order.add(events, earlier=prev_event, adds=add_count)
        delta_exprs = {
            "live_files": "if(is_add, 1, 0) - if(earlier.is_add, 1, 0)",
            "live_bytes": "if(is_add, file_size, 0) - if(earlier.is_add, earlier.file_size, 0)",
            "live_records": "if(is_add, record_count, 0) - if(earlier.is_add, earlier.record_count, 0)",
            "retained_files": "if(is_add AND adds = 1, 1, 0)",
            "retained_bytes": "if(is_add AND adds = 1, file_size, 0)",
        }
        deltas = events.groupBy("snapshot_id").agg(
            expr("count_if(is_add AND earlier.is_add IS NOT TRUE) AS added_files"),
            *(
                expr(f"sum({delta_expr}) AS {metric}_change")
                for metric, delta_expr in delta_exprs.items()
            ),
        )
        commits = self.snapshots.join(deltas, "snapshot_id", "left").fillna(
            0, deltas.columns[1:]
        )
        return self.order.add(
            commits,
            **{metric: running_sum(col(f"{metric}_change")) for metric in delta_exprs},
        )
