"""Snapshot lineage. Rollbacks branch the history, so it forms a tree rather than a linear chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from meterhouse.catalog.commits import TABLE
from meterhouse.operators.ancestry import trace_ancestry
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import (
    Ordering,
    lead_struct,
    last_non_null,
    lag_struct,
    running_sum,
)
from meterhouse.sources.scratch import materialize


def compute_lineage(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's ``root_id`` and ``depth``, and whether it is the current snapshot or an ancestor of it.

    A snapshot with no parent in the same table is a root. Root and depth are null if the ancestry leads into a cycle.

    Nearly every snapshot's parent is the previous version. A window function identifies these consecutive runs, so
    only the few edges between runs need to be traversed with iterative joins.
    """
    run_members = materialize(_assign_runs(snapshots))
    parents = run_members.selectExpr(
        *TABLE, "snapshot_id AS parent_id", "run AS parent", "place AS parent_place"
    )
    edges = materialize(
        lookup_join(
            run_members.filter("place = 0"), parents, [*TABLE, "parent_id"]
        ).select("run", "parent", "parent_place")
    )
    heads = run_members.filter("is_current").select("run", "place")
    runs = trace_ancestry(
        edges.join(heads, "run", "left").selectExpr(
            "run AS node",
            "parent",
            "parent_place + 1 AS steps",
            "place IS NOT NULL AS marked",
        )
    ).withColumnRenamed("node", "run")

    # The current snapshot's ancestry enters a run at some offset and includes all of the run up to that offset.
    branch_points = edges.join(runs.filter("marked"), "run").selectExpr(
        "parent AS run", "parent_place AS place"
    )
    ancestor_bounds = (
        branch_points.unionByName(heads)
        .groupBy("run")
        .agg(F.max("place").alias("covered_through"))
    )
    return lookup_join(
        run_members, runs.join(ancestor_bounds, "run", "left"), ["run"]
    ).selectExpr(
        "snapshot_id",
        "table_name",
        "version_no",
        "root AS root_id",
        "depth + place AS depth",
        "(place <= covered_through) IS TRUE AS is_current_ancestor",
    )


def _assign_runs(snapshots: DataFrame) -> DataFrame:
    """Assign each snapshot a ``run`` (the run's first snapshot ID) and a ``place`` (its zero-based offset in it)."""
    order = Ordering.measured(snapshots, TABLE, "version_no")
    columns = ["snapshot_id", *TABLE, "version_no", "parent_id"]
    neighbours = {
        "earlier": lag_struct("snapshot_id"),
        "later": lead_struct("snapshot_id"),
    }
    ranked = order.add(
        snapshots.select(*columns), position=running_sum(lit(1)), **neighbours
    )
    run_start = expr(
        "if(parent_id = earlier.snapshot_id, NULL, struct(snapshot_id, position))"
    )
    return order.add(ranked, start=last_non_null(run_start)).selectExpr(
        *columns,
        "start.snapshot_id AS run",
        "position - start.position AS place",
        "later IS NULL AS is_current"
    )
