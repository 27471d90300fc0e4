"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.joins import lookup_join
from meterhouse.sources.scratch import LoopState


def trace_ancestry(nodes: DataFrame) -> DataFrame:
    """Find each node's root and depth, and mark every ancestor of a marked node.

    ``nodes`` has a unique ``node``, its ``parent`` (another node, or null for a root), ``steps`` (the weight of the
    parent edge) and ``marked``. The result has ``node``, ``root``, ``depth`` and ``marked``. Root and depth are null
    for nodes whose parent chain leads into a cycle.

    Uses pointer jumping: each iteration advances a node's ancestor pointer to that ancestor's own pointer. The distance
    doubles each time, so a chain of n edges takes about log2(n) iterations.
    """
    state = LoopState()
    pointers = state.replace(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "CAST(if(parent IS NULL, 0, steps) AS bigint) AS depth",
            "parent IS NULL AS rooted",
            "marked",
        )
    )
    jump_distance, prev_unresolved_count = 1, None
    while unresolved_count := pointers.filter("NOT rooted").count():
        # No progress means only cycles remain. Marks have fully propagated once the jump distance covers them.
        if (
            unresolved_count == prev_unresolved_count
            and jump_distance >= unresolved_count
        ):
            break
        pointers = state.replace(_jump_pointers(pointers))
        jump_distance = 2 * jump_distance
        prev_unresolved_count = unresolved_count
    return pointers.selectExpr(
        "node",
        "if(rooted, ancestor, NULL) AS root",
        "if(rooted, depth, NULL) AS depth",
        "marked",
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    ancestor_pointers = pointers.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, rooted) AS onward"
    )
    updated_pointers = lookup_join(
        pointers.filter("NOT rooted"), ancestor_pointers, ["ancestor"], "inner"
    ).selectExpr(
        "node",
        "onward.ancestor",
        "depth + onward.depth AS depth",
        "onward.rooted",
        "marked",
    )
    ancestors_to_mark = (
        pointers.filter("marked")
        .selectExpr("ancestor AS node", "true AS reached")
        .distinct()
    )
    return (
        updated_pointers.unionByName(pointers.filter("rooted"))
        .join(ancestors_to_mark, "node", "left")
        .withColumn("marked", expr("marked OR reached IS NOT NULL"))
        .drop("reached")
    )
