"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Links are modeled as groups (hyperedges): all members of a group are neighbors, and a plain edge is a group of two.
Per-shard member counts give the location of each node's neighbors, so groups are never expanded into pairwise edges.
"""

from collections.abc import Iterator, Sequence
from heapq import heapreplace
from itertools import accumulate, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.documents import evaluate_once, select_id_and_text
from meterhouse.operators.joins import lookup_join
from meterhouse.sources.frames import create_small_df, union_all
from meterhouse.sources.scratch import LoopState, materialize

ROW_OVERHEAD_BYTES = 16

# Prefix sums are computed within hash buckets and then across them, so no single task processes a whole shard.
_HASH_BUCKETS = 4096


def shard_documents(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    slack: float = 0.0,
    max_steps: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (contiguous from 0 per shard).

    A document's size is its UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``. Documents with identical text are linked,
    as are the two ids in each row of ``links``. See ``propagate_labels`` for the balance guarantees. The texts are
    scanned once and never shuffled.

    Null text is treated as empty. Rows with the same id and text share a shard but get separate slots; ids may be null.
    Links to null or unknown ids have no effect. Other columns are ignored. Empty input produces empty output.
    """
    text_bytes = col("text").cast("binary")
    doc_metadata = select_id_and_text(docs).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("group"),
    )
    rows = materialize(doc_metadata).withColumn("node", xxhash64("doc_id", "group"))
    memberships = rows.select("node", "group")
    if links is not None:
        endpoints = [col(name).cast("long") for name in links.columns[:2]]
        linked_ids = links.select(
            explode(array(*endpoints)).alias("doc_id"),
            xxhash64(*endpoints).alias("group"),
        )
        memberships = memberships.union(
            linked_ids.join(rows.select("doc_id", "node"), "doc_id").select(
                "node", "group"
            )
        )
    nodes = rows.groupBy("node").agg(F.sum("size").alias("size"))
    assignments = rows.join(
        propagate_labels(nodes, memberships, shards, slack, max_steps).drop("size"),
        "node",
    )
    slots = _with_prefix_sum(assignments, ["shard"], lit(1))
    return slots.select(
        "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
    )


def propagate_labels(
    nodes: DataFrame,
    memberships: DataFrame,
    shards: int,
    slack: float = 0.0,
    max_steps: int | None = None,
) -> DataFrame:
    """Add a ``shard`` column to ``nodes``, balancing shard sizes while keeping the edge cut small.

    ``nodes`` has columns ``node`` (unique) and ``size``; ``memberships`` has ``node`` and ``group``.

    Linked nodes are initially assigned by group, so a group larger than a shard gets all the shards it needs up front.
    In each iteration, nodes propose moving to the shard with most of their neighbors, and each shard accepts the
    highest-gain moves up to its capacity: the mean shard size times ``1 + slack``. Full shards swap equal amounts.
    Every iteration reduces the edge cut, and the loop ends when no improving move is accepted or ``max_steps`` is
    reached. Isolated nodes can go anywhere, so they are assigned last to balance the load. No shard exceeds the
    capacity by more than about one node.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    deduplicated = memberships.dropna().distinct()
    shared_groups = deduplicated.groupBy("group").count().filter("count > 1")
    with_counts = materialize(
        lookup_join(deduplicated, shared_groups, ["group"], "inner")
    )
    group_members = with_counts.drop("count")
    largest_group = F.max(struct("count", "group"))["group"]
    primary_groups = with_counts.groupBy("node").agg(
        F.count("*").alias("groups"), largest_group.alias("home")
    )
    nodes = materialize(nodes.join(primary_groups, "node", "left"))
    is_linked = col("groups").isNotNull()
    capacity = (nodes.agg(F.sum("size")).first()[0] or 0) / shards * (1 + slack)

    assignment_state, trial_state, candidate_state, move_state = (
        LoopState() for _ in range(4)
    )
    assignments = assignment_state.replace(
        _assign_initial_shards(nodes.filter(is_linked), shards, capacity)
    )
    loads = _shard_loads(assignments, shards)
    cut_size = _count_cut_edges(assignments, group_members)
    for _ in repeat(None) if max_steps is None else range(max_steps):
        for moves in (
            _propose_moves(
                assignments, group_members, loads, capacity, candidate_state, move_state
            )
            if cut_size
            else ()
        ):
            reassigned = assignments.join(moves, "node", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            trial = trial_state.replace(reassigned.drop("target"))
            if (trial_cut_size := _count_cut_edges(trial, group_members)) < cut_size:
                break
        else:
            break
        assignment_state, trial_state = trial_state, assignment_state
        assignments = trial
        loads = _shard_loads(trial, shards)
        cut_size = trial_cut_size
    return union_all(
        [assignments, *_balance_loads(nodes.filter(~is_linked), loads, capacity)]
    ).drop("groups", "home")


def _assign_initial_shards(nodes: DataFrame, shards: int, capacity: float) -> DataFrame:
    """Assign an initial ``shard`` by primary group (``home``), splitting a group only when a shard is full.

    Groups occupy consecutive offsets, and each offset range maps to a shard. Large groups, at most eight per shard,
    are assigned first, to the least-loaded shards. The rest then fill the least-loaded shards to a common target load.
    """
    size_aggs = F.sum("size").alias("bundle"), F.max("size").alias("unit")
    groups = materialize(nodes.groupBy(col("home").alias("node")).agg(*size_aggs))
    is_large = col("bundle") > capacity / 8
    load_heap = [(0, shard) for shard in range(shards)]
    group_starts = []
    bounds = [0]
    range_shards = []
    for group_id, remaining, max_node_size in sorted(
        groups.filter(is_large).collect(), key=lambda row: (-row.bundle, row.node)
    ):
        group_starts.append((group_id, remaining, bounds[-1]))
        while remaining:
            load, shard = load_heap[0]
            allocated = (
                remaining
                if load + remaining <= capacity
                else min(
                    remaining,
                    max(int((capacity - load) // max_node_size), 1) * max_node_size,
                )
            )
            heapreplace(load_heap, (load + allocated, shard))
            bounds.append(bounds[-1] + allocated)
            range_shards.append(shard)
            remaining -= allocated
    small_groups = groups.filter(~is_large).drop("unit")
    small_offsets = _with_prefix_sum(small_groups, [], col("bundle")).withColumn(
        "before", col("before") + bounds[-1]
    )
    target_load = _target_load(
        small_groups.agg(F.sum("bundle")).first()[0] or 0,
        [load for load, _ in load_heap],
    )
    for load, shard in load_heap:
        bounds.append(bounds[-1] + max(target_load - load, 0))
        range_shards.append(shard)

    large_offsets = create_small_df(
        nodes.sparkSession, group_starts, "home long, bundle long, start long"
    )
    with_offsets = lookup_join(
        _with_prefix_sum(nodes, ["home"], col("size")),
        large_offsets.union(small_offsets),
        ["home"],
    )
    keep_together = ~is_large & (col("bundle") <= capacity - target_load)
    midpoint = col("start") + when(keep_together, col("bundle") / 2).otherwise(
        col("before") + col("size") / 2
    )
    range_index = least(
        size(F.filter(_array_literal(bounds[1:]), lambda end: end <= midpoint)),
        lit(len(range_shards) - 1),
    )
    return with_offsets.select(
        *nodes.columns,
        _array_literal(range_shards)[range_index].cast("int").alias("shard"),
    )


def _count_cut_edges(assignments: DataFrame, memberships: DataFrame) -> int:
    """Count the neighbor pairs assigned to different shards."""
    n_members = col("count").cast("decimal(18, 0)")
    per_shard = memberships.join(assignments, "node").groupBy("group", "shard").count()
    per_group = per_shard.groupBy("group").agg(
        F.sum("count").alias("count"), F.sum(n_members * n_members).alias("near")
    )
    return (
        int(per_group.agg(F.sum(n_members * n_members - col("near"))).first()[0] or 0)
        // 2
    )


def _propose_moves(
    assignments: DataFrame,
    memberships: DataFrame,
    loads: Sequence[int],
    capacity: float,
    candidate_state: LoopState,
    move_state: LoopState,
) -> Iterator[DataFrame]:
    """Yield batches of moves to try: to shards with ample free capacity, then to any with capacity, then swaps.

    Simultaneous moves by neighbors can cancel out, so each batch is followed by progressively smaller ones, down to a
    single move, which always reduces the edge cut.
    """
    quotas = _intake_quotas(loads, capacity)
    headroom = _array_literal([capacity - load for load in loads])
    unlimited = _array_literal([sum(loads)] * len(loads))
    for candidate_limits, select_moves, move_limits in (
        (quotas, _moves_within_quota, quotas),
        (headroom, _moves_within_quota, headroom),
        (unlimited, _select_swaps, headroom),
    ):
        candidates = candidate_state.replace(
            _candidate_moves(assignments, memberships, candidate_limits)
        )
        while True:
            n_candidates, min_node, max_node = candidates.agg(
                F.count("*"), F.min("node"), F.max("node")
            ).first()
            if (
                not n_candidates
                or (
                    moves := move_state.replace(select_moves(candidates, move_limits))
                ).isEmpty()
            ):
                break
            yield moves
            candidates = candidates.filter(col("node") > (min_node + max_node) // 2)


def _intake_quotas(loads: Sequence[int], capacity: float) -> Column:
    """Return the total size each shard may accept in one iteration.

    A shard with less than half the mean free capacity gets a zero quota. Otherwise it would attract all candidate
    moves from a large group, only to reject them.
    """
    headroom = [capacity - load for load in loads]
    min_headroom = sum(headroom) / len(headroom) / 2
    return _array_literal([free if free >= min_headroom else 0 for free in headroom])


def _candidate_moves(
    assignments: DataFrame, memberships: DataFrame, rooms: Column
) -> DataFrame:
    """Return nodes that would have more neighbors in a ``target`` shard with enough capacity, and the ``gain``.

    ``rooms`` holds the available capacity per shard. A node counts itself once toward its current shard, and members
    of a group use the same tie-breaker. Otherwise two neighbors would swap shards indefinitely.
    """
    members = memberships.join(assignments, "node")
    per_shard = members.groupBy("group", col("shard").alias("target")).agg(
        F.count("*").alias("members")
    )
    shard_counts = per_shard.groupBy("group").agg(
        collect_list(struct("target", "members")).alias("tally")
    )
    candidates = lookup_join(members, shard_counts, ["group"]).withColumn(
        "tally", _relevant_shard_counts(rooms)
    )
    targets = candidates.select("node", "size", "shard", "group", inline("tally"))
    is_current = col("target") == col("shard")
    has_capacity = rooms[col("target")] >= col("size")
    target_scores = targets.groupBy("node", "size", "shard", "target").agg(
        (F.sum("members") - when(is_current, F.count("*") - 1).otherwise(0)).alias(
            "pull"
        ),
        F.max(xxhash64("group", "target")).alias("luck"),
    )
    best_targets = target_scores.groupBy("node", "size", "shard").agg(
        F.max(
            when(
                is_current | has_capacity,
                struct("pull", has_capacity, "luck", "target"),
            )
        ).alias("best"),
        F.max(when(is_current, col("pull") - 1)).alias("neighbours"),
    )
    moves = best_targets.filter(col("best.target") != col("shard"))
    gain = col("best.pull") - col("neighbours")
    return moves.select("node", "size", "shard", "best.target", gain.alias("gain"))


def _relevant_shard_counts(rooms: Column) -> Column:
    """Prune a node's per-shard member counts (``tally``) to the entries that can affect its target shard.

    A node in a single group only needs its current shard and the best one with capacity, however many the group spans.
    """

    def sort_key(entry: Column) -> Column:
        return struct(
            entry["members"],
            xxhash64("group", entry["target"]),
            entry["target"].alias("target"),
        )

    def keep_current_and_best(best: Column) -> Column:
        return F.filter(
            "tally",
            lambda entry: (entry["target"] == col("shard")) | (entry["target"] == best),
        )

    with_capacity = F.filter(
        "tally", lambda entry: rooms[entry["target"]] >= col("size")
    )
    pruned = evaluate_once(
        array_max(transform(with_capacity, sort_key))["target"], keep_current_and_best
    )
    return when(col("groups") == 1, pruned).otherwise(col("tally"))


def _moves_within_quota(wishes: DataFrame, rooms: Column) -> DataFrame:
    """Select the candidate moves that fit their target shard's quota, prioritized by order of magnitude of gain."""
    ranked = _with_prefix_sum(
        wishes, ["target"], col("size"), rank=-floor(log2("gain"))
    )
    return ranked.filter(col("before") + col("size") <= rooms[col("target")]).select(
        "node", "target"
    )


def _select_swaps(wishes: DataFrame, rooms: Column) -> DataFrame:
    """Select the candidate moves offset by moves in the opposite direction, prioritized by order of magnitude of gain.

    Sizes rarely match exactly, so two shards swap only if the net inflow fits the free capacity, to within one node.
    """
    flow_keys = ["shard", "target"]

    def compute_bidirectional_flows(moves: DataFrame) -> DataFrame:
        flows = moves.groupBy(*flow_keys).agg(
            F.sum("size").alias("forth"), F.max("size").alias("unit")
        )
        return flows.join(
            flows.selectExpr("target AS shard", "shard AS target", "forth AS back"),
            flow_keys,
        )

    ranked = _with_prefix_sum(wishes, flow_keys, col("size"), rank=-floor(log2("gain")))
    with_flows = lookup_join(
        ranked, compute_bidirectional_flows(wishes), flow_keys, "inner"
    )
    matched = with_flows.filter(col("before") < col("back")).select(
        "node", "size", *flow_keys
    )
    net_inflow = greatest(col("forth") - col("back"), lit(0))
    cumulative_inflow = F.sum(net_inflow).over(
        Window.partitionBy("target").orderBy(net_inflow, "shard")
    )
    fits = (net_inflow == 0) | (cumulative_inflow <= rooms[col("target")] + col("unit"))
    pair_window = Window.partitionBy(least(*flow_keys), greatest(*flow_keys))
    feasible_flows = (
        compute_bidirectional_flows(matched)
        .withColumn("fits", fits)
        .withColumn("fits", F.min("fits").over(pair_window))
        .filter("fits")
    )
    return lookup_join(
        matched, feasible_flows.select(*flow_keys), flow_keys, "left_semi"
    ).select("node", "target")


def _balance_loads(
    nodes: DataFrame, loads: list[int], capacity: float
) -> list[DataFrame]:
    """Assign nodes to balance shard loads, largest size tier first so smaller nodes correct the remaining skew."""
    tier = (
        when(col("size") > capacity / 8, 0)
        .when(col("size") > capacity / 64, 1)
        .otherwise(2)
    )
    tier_dfs = []
    for tier_id, total_size in sorted(nodes.groupBy(tier).agg(F.sum("size")).collect()):
        tier_dfs.append(
            materialize(
                _fill_lightest_shards(nodes.filter(tier == tier_id), total_size, loads)
            )
        )
        loads = [
            load + added
            for load, added in zip(
                loads, _shard_loads(tier_dfs[-1], len(loads)), strict=True
            )
        ]
    return tier_dfs


def _fill_lightest_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Range-partition nodes by cumulative size so that the least-loaded shards reach a common target load."""
    target_load = _target_load(total_size, loads)
    bounds = _array_literal(
        list(accumulate(max(target_load - load, 0) for load in loads))
    )
    midpoint = col("before") + col("size") / 2
    shard = least(
        size(F.filter(bounds, lambda end: end <= midpoint)), lit(len(loads) - 1)
    )
    return _with_prefix_sum(nodes, [], col("size")).select(
        *nodes.columns, shard.alias("shard")
    )


def _target_load(added_size: int, loads: Sequence[int]) -> float:
    """Return the load the least-loaded shards reach when ``added_size`` is distributed by water-filling."""
    return min(
        (added_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )


def _with_prefix_sum(
    df: DataFrame, keys: list[str], weight: Column, rank: Column | int = 0
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per ``keys``, ordered by ``rank``, hash bucket and node."""
    bucketed = df.withColumns(
        {
            "lot": rank * _HASH_BUCKETS + pmod(xxhash64("node"), lit(_HASH_BUCKETS)),
            "weight": weight,
        }
    )
    bucket_window = Window.partitionBy(*keys).orderBy("lot")
    bucket_weights = bucketed.groupBy(*keys, "lot").agg(F.sum("weight").alias("weight"))
    offsets = bucket_weights.select(
        *keys,
        "lot",
        (F.sum("weight").over(bucket_window) - col("weight")).alias("offset"),
    )
    row_window = (
        Window.partitionBy(*keys, "lot")
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("offset") + F.sum("weight").over(row_window) - col("weight")
    return bucketed.join(offsets, [*keys, "lot"]).select(
        *df.columns, prefix_sum.alias("before")
    )


def _shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _array_literal(values: Sequence[float]) -> Column:
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")
