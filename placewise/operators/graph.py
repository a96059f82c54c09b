"""Graph algorithms implemented as joins and aggregations over an edge table.

``edges`` has two node ID columns, read by position, with no self-loops or duplicates. Adjacency lists
are never collected: messages to a high-degree node are combined map-side, and messages from one go
through ``lookup_join``. Iterations are materialized to shared storage, so they survive executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from placewise.functions.columns import coalesce_zero
from placewise.operators.joins import lookup_join, tiled_join
from placewise.operators.ranking import first_per_key
from placewise.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
)

# 2 KB per node at most, with a standard error of 2.3%.
_REACH_SKETCH_BITS = 11


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge in both directions, as ``node`` and ``neighbour``."""
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, identified by an arbitrary member.

    Each iteration assigns new hash priorities. Every node selects its lowest-hash neighbour as its parent
    and merges into its parent or grandparent, whichever hashes lower. The graph shrinks by a constant factor
    on average, so even a long chain takes O(log n) iterations (based on Boegeholz, Brand and Todor, 2020).
    """
    arcs = IterationState(symmetrize_edges(edges), size=F.count("*"))
    mappings = []
    for step in count():
        parents = arcs.rows.groupBy("node").agg(
            min_by("neighbour", _hash_priority("neighbour", step)).alias("pick")
        )
        leader = when(
            _hash_priority("pick", step) < _hash_priority("next_pick", step),
            col("pick"),
        ).otherwise(col("next_pick"))
        leaders = lookup_join(
            parents, parents.toDF("pick", "next_pick"), ["pick"]
        ).select("node", leader.alias("leader"))
        mappings.append(materialize(leaders))
        arcs.advance(
            _contract_edges(arcs.rows, mappings[-1])
            .filter("node <> neighbour")
            .distinct()
        )
        if not arcs.totals["size"]:
            return reduce(_compose_mappings, mappings).toDF("node", "component")


def detect_communities(edges: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Assign a ``community`` to each ``node`` by greedy modularity maximisation.

    Each iteration splits the communities by hash into merge sources and targets, and sources merge into
    the adjacent target with the highest modularity gain. Merging stops when the total remaining gain is
    at most ``tolerance`` times the current modularity.
    """
    arcs = IterationState(
        symmetrize_edges(edges).withColumn("weight", lit(1.0)), weight=F.sum("weight")
    )
    mappings = [
        materialize(arcs.rows.select("node", col("node").alias("leader")).distinct())
    ]
    total_weight = arcs.totals["weight"] or 1.0
    for step in count():
        proposals = _propose_merges(arcs.rows, total_weight, step)
        proposals = IterationState(
            proposals,
            reached=coalesce_zero(F.sum("modularity")),
            open=coalesce_zero(F.sum("open_gain")),
        )
        if proposals.totals["open"] <= tolerance * max(proposals.totals["reached"], 0):
            break
        mappings.append(materialize(_select_merges(proposals.rows, total_weight)))
        arcs.advance(
            _contract_edges(arcs.rows, mappings[-1])
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
    return reduce(_compose_mappings, mappings).toDF("node", "community")


def _propose_merges(arcs: DataFrame, total_weight: float, step: int) -> DataFrame:
    """Return each community's modularity contribution, remaining gain and, for merge sources, best target."""
    volumes = arcs.groupBy("node").agg(F.sum("weight").alias("volume"))
    with_volumes = lookup_join(
        lookup_join(arcs, volumes, ["node"]),
        volumes.toDF("neighbour", "host_volume"),
        ["neighbour"],
    )
    gain = col("weight") - col("volume") * col("host_volume") / total_weight
    is_self_loop = col("node") == col("neighbour")
    eligible_gain = when(
        (gain > 0)
        & (_hash_priority("node", step) < 0)
        & (_hash_priority("neighbour", step) >= 0),
        gain,
    )
    return with_volumes.groupBy("node", "volume").agg(
        (
            F.sum(when(is_self_loop, col("weight")).otherwise(0))
            - F.pow("volume", 2) / total_weight
        ).alias("modularity"),
        F.sum(when(~is_self_loop & (gain > 0), gain)).alias("open_gain"),
        F.max(
            when(
                eligible_gain.isNotNull(),
                struct(eligible_gain.alias("gain"), "neighbour"),
            )
        ).alias("best"),
    )


def _select_merges(proposals: DataFrame, total_weight: float) -> DataFrame:
    """Accept each target's best proposal, plus any whose gain exceeds the penalty for concurrent merges.

    Sources that share a target also merge with each other, which can reduce modularity.
    """
    candidates = proposals.filter("best IS NOT NULL").selectExpr(
        "node", "volume", "best.gain", "best.neighbour AS leader"
    )
    target_stats = candidates.groupBy("leader").agg(
        F.sum("volume").alias("queue"), F.max(struct("gain", "node")).alias("first")
    )
    penalty = col("volume") * (col("queue") - col("volume")) / total_weight
    is_accepted = (col("gain") > penalty) | (col("node") == col("first.node"))
    return (
        lookup_join(candidates, target_stats, ["leader"])
        .filter(is_accepted)
        .select("node", "leader")
    )


def _hash_priority(node_col: str, step: int) -> Column:
    return xxhash64(lit(str(step)), node_col)


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    select_exprs = (
        f"coalesce(_leader, {name}) AS {name}" if name == column else name
        for name in rows.columns
    )
    return lookup_join(
        rows, leaders.toDF(column, "_leader"), [column], "left"
    ).selectExpr(*select_exprs)


def _contract_edges(arcs: DataFrame, leaders: DataFrame) -> DataFrame:
    return _relabel(_relabel(arcs, "node", leaders), "neighbour", leaders)


def _compose_mappings(leaders: DataFrame, later: DataFrame) -> DataFrame:
    return _relabel(leaders, "leader", later)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``in_degree``, ``out_degree`` and PageRank ``score`` of each ``node`` in a directed graph.

    Scores sum to 1, so the mass from teleportation and dangling nodes is a single scalar distributed
    uniformly. Only the contributions passed along edges need to be materialized.
    """
    arcs = materialize(edges.toDF("node", "neighbour"))
    endpoints = arcs.selectExpr(
        "stack(2, node, 0, 1, neighbour, 1, 0) AS (node, inward, outward)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("inward").alias("in_degree"), F.sum("outward").alias("out_degree")
    )
    nodes, node_count = materialize_with_count(degrees)
    share = damping / col("out_degree")
    links = materialize(
        lookup_join(arcs, nodes, ["node"]).select(
            "node", "neighbour", share.alias("share")
        )
    )

    contributions = IterationState(
        nodes.select("node", lit(0.0).alias("flow")), flow=coalesce_zero(F.sum("flow"))
    )

    def with_score(rows: DataFrame) -> DataFrame:
        base_score = (1 - contributions.totals["flow"]) / max(node_count, 1)
        return lookup_join(rows, contributions.rows, ["node"], "left").withColumn(
            "score", coalesce_zero("flow") + base_score
        )

    for _ in range(iterations):
        contributions.advance(
            with_score(links)
            .groupBy("neighbour")
            .agg(expr("sum(score * share)"))
            .toDF("node", "flow")
        )
    return with_score(nodes).drop("flow")


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and exact ``core`` number of each ``node``.

    Starting from the degrees, each node repeatedly takes the h-index of its neighbours' values, which
    converges to the core number (Lu, Zhou, Zhang and Stanley, 2016). Neighbours are pre-aggregated by
    value, so a hub's window partition holds only distinct values. After the first iteration, a node is
    recomputed only if a neighbour's value has just dropped below its own.
    """
    arcs = materialize(symmetrize_edges(edges))
    degrees = materialize(_degrees(arcs))
    cores = IterationState(
        degrees.selectExpr("node", "degree AS core", "degree AS before"),
        fallen=count_if(_core_decreased()),
    )
    active_arcs = arcs
    while True:
        h_indices = _h_index_of_neighbours(
            active_arcs, cores.rows.select("node", "core")
        ).toDF("node", "lowered")
        updated = cores.rows.join(h_indices, "node", "left")
        cores.advance(
            updated.selectExpr(
                "node", "coalesce(lowered, core) AS core", "core AS before"
            )
        )
        if not cores.totals["fallen"]:
            return degrees.join(cores.rows.drop("before"), "node")
        active_arcs = lookup_join(
            arcs,
            materialize(_find_nodes_to_recompute(arcs, cores.rows)),
            ["node"],
            "left_semi",
        )


def _core_decreased() -> Column:
    return col("core") < col("before")


def _find_nodes_to_recompute(arcs: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the nodes with a neighbour whose core estimate just dropped below their own.

    Materializing the few changed nodes gives Spark their size, so it can broadcast them and avoid shuffling the arcs.
    """
    changed = materialize(
        cores.filter(_core_decreased()).toDF("neighbour", "fell_to", "fell_from")
    )
    affected = lookup_join(lookup_join(arcs, changed, ["neighbour"]), cores, ["node"])
    return (
        affected.filter("fell_to < core AND core <= fell_from")
        .select("node")
        .distinct()
    )


def _h_index_of_neighbours(arcs: DataFrame, cores: DataFrame) -> DataFrame:
    core_counts = (
        lookup_join(arcs, cores.toDF("neighbour", "core"), ["neighbour"])
        .groupBy("node", "core")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    candidates = core_counts.select(
        "node", least("core", cumulative_count).alias("core")
    )
    return candidates.groupBy("node").agg(F.max("core").alias("core"))


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node`` and the number of ``triangles`` containing it.

    Edges are oriented toward the higher-degree endpoint, so each triangle is found once, from its
    lowest-ranked node. This bounds out-degree by sqrt(2 * edge count) and leaves hubs very few outgoing edges.
    """
    arcs = materialize(symmetrize_edges(edges))
    degrees = materialize(_degrees(arcs))
    with_degrees = lookup_join(
        lookup_join(arcs, degrees, ["node"]),
        degrees.toDF("neighbour", "other_degree"),
        ["neighbour"],
    )
    oriented = materialize(
        with_degrees.filter(
            "if(degree = other_degree, node < neighbour, degree < other_degree)"
        ).select("node", "neighbour")
    )
    wedges = tiled_join(
        oriented.toDF("corner", "node"),
        oriented.toDF("corner", "neighbour"),
        ["corner"],
    )
    triangles = wedges.filter("node < neighbour").join(
        arcs.filter("node < neighbour"), ["node", "neighbour"], "left_semi"
    )
    counts = (
        triangles.select(explode(array("corner", "node", "neighbour")).alias("node"))
        .groupBy("node")
        .count()
    )
    return degrees.join(counts, "node", "left").select(
        "node", "degree", coalesce_zero("count").alias("triangles")
    )


def approximate_reach(edges: DataFrame, hops: int) -> DataFrame:
    """Count the other nodes within 1 to ``hops`` hops of each ``node``. Only ``reach_1`` is exact.

    Each node holds a HyperLogLog sketch of its neighbourhood and merges in its neighbours' sketches
    once per hop (HyperANF: Boldi, Rosa and Vigna, 2011).
    """
    arcs = materialize(symmetrize_edges(edges))
    reach = materialize(_degrees(arcs).toDF("node", "reach_1"))
    with_self_loops = arcs.union(reach.select("node", "node"))
    neighbour_sketch = hll_sketch_agg("neighbour", _REACH_SKETCH_BITS)
    sketches = materialize(
        with_self_loops.groupBy("node").agg(neighbour_sketch.alias("sketch"))
    )
    for hop in range(2, hops + 1):
        with_sketches = lookup_join(
            with_self_loops, sketches.toDF("neighbour", "sketch"), ["neighbour"]
        )
        sketches = with_sketches.groupBy("node").agg(
            hll_union_agg("sketch").alias("sketch")
        )
        if hop < hops:
            sketches = materialize(sketches)
        estimates = sketches.select(
            "node", (hll_sketch_estimate("sketch") - 1).alias(f"reach_{hop}")
        )
        reach = reach.join(estimates, "node").withColumn(
            f"reach_{hop}", greatest(f"reach_{hop - 1}", f"reach_{hop}")
        )
    return reach


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels breadth-first from ``seeds``, a table of (node, label), to all reachable nodes.

    In each ``wave``, an unlabelled ``node`` takes the ``label`` with the most ``votes`` from its labelled
    neighbours, with ties going to the smallest label. Only the frontier can have unlabelled neighbours,
    so only it votes, and its incoming arcs are dropped. The result excludes the seeds.
    """
    frontier = materialize(seeds.toDF("node", "label"))
    active_arcs = IterationState(
        lookup_join(symmetrize_edges(edges), frontier, ["node"], "left_anti")
    )
    result = None
    for wave in count(1):
        neighbour_labels = lookup_join(
            active_arcs.rows, frontier.toDF("neighbour", "label"), ["neighbour"]
        )
        votes = neighbour_labels.groupBy("node", "label").count()
        top_labels = first_per_key(
            votes.withColumn("most_first", -col("count")),
            ["node"],
            ["most_first", "label"],
        )
        labelled, labelled_count = materialize_with_count(
            top_labels.select(
                "node", "label", lit(wave).alias("wave"), col("count").alias("votes")
            )
        )
        result = labelled if result is None else result.union(labelled)
        if not labelled_count:
            return result
        frontier = labelled.select("node", "label")
        active_arcs.advance(
            lookup_join(active_arcs.rows, frontier, ["node"], "left_anti")
        )


def _degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node").agg(F.count("*").alias("degree"))
