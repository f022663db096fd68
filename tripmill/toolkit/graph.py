"""Graph algorithms implemented as iterative joins over an edge table with 64-bit `source` and `target` node IDs.

Every few iterations the state is materialized to the shared scratch directory, which truncates the
lineage and survives executor loss; the previous state is then released. Each algorithm runs until
convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.toolkit.balance import task_count
from tripmill.toolkit.frames import cached, create_local_df
from tripmill.toolkit.joins import broadcast_if_small
from tripmill.toolkit.scratch import Workspace, materialize

_RESTART_NODE = -(2**63)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in `edges`, labelling each component by its minimum node ID.

    Uses the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), whose iteration count is logarithmic in component size. Each node's minimum
    neighbour is computed with a partial aggregate and attached to its edges by a join that Spark can
    split, so the edges of a high-degree node never have to be shuffled to a single task.
    """
    source = F.col("source")
    target = F.col("target")
    smallest = F.col("smallest")

    with Workspace("components") as workspace:

        def with_min_neighbour(edges_df: DataFrame, neighbours: DataFrame) -> DataFrame:
            min_neighbours = workspace.materialize(
                neighbours.groupBy(source).agg(
                    F.min(F.least(source, target)).alias("smallest")
                )
            )
            to_release.append(min_neighbours)
            return edges_df.join(
                broadcast_if_small(min_neighbours, 2 * edge_count, row_bytes=32),
                "source",
            )

        canonical_edges = edges.select(
            F.greatest(source, target).alias("source"),
            F.least(source, target).alias("target"),
        )
        current_edges = workspace.materialize(canonical_edges.distinct())
        edge_count, node_count = current_edges.count(), 0
        # Every target has a self-loop, so one edge per node means the graph has converged to stars.
        while edge_count > node_count:
            to_release = [current_edges]
            symmetric = _symmetrize_edges(current_edges)
            large_star = (
                with_min_neighbour(symmetric.filter(target >= source), symmetric)
                .select(target, smallest)
                .toDF(*current_edges.columns)
            )
            large_star = workspace.materialize(large_star)
            small_star = with_min_neighbour(large_star, large_star).select(
                F.explode(F.array(source, target)), smallest
            )
            current_edges = workspace.materialize(
                small_star.toDF(*current_edges.columns).distinct()
            )
            workspace.release(large_star, *to_release)
            edge_count, node_count = current_edges.agg(
                F.count("*"), F.count_distinct(source)
            ).first()
        return workspace.retain(current_edges).select(
            source.alias("node"), target.alias("component")
        )


def shortest_paths(
    edges: DataFrame, origins: DataFrame, steps_per_query: int = 6
) -> DataFrame:
    """Return (`node`, `cost`, `hops`) for every node reachable from a `node` in `origins`.

    `cost` is the minimum sum of the edges' non-negative `cost`, and `hops` is the fewest edges on a path
    of that cost. Each iteration relaxes only the outgoing edges of nodes improved by the previous one.
    """
    node = F.col("node")
    is_zero_hop = F.col("move_hops") == 0
    initial_state = {
        "cost": F.lit(0).cast("long"),
        "hops": F.lit(0),
        "improved": F.lit(True),
    }
    best_paths = materialize(origins.select(node).withColumns(initial_state), "paths")
    nodes = (
        edges.select(F.col("target").alias("node"))
        .union(best_paths.select(node))
        .distinct()
    )
    weighted_edges = edges.select(
        "source",
        "target",
        F.col("cost").alias("move_cost"),
        F.lit(1).alias("move_hops"),
    )
    # A zero-cost self-loop carries each node's best path over to the next iteration.
    self_loops = nodes.select(node, node, F.lit(0), F.lit(0))
    candidate_path = F.struct(
        (F.col("cost") + F.col("move_cost")).alias("cost"),
        (F.col("hops") + F.col("move_hops")).alias("hops"),
        (~is_zero_hop).alias("improved"),
    )

    with Workspace("paths") as workspace, cached(
        _partition_by_target(workspace, weighted_edges.union(self_loops))
    ) as transitions:
        node_count = transitions.filter(is_zero_hop).count()
        while not best_paths.filter("improved").isEmpty():
            previous_paths = best_paths
            for _ in range(steps_per_query):
                best_paths = (
                    transitions.join(
                        broadcast_if_small(best_paths, node_count),
                        F.col("source") == node,
                    )
                    .filter(is_zero_hop | F.col("improved"))
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.min(candidate_path).alias("path"))
                    .select(node, "path.*")
                )
            best_paths = workspace.materialize(best_paths, replacing=previous_paths)
        return workspace.retain(best_paths).drop("improved")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_query: int = 8,
) -> DataFrame:
    """Compute weighted PageRank as (`node`, `score`) over distinct edges with a positive `weight`.

    Dangling nodes distribute their score uniformly across all nodes. Iteration stops when the L1 change
    in scores over `steps_per_query` iterations is below `tolerance`.
    """
    nodes = materialize(_exit_probabilities(edges, damping), "nodes")
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    with Workspace("visits") as workspace, cached(
        _partition_by_target(
            workspace, _build_transitions(edges, nodes, node_count, damping)
        )
    ) as transitions:
        ranks = create_local_df(
            edges.sparkSession, [(_RESTART_NODE, 1.0)], "node bigint, share double"
        )
        delta = float("inf")
        while delta >= tolerance:
            previous_ranks = ranks
            for _ in range(steps_per_query):
                ranks = (
                    transitions.join(
                        broadcast_if_small(ranks, node_count + 1),
                        F.col("source") == F.col("node"),
                    )
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
                )
            ranks = workspace.materialize(ranks)
            signed_ranks = ranks.union(previous_ranks.select("node", -F.col("share")))
            delta = (
                signed_ranks.groupBy("node")
                .agg(F.abs(F.sum("share")).alias("moved"))
                .agg(F.sum("moved"))
                .first()[0]
            )
            workspace.release(previous_ranks)
        workspace.retain(ranks)

    raw_scores = ranks.join(nodes, "node").select(
        "node", (F.col("share") / F.col("leaves")).alias("time")
    )
    return raw_scores.select(
        "node", (F.col("time") / raw_scores.agg(F.sum("time")).scalar()).alias("score")
    )


def _partition_by_target(workspace: Workspace, transitions: DataFrame) -> DataFrame:
    """Repartition transitions by target. Caching the result avoids reshuffling it in every iteration."""
    materialized = workspace.materialize(transitions)
    return materialized.repartition(
        task_count(transitions.sparkSession, materialized.count()), "target"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reversed_edge)))


def _exit_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return each node's `outgoing` weight (null for dangling nodes) and per-step exit probability (`leaves`)."""
    source = F.col("source")
    target = F.col("target")
    weight = F.col("weight")
    out_weight = F.sum(F.when(F.col("node") == source, weight))
    self_loop_weight = F.sum(F.when(source == target, weight))
    return (
        edges.withColumn("node", F.explode(F.array_distinct(F.array(source, target))))
        .groupBy("node")
        .agg(
            out_weight.alias("outgoing"),
            (1 - damping * F.zeroifnull(self_loop_weight / out_weight)).alias("leaves"),
        )
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities as (`source`, `target`, `chance`).

    Restarts go through a virtual node, so an iteration needs no global sum. That node retains half of its
    probability mass, which prevents oscillation. Self-loops in `edges` would only slow convergence, so
    they are excluded and the time spent on them is added back at the end.
    """
    restart_node = F.lit(_RESTART_NODE)
    edge_transitions = (
        edges.filter(F.col("source") != F.col("target"))
        .join(broadcast_if_small(nodes, node_count), F.col("source") == F.col("node"))
        .select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outgoing") / F.col("leaves")).alias(
                "chance"
            ),
        )
    )
    restart_probability = F.when(F.isnull("outgoing"), 1.0).otherwise(
        (1 - damping) / F.col("leaves")
    )
    return (
        edge_transitions.union(nodes.select("node", restart_node, restart_probability))
        .union(nodes.select(restart_node, "node", F.lit(0.5 / node_count)))
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                restart_node, restart_node, F.lit(0.5)
            )
        )
    )
