"""Louvain community detection (Blondel et al., 2008) with synchronous vertex moves.

Vertices move to the neighbouring community with the largest modularity gain. Each community is
then contracted into one vertex of a smaller graph, and this repeats while modularity improves.
"""

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, some, struct, when

from trackmill.graphs.graph import Graph
from trackmill.operators.joins import lookup_join
from trackmill.sources.scratch import MaterializedFrame, measure, spool


def louvain(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Assign a `community` label to each vertex `id` in `edges`.

    Both the local moving phase and the outer loop over levels stop when modularity improves by no
    more than `min_gain`. The result does not depend on how `edges` is partitioned.
    """
    graph = Graph(edges)
    vertices = _measure_vertices(graph.vertices().select("id", "volume"))
    membership = vertices.frame.select("id", col("id").alias("community"))
    if vertices.rows == 0:
        return membership
    total_volume = vertices.metrics["total"]
    modularity = -vertices.metrics["squares"] / total_volume**2

    while True:
        with graph:
            assignments = _move_vertices(graph, vertices, total_volume, min_gain)
            cut_edges = measure(
                _aggregate_community_links(graph, assignments),
                spool,
                cut=F.sum("weight"),
            )
        communities = (
            assignments.frame.groupBy("community").sum("volume").toDF("id", "volume")
        )
        vertices = _measure_vertices(communities)

        internal_fraction = 1 - 2 * (cut_edges.metrics["cut"] or 0) / total_volume
        gain = (
            internal_fraction
            - vertices.metrics["squares"] / total_volume**2
            - modularity
        )
        if gain > 0:
            label_mapping = assignments.frame.select("id", "community").toDF(
                "community", "merged"
            )
            relabelled = lookup_join(membership, label_mapping, ["community"])
            membership = spool(
                relabelled.select("id", col("merged").alias("community"))
            )
        if gain <= min_gain or cut_edges.rows == 0:
            return membership
        graph = Graph(cut_edges.frame)
        modularity = modularity + gain


def _measure_vertices(vertices: DataFrame) -> MaterializedFrame:
    volume = col("volume").cast("double")
    return measure(vertices, spool, total=F.sum(volume), squares=F.sum(volume * volume))


def _move_vertices(
    graph: Graph, vertices: MaterializedFrame, total_volume: float, min_gain: float
) -> MaterializedFrame:
    """Run the local moving phase from singleton communities and return the best assignment found.

    Stops when no move improves modularity, or when the last two sweeps (one in each direction)
    together gain at most `min_gain`.
    """
    volume = col("volume")
    sum_of_squares = F.sum(volume.cast("double") * col("community_volume"))
    singleton_cols = {"community": col("id"), "community_volume": volume}
    state = best_state = measure(
        vertices.frame.withColumns(singleton_cols), squares=sum_of_squares
    )
    best_scores = [-math.inf, -math.inf]
    # Alternate between moves to smaller and larger labels so two vertices cannot swap communities.
    for to_smaller_label in cycle([True, False]):
        moves = _best_moves(graph, vertices, state, total_volume, to_smaller_label)
        sweep = measure(moves, inside=F.sum("inside"), can_gain=some("can_gain"))
        modularity = (
            sweep.metrics["inside"] / total_volume
            - state.metrics["squares"] / total_volume**2
        )
        best_state = state if modularity > best_scores[-1] else best_state
        best_scores.append(max(modularity, best_scores[-1]))
        if (
            not sweep.metrics["can_gain"]
            or best_scores[-1] - best_scores[-3] <= min_gain
        ):
            break
        assignments = sweep.frame.select("id", "volume", "community")
        volumes = assignments.groupBy("community").agg(
            F.sum(volume).alias("community_volume")
        )
        with_volumes = lookup_join(assignments, sweep.bounding(volumes), ["community"])
        # Spool because a checkpoint would keep the planner's size estimate, a product over all
        # previous joins. Its digit count multiplies with every sweep until it exhausts memory.
        state = measure(with_volumes, spool, squares=sum_of_squares)
    return best_state.bounding(best_state.frame.drop("community_volume"))


def _best_moves(
    graph: Graph,
    vertices: MaterializedFrame,
    state: MaterializedFrame,
    total_volume: float,
    to_smaller_label: bool,
) -> DataFrame:
    """Return each vertex's `id`, `volume` and assigned `community` after one sweep.

    `inside` is the vertex's intra-community edge weight before the sweep. `can_gain` indicates
    whether any move, in either direction, would have improved modularity.
    """
    community = col("community")
    volume = col("volume")
    is_current = col("is_own")
    group_cols = ["id", "community", "community_volume"]
    current = state.frame.select(
        *group_cols, lit(0).alias("weight"), lit(True).alias("is_own")
    )
    candidates = (
        graph.send(state)
        .select(*group_cols, "weight", lit(False).alias("is_own"))
        .unionByName(current)
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"), some(is_current).alias("is_own"))
    )
    # Edge weight into a community minus its null-model expectation. Ties favour the current one.
    volume_without_vertex = col("community_volume") - when(
        is_current, volume
    ).otherwise(0)
    gain = col("weight") - volume / total_volume * volume_without_vertex
    best_candidates = (
        graph.with_state(candidates, vertices)
        .groupBy("id", "volume")
        .agg(
            F.max(struct(gain, is_current, community))["community"].alias("best"),
            F.max(when(is_current, community)).alias("own"),
            F.max(when(is_current, col("weight"))).alias("inside"),
        )
    )
    target = least("best", "own") if to_smaller_label else greatest("best", "own")
    can_gain = (col("best") != col("own")).alias("can_gain")
    return best_candidates.select(
        "id", "volume", target.alias("community"), "inside", can_gain
    )


def _aggregate_community_links(
    graph: Graph, assignments: MaterializedFrame
) -> DataFrame:
    """Sum the edge weights between communities to build the edges of the contracted graph."""
    messages = graph.send(assignments).select(
        "id", col("community").alias("src"), "weight"
    )
    edges = lookup_join(messages, assignments, ["id"]).withColumnRenamed(
        "community", "dst"
    )
    cut_edges = edges.filter(col("src") < col("dst"))
    return cut_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
