"""Breadth-first state propagation from a set of seed vertices."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from trackmill.graphs.graph import Graph
from trackmill.sources.scratch import MaterializedFrame, measure, spool

# Most vertices are reached in the first few steps. Pruning their outgoing edges avoids rescanning
# them in the many remaining steps through the graph's sparse periphery.
_PRUNING_INTERVAL = 10


def spread[G: Graph](
    graph: G,
    seeds: DataFrame,
    expand_frontier: Callable[[G, MaterializedFrame], DataFrame],
) -> DataFrame:
    """Propagate state breadth-first from `seeds` until no new vertex is reached.

    `expand_frontier` maps the current frontier to one row per neighbouring `id`, with the columns
    of `seeds`. Each vertex keeps the first state it is assigned. The result contains all visited
    vertices and the `step` at which each was reached (0 for the seeds).

    Only the frontier sends messages. Its neighbours are in the previous, current or next layer,
    so a step never has to scan the full visited set.
    """
    frontier = prev_frontier = measure(seeds)
    spooled_layers, step = [], 0
    while True:
        layers = []
        with graph:
            for _ in range(_PRUNING_INTERVAL):
                layers.append(frontier.frame.withColumn("step", lit(step)))
                next_frontier = _filter_unvisited(
                    expand_frontier(graph, frontier), prev_frontier, frontier
                )
                prev_frontier, frontier, step = (
                    frontier,
                    measure(next_frontier),
                    step + 1,
                )
                if frontier.rows == 0:
                    return reduce(DataFrame.unionByName, [*spooled_layers, *layers])
        spooled_layers.append(spool(reduce(DataFrame.unionByName, layers)))
        graph = graph.without_senders(spooled_layers[-1])


def _filter_unvisited(vertices: DataFrame, *layers: MaterializedFrame) -> DataFrame:
    visited = reduce(DataFrame.union, (layer.frame.select("id") for layer in layers))
    fits_broadcast = all(layer.fits_broadcast for layer in layers)
    return vertices.join(
        broadcast(visited) if fits_broadcast else visited, "id", "left_anti"
    )
