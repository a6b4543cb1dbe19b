"""A weighted graph with message passing between neighbouring vertices."""

from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline, struct, xxhash64

from trackmill.operators.joins import SALT, JoinSalter, lookup_join
from trackmill.sources.scratch import MaterializedFrame, checkpoint


class Graph:
    """An undirected graph, built from one row of `src`, `dst` and `weight` per edge.

    Use it as a context manager so that any cached edges are unpersisted on exit.
    """

    def __init__(self, edges: DataFrame) -> None:
        reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
        both_directions = inline(array(struct("src", "dst"), reversed_edge))
        self.edges = checkpoint(edges.select(both_directions, "weight"))
        self._partitioned: tuple[JoinSalter, DataFrame] | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._partitioned is not None:
            self._partitioned[1].unpersist()
            self._partitioned = None

    def vertices(self) -> DataFrame:
        """Return each vertex's `id`, `degree` and `volume` (the sum of its edge weights)."""
        return self.edges.groupBy(col("src").alias("id")).agg(
            count("*").alias("degree"), F.sum("weight").alias("volume")
        )

    def without_senders(self, vertices: DataFrame) -> Self:
        """Return a copy of the graph without the outgoing edges of the `id`s in `vertices`."""
        excluded_ids = vertices.select(col("id").alias("src"))
        remaining_edges = lookup_join(
            self.edges, excluded_ids, ["src"], "left_anti"
        ).hint("rebalance")
        pruned = copy(self)
        pruned.edges, pruned._partitioned = checkpoint(remaining_edges), None
        return pruned

    def send(self, states: MaterializedFrame) -> DataFrame:
        """Send each row of `states` as a message to all neighbours of its `id`.

        Each message contains the receiver's `id`, the `sender`, the edge `weight`, and the other
        columns of the sender's state.
        """
        senders = states.frame.withColumnRenamed("id", "src")
        if states.fits_broadcast:
            messages = self.edges.join(broadcast(senders), "src")
        else:
            salter, edges = self._partitioned_edges()
            messages = edges.join(salter.replicate(senders), salter.join_keys)
        payload_cols = [name for name in senders.columns if name != "src"]
        return messages.select(
            col("dst").alias("id"), col("src").alias("sender"), "weight", *payload_cols
        )

    def with_state(self, messages: DataFrame, states: MaterializedFrame) -> DataFrame:
        """Left join `messages` to `states` on the receiver's `id`.

        Hot keys are detected from the edges, so messages are computed once and never materialized.
        """
        if states.fits_broadcast:
            return lookup_join(messages, states, ["id"])
        salter, _ = self._partitioned_edges()
        messages_df, states_df = (
            df.withColumnRenamed("id", "src") for df in (messages, states.frame)
        )
        salted = salter.spread(messages_df, by=xxhash64(*messages_df.columns))
        joined = salted.join(salter.replicate(states_df), salter.join_keys, "left")
        return joined.drop(SALT).withColumnRenamed("src", "id")

    def inflows(self, states: MaterializedFrame, value: Column) -> DataFrame:
        """Return `id` and `inflow` rows that, summed by `id`, give the edge-weighted sum of `value`
        over the states of each vertex's neighbours.
        """
        return self.send(states).select("id", (value * col("weight")).alias("inflow"))

    def _partitioned_edges(self) -> tuple[JoinSalter, DataFrame]:
        """Return the salter and cached edges, shuffled and sorted once with hot keys salted."""
        if self._partitioned is None:
            salter = JoinSalter(self.edges, ["src"])
            edges = salter.spread(self.edges, by=xxhash64("dst"))
            self._partitioned = (
                salter,
                edges.sortWithinPartitions(*salter.join_keys).persist(),
            )
        return self._partitioned
