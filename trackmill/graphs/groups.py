"""A graph in which the members of each group form a clique.

A clique's edge count is quadratic in its size, so only small groups are expanded into edges. Large
groups store one membership row per member: values are aggregated by group and joined back.
"""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from trackmill.graphs.graph import Graph
from trackmill.operators.aggregates import group_count
from trackmill.operators.cooccurrence import member_pairs
from trackmill.operators.joins import lookup_join
from trackmill.sources.scratch import MaterializedFrame, checkpoint, measure, spool

# Up to this group size, a few dozen edges per member cost less than the extra membership joins.
MAX_PAIRED_MEMBERS = 64


class GroupGraph(Graph):
    """A graph built from distinct, sorted `members` arrays, each with one `weight` for its edges.

    `edges` contains only the pairs from small groups, and `send` uses only those edges. The other
    methods also account for large groups.
    """

    def __init__(self, groups: DataFrame, max_paired: int = MAX_PAIRED_MEMBERS) -> None:
        size = F.size("members")
        materialized = measure(
            groups.filter(size > 1), large=count_if(size > max_paired)
        )
        pairs = member_pairs(
            materialized.frame.filter(size <= max_paired), "members", "src", "dst"
        )
        super().__init__(
            pairs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )

        self._max_paired = max_paired
        self._seats = None
        self._circles = None
        if materialized.metrics["large"]:
            group_id = sha2(to_json("members"), 256).alias("group")
            large_groups = materialized.frame.filter(size > max_paired).select(
                "*", group_id, size.alias("size")
            )
            memberships = large_groups.select(
                explode("members").alias("id"), "group", "weight", "size"
            )
            self._seats = spool(memberships.repartition("id"))
            # `circle` is a vertex's set of large groups. Vertices with the same set share their
            # large-group neighbours.
            group_set = sort_array(collect_list("group")).alias("circle")
            self._circles = measure(self._seats.groupBy("id").agg(group_set), spool)

    def vertices(self) -> DataFrame:
        if self._seats is None:
            return super().vertices()
        group_sets = self._circles.frame
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                self._circles.bounding(group_sets.toDF(endpoint, f"{endpoint}_circle")),
                [endpoint],
            )
        shares_large_group = coalesce(
            arrays_overlap("src_circle", "dst_circle"), lit(False)
        )
        contributions = (
            edges.select("src", (~shares_large_group).cast("bigint"), "weight")
            .union(self._seats.select("id", lit(0), col("weight") * (col("size") - 1)))
            .union(
                lookup_join(group_sets, self._partners(), ["circle"]).select(
                    "id", "partners", lit(0)
                )
            )
        )
        totals = (
            contributions.toDF("id", "degree", "volume")
            .groupBy("id")
            .sum("degree", "volume")
        )
        return totals.toDF("id", "degree", "volume")

    def without_senders(self, vertices: DataFrame) -> Self:
        pruned = super().without_senders(vertices)
        if self._seats is not None:
            pruned._seats = spool(
                lookup_join(self._seats, vertices.select("id"), ["id"], "left_anti")
            )
        return pruned

    def inflows(self, states: MaterializedFrame, value: Column) -> DataFrame:
        inflows = super().inflows(states, value)
        if self._seats is None:
            return inflows
        member_states = lookup_join(self._seats, states, ["id"])
        member_values = checkpoint(
            member_states.select("id", "group", "weight", value.alias("own")).fillna(0)
        )
        group_totals = member_values.groupBy("group").agg(F.sum("own").alias("total"))
        group_inflow = col("weight") * (col("total") - col("own"))
        return inflows.union(
            lookup_join(member_values, group_totals, ["group"]).select(
                "id", group_inflow
            )
        )

    def least_senders(self, senders: MaterializedFrame) -> DataFrame:
        """Return the minimum adjacent `sender` for each neighbour `id` of `senders`.

        The result is only valid for vertices that are not themselves in `senders`.
        """
        senders = senders.bounding(senders.frame.select("id"))
        messages = self.send(senders).select("id", "sender")
        if self._seats is not None:
            sender_memberships = lookup_join(self._seats, senders, ["id"], "left_semi")
            min_senders = sender_memberships.groupBy("group").agg(
                F.min("id").alias("sender")
            )
            group_messages = lookup_join(self._seats, min_senders, ["group"], "inner")
            messages = messages.union(group_messages.select("id", "sender"))
        return messages.groupBy("id").agg(F.min("sender").alias("sender"))

    def heaviest_labels(self, senders: MaterializedFrame) -> DataFrame:
        """Return the `label` with the highest total weight for each neighbour `id` of `senders`.

        Ties go to the smallest label. The result is only valid for vertices not in `senders`.
        """
        votes = _sum_label_votes(self.send(senders), "id")
        if self._seats is not None:
            group_votes = _sum_label_votes(
                lookup_join(self._seats, senders, ["id"], "inner"), "group"
            )
            group_sets = self._circles.frame.select("circle").distinct()
            exploded_votes = group_sets.withColumn("group", explode("circle")).join(
                spool(group_votes), "group"
            )
            group_set_votes = measure(
                _sum_label_votes(exploded_votes, "circle").withColumnRenamed(
                    "weight", "shared"
                )
            )
            # Only a label with a direct edge can outweigh the top label of a vertex's group set.
            top_labels = _select_top_labels(
                group_set_votes.frame.toDF("circle", "label", "weight"), "circle"
            )
            votes_with_groups = lookup_join(
                votes, self._circles, ["id"], costly_facts=True
            )
            direct_votes = lookup_join(
                votes_with_groups,
                group_set_votes,
                ["circle", "label"],
                costly_facts=True,
            ).fillna(0)
            total_weight = (col("weight") + col("shared")).alias("weight")
            top_label_votes = lookup_join(
                self._circles.frame, top_labels, ["circle"], "inner"
            )
            votes = direct_votes.select("id", "label", total_weight).unionByName(
                top_label_votes.drop("circle")
            )
        return _select_top_labels(votes, "id").drop("weight")

    def inside_shares(self, labels: MaterializedFrame) -> DataFrame:
        """Return each `id`, its `label`, and the fraction of its volume on same-label edges."""
        messages = self.send(labels).withColumnRenamed("label", "partner_label")
        weight = col("weight")
        is_same_label = col("label") == col("partner_label")
        contributions = lookup_join(messages, labels, ["id"]).select(
            "id", "label", (weight * is_same_label.cast("int")).alias("inside"), weight
        )
        if self._seats is not None:
            member_labels = checkpoint(lookup_join(self._seats, labels, ["id"]))
            with_label_counts = lookup_join(
                member_labels,
                group_count(member_labels, ["group", "label"]),
                ["group", "label"],
            )
            weight_cols = (weight * (col(name) - 1) for name in ("rows", "size"))
            contributions = contributions.union(
                with_label_counts.select("id", "label", *weight_cols)
            )
        share = F.sum("inside") / F.sum(weight)
        return contributions.groupBy("id", "label").agg(share.alias("inside_share"))

    def links_with_hubs(self) -> DataFrame:
        """Return the small-group edges, plus a star around a virtual hub for each large group.

        A member's edge to a hub weighs as much as all its edges in a group of size `max_paired`.
        """
        edges = self.edges.filter(col("src") < col("dst"))
        if self._seats is None:
            return edges
        hub_weight = col("weight") * (self._max_paired - 1)
        return edges.union(self._seats.select("id", "group", hub_weight))

    def _partners(self) -> DataFrame:
        """Count a vertex's large-group neighbours (`partners`) for each group set (`circle`)."""
        group_set_counts = group_count(self._circles.frame, ["circle"], "vertices")
        exploded = spool(group_set_counts.withColumn("group", explode("circle")))
        overlaps = exploded.drop("vertices").join(
            exploded.toDF("other", "vertices", "group"), "group"
        )
        distinct_overlaps = overlaps.select("circle", "other", "vertices").distinct()
        return distinct_overlaps.groupBy("circle").agg(
            (F.sum("vertices") - 1).alias("partners")
        )


def _sum_label_votes(messages: DataFrame, key_col: str) -> DataFrame:
    return messages.groupBy(key_col, "label").agg(F.sum("weight").alias("weight"))


def _select_top_labels(votes: DataFrame, key_col: str) -> DataFrame:
    best = F.min(struct(-col("weight"), "label", "weight")).alias("best")
    return votes.groupBy(key_col).agg(best).select(key_col, "best.label", "best.weight")
