"""Connected components using the alternating star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, some, when

from trackmill.operators.joins import lookup_join
from trackmill.sources.scratch import measure, spool


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest id in each vertex's connected component.

    `vertices` must have one row per `id`. `edges` has the columns `src` and `dst`; direction is
    ignored and duplicates are allowed.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    canonical_edges = edges.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    current_edges = canonical_edges.filter(high != low)

    while True:
        unique_edges = measure(current_edges.distinct(), spool)

        # Large star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
        min_neighbours = (
            unique_edges.frame.groupBy("high").agg(F.min(low)).toDF("low", "parent")
        )
        rewired = lookup_join(
            unique_edges.frame, unique_edges.bounding(min_neighbours), ["low"]
        ).select(
            high, coalesce(parent, low).alias("low"), parent.isNotNull().alias("moved")
        )
        stars = rewired.groupBy("high").agg(
            F.min(low).alias("parent"),
            (some("moved") | (F.min(low) < F.max(low))).alias("open"),
        )
        parents = measure(stars, open=count_if("open"))
        if parents.metrics["open"] == 0:
            break

        # Small star: connect each vertex and its smaller neighbours to the smallest of them.
        current_edges = lookup_join(
            rewired, parents, ["high"], costly_facts=True
        ).select(
            when(low == parent, high).otherwise(low).alias("high"), parent.alias("low")
        )

    roots = parents.frame.select(high.alias("id"), parent.alias("component"))
    return vertices.join(roots, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
