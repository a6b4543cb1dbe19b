"""Low-dimensional k-nearest-neighbour search using a k-d tree stored as DataFrames.

The tree splits the space into leaves with similar point counts, with one split table per level.
Each point first searches its own leaf, which bounds the distance to its k-th neighbour. It then
searches only the other leaves within that distance. Each task processes one leaf at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trackmill.operators.joins import lookup_join
from trackmill.operators.ordering import top_per_group
from trackmill.session import shuffle_partitions
from trackmill.sources.scratch import MaterializedFrame, checkpoint, measure, spool

LEAF_POINTS = 2048

_MAX_FAN_OUT = 4
# Points per task, sized so that they sort in memory along with their queries and candidates.
_TASK_POINTS = 100_000
_SAMPLE_POINTS_PER_LEAF = 128
_JITTER = 1e-12


def nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, leaf_points: int = LEAF_POINTS
) -> DataFrame:
    """Find the `k` nearest other points for each (`id`, `vector`) row, by Euclidean distance.

    Returns `id`, `neighbour_rank`, `neighbour_id` and `distance`. The search is exact by default.
    A `reach` below 1 trades recall for speed by skipping leaves beyond that fraction of the
    search radius.
    """
    if leaf_points < 8 * k:
        raise ValueError(
            f"leaves of {leaf_points} points are too small for {k} neighbours"
        )
    stored = measure(
        _assign_root_cell(points.select("id", "vector")), axes=F.max(size("vector"))
    )
    num_dims = stored.metrics["axes"] or 1
    assigned = stored.frame.withColumn("site", _add_jitter(num_dims))
    levels = _build_tree(
        assigned.select("cell", "site"), num_dims, stored.rows, leaf_points
    )
    for splits in levels:
        assigned = _assign_child_cells(assigned, splits)

    num_partitions = max(
        shuffle_partitions(points.sparkSession), stored.rows // _TASK_POINTS
    )
    search_own_leaf, search_other_leaf = _make_leaf_search_functions(k)
    id_type = points.schema["id"].dataType.simpleString()
    neighbours_ddl = f"found array<struct<neighbour_id: {id_type}, distance: double>>"

    leaf_groups = (
        assigned.drop("site").repartition(num_partitions, "cell").groupBy("cell")
    )
    schema = f"id {id_type}, vector array<double>, cell bigint, {neighbours_ddl}"
    searched = leaf_groups.applyInArrow(search_own_leaf, schema).withColumnRenamed(
        "cell", "home"
    )
    local_knn = checkpoint(_assign_root_cell(searched))
    neighbours = local_knn.select("id", "found")
    if levels:
        queries = (
            _find_candidate_leaves(local_knn, levels, k, reach)
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )
        leaves = local_knn.select("home", "id", "vector").toDF("leaf", "id", "vector")
        cogrouped = queries.cogroup(
            leaves.repartition(num_partitions, "leaf").groupBy("leaf")
        )
        cross_leaf_knn = cogrouped.applyInArrow(
            search_other_leaf, f"id {id_type}, radius double, {neighbours_ddl}"
        )
        within_radius = F.filter(
            "found", lambda neighbour: neighbour["distance"] < col("radius")
        )
        neighbours = neighbours.union(cross_leaf_knn.select("id", within_radius))
    # Shuffle candidates as two flat arrays to avoid repeating the point ID, then explode and sort.
    packed = neighbours.select(
        "id", "found.neighbour_id", "found.distance"
    ).repartition(num_partitions, "id")
    candidates = packed.select("id", inline(arrays_zip("neighbour_id", "distance")))
    ranked = top_per_group(
        candidates, ["id"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )
    return ranked.select("id", "neighbour_rank", "neighbour_id", "distance")


def _add_jitter(num_dims: int) -> Column:
    """Add tiny deterministic noise to `vector` so that splits can separate identical points."""
    values = [col("vector")[axis] for axis in range(num_dims)]
    noises = [xxhash64("id", lit(axis)) * (_JITTER / 2**63) for axis in range(num_dims)]
    return array(
        *(value + noise * (F.abs(value) + 1) for value, noise in zip(values, noises))
    )


def _assign_root_cell(points: DataFrame) -> DataFrame:
    """Assign the root cell. Materialize the result, or Spark will constant-fold this join key."""
    return points.withColumn("cell", lit(0).cast("bigint"))


def _build_tree(
    points: DataFrame, num_dims: int, num_points: int, leaf_points: int
) -> list[MaterializedFrame]:
    """Build one table per tree level with each `cell`'s split `axis` and thresholds (`cuts`).

    Splits are estimated from a sample. They affect load balancing, but not the result.
    """
    num_leaves = num_points / leaf_points
    if num_leaves <= 1:
        return []
    sample = checkpoint(
        points.sample(min(1.0, _SAMPLE_POINTS_PER_LEAF / leaf_points), seed=0)
    )
    levels = []
    for remaining_levels in range(math.ceil(math.log(num_leaves, _MAX_FAN_OUT)), 0, -1):
        fan_out = min(
            _MAX_FAN_OUT, max(2, math.ceil(num_leaves ** (1 / remaining_levels)))
        )
        levels.append(measure(_choose_splits(sample, num_dims, fan_out), spool))
        sample = _assign_child_cells(sample, levels[-1])
        num_leaves = num_leaves / fan_out
    return levels


def _choose_splits(sample: DataFrame, num_dims: int, fan_out: int) -> DataFrame:
    """Choose the axis and thresholds that split each cell into `fan_out` equal-sized children.

    Picks the axis with the fewest points near the thresholds, since those points must also search
    the adjacent cell. The widest axis is a poor choice for a feature that is mostly zero.
    """
    # Quantiles alternate: first child's median, first threshold, second child's median, and so on.
    probs = lit([step / (2 * fan_out) for step in range(1, 2 * fan_out)])
    quantiles = [
        percentile_approx(col("site")[axis], probs, 200) for axis in range(num_dims)
    ]
    split_indices = range(1, 2 * fan_out - 1, 2)

    def score_axis(values: Column, axis: Column) -> Column:
        widths = [
            greatest(values[n + 1] - values[n - 1], lit(1e-300)) for n in split_indices
        ]
        density = sum(1 / width for width in widths).alias("crowding")
        thresholds = array(*(values[n] for n in split_indices)).alias("cuts")
        return struct(density, axis.alias("axis"), thresholds)

    best_split = array_min(transform(array(*quantiles), score_axis)).alias("best")
    return (
        sample.groupBy("cell").agg(best_split).select("cell", "best.axis", "best.cuts")
    )


def _assign_child_cells(points: DataFrame, splits: MaterializedFrame) -> DataFrame:
    """Assign each point to the child cell that contains its jittered position (`site`)."""
    value = col("site")[col("axis")]
    child = sum(
        when(value > get("cuts", n), 1).otherwise(0) for n in range(_MAX_FAN_OUT - 1)
    )
    joined = lookup_join(points, splits, ["cell"])
    return joined.withColumn("cell", col("cell") * _MAX_FAN_OUT + child).select(
        *points.columns
    )


def _find_candidate_leaves(
    local_knn: DataFrame, levels: list[MaterializedFrame], k: int, reach: float
) -> DataFrame:
    """Pair each point with every other leaf that may contain a neighbour closer than its k-th."""
    radius = coalesce(get("found", k - 1)["distance"], lit(math.inf)).alias("radius")
    # `gaps` holds the per-axis distance from the point to the candidate cell's bounding box.
    zero_gaps = array_repeat(lit(0.0), size("vector")).alias("gaps")
    root_queries = local_knn.select("id", "vector", "home", "cell", radius, zero_gaps)
    queries = root_queries.withColumn("squared_gap", lit(0.0))

    axis, child = col("axis"), col("part")
    value = col("vector")[axis]
    old_gap = col("gaps")[axis]
    gap = greatest(old_gap, get("cuts", child - 1) - value, value - get("cuts", child))
    other_gaps = F.slice("gaps", 1, axis), F.slice("gaps", axis + 2, size("gaps"))
    child_columns = {
        "cell": col("cell") * _MAX_FAN_OUT + child,
        "squared_gap": col("squared_gap") + gap * gap - old_gap * old_gap,
        "gaps": concat(other_gaps[0], array(gap), other_gaps[1]),
    }
    within_reach = sqrt(child_columns["squared_gap"]) < col("radius") * reach
    last_child = coalesce(array_size("cuts"), lit(0))
    for splits in levels:
        queries = (
            lookup_join(queries, splits, ["cell"])
            .fillna({"axis": 0})
            .withColumn("part", explode(sequence(lit(0), last_child)))
            .filter(within_reach)
            .withColumns(child_columns)
            .select(*queries.columns)
        )
    return queries.filter(col("cell") != col("home")).select(
        "cell", "id", "vector", "radius"
    )


def _make_leaf_search_functions(
    k: int,
) -> tuple[Callable[..., pa.Table], Callable[..., pa.Table]]:
    """Return the Arrow functions for within-leaf and cross-leaf neighbour search.

    They are closures so that Python workers do not need to import this package.
    """
    block_size = 128

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def iter_squared_distances(
        sources: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (start row, block) of the squared distance matrix, one matrix product per block."""
        centre = np.median(targets, axis=0)
        # Clip extreme values so that squaring them cannot overflow.
        a, b = ((points - centre).clip(-1e150, 1e150) for points in (sources, targets))
        left = np.c_[a, np.ones(len(a)), (a * a).sum(axis=1)]
        right = np.c_[-2 * b, (b * b).sum(axis=1), np.ones(len(b))].T.copy()
        for start in range(0, len(left), block_size):
            yield start, left[start : start + block_size] @ right

    def find_nearest(queries: pa.Table, leaf: pa.Table, exclude_self: bool) -> pa.Array:
        """Return each query's nearest neighbours in the leaf, in ascending order of distance."""
        sources = to_matrix(queries)
        targets = to_matrix(leaf)
        num_neighbours = min(k, len(targets) - exclude_self)
        indices = np.zeros((len(sources), num_neighbours), dtype=np.int64)
        for start, block in iter_squared_distances(sources, targets):
            if exclude_self:
                np.fill_diagonal(block[:, start:], np.inf)
            for rank in range(num_neighbours):
                closest = block.argmin(axis=1)
                indices[start : start + len(block), rank] = closest
                block[np.arange(len(block)), closest] = np.inf
        distances = np.linalg.norm(sources[:, None] - targets[indices], axis=2)
        columns = [leaf["id"].combine_chunks().take(indices.ravel()), distances.ravel()]
        neighbours = pa.StructArray.from_arrays(columns, ["neighbour_id", "distance"])
        return pa.ListArray.from_arrays(
            np.arange(len(sources) + 1) * num_neighbours, neighbours
        )

    def search_own_leaf(leaf: pa.Table) -> pa.Table:
        neighbours = find_nearest(leaf, leaf, exclude_self=True)
        return leaf.select(["id", "vector", "cell"]).append_column("found", neighbours)

    def search_other_leaf(queries: pa.Table, leaf: pa.Table) -> pa.Table:
        if queries.num_rows and leaf.num_rows:
            # Most queries have no match, so prune by minimum distance before the costlier top-k.
            blocks = iter_squared_distances(to_matrix(queries), to_matrix(leaf))
            min_sq_distances = np.concatenate(
                [block.min(axis=1) for _, block in blocks]
            )
            matched = queries.filter(
                min_sq_distances < queries["radius"].to_numpy() ** 2
            )
            if matched.num_rows:
                neighbours = find_nearest(matched, leaf, exclude_self=False)
                return matched.select(["id", "radius"]).append_column(
                    "found", neighbours
                )
        return pa.table({})

    return search_own_leaf, search_other_leaf
