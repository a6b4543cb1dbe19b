"""K-means clustering on audio features, as a learned alternative to fixed buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    sqrt,
    when,
)

from trackmill.functions.ranges import in_valid_range
from trackmill.operators.aggregates import group_count
from trackmill.operators.rows import create_small_table
from trackmill.schema import UNIT_FEATURES
from trackmill.sources.scratch import checkpoint, measure

Centres = Sequence[Sequence[float]]

# Clustering has converged once at most this fraction of tracks would be reassigned.
_MAX_REASSIGNED_FRACTION = 0.01
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class Clustering:
    """Each track's `cluster_id` and `distance` to its centre, and each cluster's size and centre."""

    assignments: DataFrame
    centres: DataFrame


def cluster_by_audio_features(
    tracks: DataFrame, k: int = 8, seed: int = 0
) -> Clustering:
    """Cluster the deduplicated tracks whose unit features are all valid.

    All `k` clusters are non-empty if there are at least `k` distinct feature vectors, and each
    centre is exactly the mean of its tracks.
    """
    valid_tracks = tracks.select("id", *UNIT_FEATURES)
    for name in UNIT_FEATURES:
        valid_tracks = valid_tracks.filter(in_valid_range(name))
    valid_tracks = checkpoint(valid_tracks)
    points = measure(group_count(valid_tracks, UNIT_FEATURES, "tracks"))

    k = min(k, points.rows)
    if k > 1:
        vectors = points.frame.withColumn(
            "features", array_to_vector(array(*UNIT_FEATURES))
        )
        estimator = KMeans(
            k=k, weightCol="tracks", seed=seed, tol=2e-3, maxIter=_MAX_ITERATIONS
        )
        centres = [
            centre.tolist() for centre in estimator.fit(vectors).clusterCenters()
        ]
    else:
        centres = [[0.0] * len(UNIT_FEATURES)]
    centres, clusters = _refine_centres(points.frame, centres, k)

    means = [cluster.centre for cluster in clusters] or centres
    assignments = valid_tracks.withColumn(
        "cluster_id", _nearest_centre(centres)
    ).select(
        "id",
        "cluster_id",
        sqrt(_squared_distances(means)[col("cluster_id")]).alias("distance"),
    )
    cluster_summary = create_small_table(
        tracks.sparkSession,
        [(cluster.cluster_id, cluster.tracks, *cluster.centre) for cluster in clusters],
        "cluster_id int, cluster_size bigint, "
        + ", ".join(f"{c} double" for c in UNIT_FEATURES),
    )
    return Clustering(assignments, cluster_summary)


def _refine_centres(
    points: DataFrame, centres: Centres, k: int
) -> tuple[Centres, list[Row]]:
    """Reseed empty clusters and update the centres until the assignments converge.

    Returns the centres used for assignment and the resulting cluster summaries. Each iteration
    lowers the sum of squares, so centres repeat only if points are numerically indistinguishable.
    """
    clusters, seen_centres = _summarise_clusters(points, centres), []
    while k > 1:
        if centres in seen_centres:
            raise ArithmeticError(
                f"the sounds cannot be divided into {k} settled clusters"
            )
        seen_centres.append(centres)
        if len(clusters) < k:
            min_sq_distance = array_min(_squared_distances(centres))
            farthest_point = (
                points.orderBy(min_sq_distance.desc()).select(*UNIT_FEATURES).first()
            )
            centres = [
                *(centres[cluster.cluster_id] for cluster in clusters),
                list(farthest_point),
            ]
        else:
            means = [cluster.centre for cluster in clusters]
            reassigned = when(
                _nearest_centre(centres) != _nearest_centre(means), col("tracks")
            ).otherwise(0)
            if (
                points.agg(F.sum(reassigned) / F.sum("tracks")).first()[0]
                <= _MAX_REASSIGNED_FRACTION
            ):
                break
            centres = means
        clusters = _summarise_clusters(points, centres)
    return centres, clusters


def _summarise_clusters(points: DataFrame, centres: Centres) -> list[Row]:
    """Collect the `cluster_id`, `tracks` count and mean `centre` of each non-empty cluster."""
    means = [
        F.sum(col(name) * col("tracks")) / F.sum("tracks") for name in UNIT_FEATURES
    ]
    grouped = points.groupBy(_nearest_centre(centres).alias("cluster_id"))
    cluster_stats = grouped.agg(
        F.sum("tracks").alias("tracks"), array(*means).alias("centre")
    )
    return sorted(cluster_stats.collect())


def _squared_distances(centres: Centres) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        diffs = [f"({name} - {value!r}D)" for name, value in zip(UNIT_FEATURES, centre)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    # A single SQL expression takes one JVM call, whereas Column operators would take hundreds.
    return expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
