"""Artist collaboration pairs and per-artist graph metrics.

All functions take deduplicated tracks with `id_artists`. Ids with no artist profile are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    lit,
    size,
    sort_array,
    try_divide,
)

from trackmill.artists.genres import tagged_artists
from trackmill.functions.text import list_entries
from trackmill.graphs.communities import louvain
from trackmill.graphs.components import connected_components
from trackmill.graphs.groups import GroupGraph
from trackmill.graphs.pagerank import pagerank
from trackmill.graphs.traversal import spread
from trackmill.operators.aggregates import group_count
from trackmill.operators.cooccurrence import member_pairs
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import derive_once
from trackmill.sources.scratch import checkpoint, measure


def collaborations(tracks: DataFrame) -> DataFrame:
    """Return the shared track count, year range and mean popularity per collaborating pair."""
    shared_tracks = derive_once(tracks, members=_sorted_artist_ids()).filter(
        size("members") > 1
    )
    lineups = shared_tracks.groupBy("members").agg(
        count("*").alias("tracks"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.sum("popularity").alias("points"),
        count("popularity").alias("scored_tracks"),
    )
    pairs = member_pairs(lineups, "members", "artist_a", "artist_b")
    return pairs.groupBy("artist_a", "artist_b").agg(
        F.sum("tracks").alias("shared_tracks"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(F.sum("points"), F.sum("scored_tracks")).alias("avg_popularity"),
    )


def collaboration_components(tracks: DataFrame) -> DataFrame:
    """Assign each credited artist to a connected component of the collaboration graph.

    Linking each member of a line-up to the first gives the same components as linking all pairs.
    """
    lineups = checkpoint(_count_lineups(tracks))
    edges = lineups.select(
        get("members", 0).alias("src"), explode("members").alias("dst")
    )
    components = checkpoint(connected_components(_credited_artists(lineups), edges))
    sizes = group_count(components, ["component"], "component_size")
    return lookup_join(components, sizes, ["component"]).select(
        col("id").alias("artist_id"),
        col("component").alias("component_id"),
        "component_size",
    )


def artist_influence(tracks: DataFrame) -> DataFrame:
    """Compute each collaborating artist's PageRank, weighted by shared tracks. The mean is 1."""
    with GroupGraph(_count_lineups(tracks)) as graph:
        ranks = pagerank(graph).select("id", "degree", "volume", "rank")
    return ranks.toDF("artist_id", "collaborator_count", "total_weight", "influence")


def collaboration_distance(tracks: DataFrame) -> DataFrame:
    """Compute the distance in `hops` from each collaborating artist to the highest-degree artist.

    `via_artist_id` is the next artist on a shortest path. Both are null if no path exists.
    """
    with GroupGraph(_count_lineups(tracks)) as graph:
        artists = checkpoint(graph.vertices())
        hub = artists.orderBy(desc("degree"), "id").limit(1)
        seeds = hub.select("id", lit(None).cast("string").alias("sender"))
        visited = spread(graph, seeds, GroupGraph.least_senders)
    paths = artists.join(visited, "id", "left").select("id", "step", "sender")
    return paths.toDF("artist_id", "hops", "via_artist_id")


def propagate_genres(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Assign genres to untagged artists by label propagation, weighted by shared tracks.

    Tagged artists are seeded with their first genre at `assigned_round` 0. A genre never changes
    once assigned, and stays null for artists with no path to a tagged artist.
    """
    lineups = checkpoint(_count_lineups(tracks))
    seeds = (
        tagged_artists(artists)
        .select("artist_id", get("genres", 0))
        .toDF("id", "label")
    )
    with GroupGraph(lineups) as graph:
        visited = spread(graph, seeds, GroupGraph.heaviest_labels)
    labelled = (
        _credited_artists(lineups)
        .join(visited, "id", "left")
        .select("id", "label", "step")
    )
    return labelled.toDF("artist_id", "genre", "assigned_round")


def artist_communities(tracks: DataFrame) -> DataFrame:
    """Detect communities of collaborating artists with the Louvain method.

    `community_id` is the community's smallest artist id. `inside_share` is the fraction of an
    artist's collaborations within the community; artists with a low value bridge communities.
    """
    with GroupGraph(_count_lineups(tracks)) as graph:
        labels = measure(louvain(graph.links_with_hubs()).toDF("id", "label"))
        shares = checkpoint(graph.inside_shares(labels))
    communities = shares.groupBy("label").agg(
        F.min("id").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(shares, communities, ["label"]).select(
        col("id").alias("artist_id"), "community_id", "community_size", "inside_share"
    )


def _sorted_artist_ids() -> Column:
    return sort_array(list_entries(col("id_artists")))


def _count_lineups(tracks: DataFrame) -> DataFrame:
    return group_count(tracks, [_sorted_artist_ids().alias("members")], "weight")


def _credited_artists(lineups: DataFrame) -> DataFrame:
    return lineups.select(explode("members").alias("id")).distinct()
