"""Collaboration graph queries that run against a catalogue directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.network import collaborations
from trackmill.plans.catalogue import Catalogue


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared track count, year range and mean popularity per collaborating pair."""
    tracks = Catalogue(spark, data_dir).unique_tracks(
        "id_artists", "release_year", "popularity"
    )
    return collaborations.collaborations(tracks)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id_artists")
    return collaborations.collaboration_components(tracks)


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return collaborations.artist_influence(
        Catalogue(spark, data_dir).unique_tracks("id_artists")
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each artist to the highest-degree artist."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id_artists")
    return collaborations.collaboration_distance(tracks)


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genres to untagged artists from their collaborators."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id_artists")
    return collaborations.propagate_genres(tracks, catalogue.unique_artists())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities in the collaboration graph."""
    return collaborations.artist_communities(
        Catalogue(spark, data_dir).unique_tracks("id_artists")
    )
