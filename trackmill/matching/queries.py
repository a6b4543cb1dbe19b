"""Matching queries that run against a catalogue directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.matching import names, profiles, tracks
from trackmill.plans.catalogue import Catalogue
from trackmill.schema import UNIT_FEATURES


def reissue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link remasters and re-releases to the original recording."""
    columns = ["id", "name", "id_artists", "duration_ms", "release_year"]
    return tracks.group_reissues(Catalogue(spark, data_dir).unique_tracks(*columns))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return tracks.similar_tracks(
        Catalogue(spark, data_dir).unique_tracks("id", *UNIT_FEATURES)
    )


def artist_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate pairs of duplicate artist profiles by exact or fuzzy name match."""
    return names.match_artist_names(Catalogue(spark, data_dir).unique_artists())


def artist_profile_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each artist profile to its canonical artist id."""
    catalogue = Catalogue(spark, data_dir)
    credited_tracks = catalogue.unique_tracks("id_artists", *UNIT_FEATURES)
    return profiles.resolve_profiles(catalogue.unique_artists(), credited_tracks)
