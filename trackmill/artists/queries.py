"""Artist query entry points for a catalogue directory. Tables are written to the session's lake."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.artists import genres, releases, summaries
from trackmill.artists.credits import credit_bridge, orphan_credits
from trackmill.plans.catalogue import Catalogue
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet


def track_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver bridge table linking tracks to their credited artists."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id", "id_artists", "release_year", "popularity")
    bridge = credit_bridge(tracks, catalogue.unique_artists())
    return overwrite_parquet(
        bridge, Lake.of_session(spark).silver("track_artist_credits")
    )


def orphan_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited artists that are missing from the silver artist table."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id", "id_artists")
    return orphan_credits(tracks, catalogue.table("raw_artists"))


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of each artist's track counts, career span and top track."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks(
        "id", "id_artists", "release_year", "popularity", "explicit"
    )
    summary = summaries.artist_summary(tracks, catalogue.unique_artists())
    return overwrite_parquet(summary, Lake.of_session(spark).gold("artist_summary"))


def release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each release with its lead artist and type: single, EP, album or compilation."""
    catalogue = Catalogue(spark, data_dir)
    columns = ["id", "id_artists", "duration_ms", "popularity", "release_year"]
    tracks = catalogue.unique_tracks(*columns)
    return releases.release_summary(catalogue.table("release_tracks"), tracks)


def top_artists_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per decade by total track popularity."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id_artists", "decade", "popularity")
    return summaries.top_artists_per_decade(tracks, catalogue.unique_artists())


def follower_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise track popularity and audio features by the lead artist's follower tier."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks(
        "id_artists", "popularity", "danceability", "energy"
    )
    return summaries.follower_tier_summary(tracks, catalogue.unique_artists())


def artist_career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's active periods, separated by gaps between releases."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id_artists", "release_year")
    return summaries.career_spells(tracks)


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist retention across decades for each debut-decade cohort."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id_artists", "decade")
    return summaries.debut_cohort_retention(tracks)


def catalogue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each decade's tracks are among a few artists."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id_artists", "decade")
    return summaries.catalogue_concentration(tracks)


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of track counts, share and feature means per genre and decade."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks(
        "id_artists", "decade", "explicit", "popularity", "energy", "instrumentalness"
    )
    summary = genres.genre_decade_summary(tracks, catalogue.unique_artists())
    return overwrite_parquet(
        summary, Lake.of_session(spark).gold("genre_decade_summary")
    )


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs across artists."""
    return genres.genre_affinity(Catalogue(spark, data_dir).unique_artists())
