"""Medallion layer queries over a catalogue directory. Tables are written to the session's lake."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans.catalogue import Catalogue
from trackmill.plans.gold import build_gold_table
from trackmill.plans.silver import (
    build_silver_artists,
    build_silver_tracks,
    parse_release_dates,
)
from trackmill.plans.unique import deduplicate_tracks_with_conflicts
from trackmill.sources.lake import Lake


def complete_partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed release dates and their original precision."""
    return parse_release_dates(Catalogue(spark, data_dir).table("raw_tracks"))


def silver_artists_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver artists in the legacy layout, where `followers` copies `popularity`."""
    raw_df = Catalogue(spark, data_dir).table("raw_artists")
    return build_silver_artists(
        raw_df, Lake.of_session(spark), followers_from="popularity"
    ).table


def gold_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold base tracks, with release year, decade and duration in minutes."""
    return Catalogue(spark, data_dir).base_tracks()


def unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracks by id, reporting which ids had duplicate or conflicting rows."""
    return deduplicate_tracks_with_conflicts(Catalogue(spark, data_dir).base_tracks())


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of track counts and mean popularity per decade."""
    return _gold_table(spark, data_dir, "decade_summary")


def explicit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with the share of explicit tracks per decade."""
    return _gold_table(spark, data_dir, "explicit_summary")


def popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of mean audio features per popularity bucket."""
    return _gold_table(spark, data_dir, "popularity_summary")


def instrumentalness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of popularity and audio stats per decade and instrumentalness bucket."""
    return _gold_table(spark, data_dir, "instrumentalness_summary")


def _gold_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Lake.of_session(spark)
    build_silver_tracks(Catalogue(spark, data_dir).table("raw_tracks"), lake)
    return build_gold_table(lake, table)
