"""Standalone queries for each refresh step, for debugging incorrect metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trackmill.functions import bands, dates, numbers
from trackmill.operators import aggregates, ordering, rows
from trackmill.plans.catalogue import Catalogue
from trackmill.plans.gold import POPULARITY_MEANS, with_buckets
from trackmill.plans.silver import TRACKS_TABLE
from trackmill.schema import AUDIO_FEATURES, MIN_RELEASE_YEAR, TRACK_NUMERIC_TYPES
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet, read_parquet


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tracks exactly as stored."""
    return read_parquet(spark, f"{data_dir}/raw_tracks.parquet")


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tracks to a Parquet table and read them back."""
    silver_df = Catalogue(spark, data_dir).silver_tracks()
    return overwrite_parquet(silver_df, Lake.scratch(spark).silver(TRACKS_TABLE))


def filter_date_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tracks that pass validation, before casting."""
    return rows.filter_date_shape(
        Catalogue(spark, data_dir).table("raw_tracks"), "release_date"
    )


def filter_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw artists that pass validation, before casting."""
    return rows.filter_digits(
        Catalogue(spark, data_dir).table("raw_artists"), "popularity"
    )


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release dates that meet the gold layer's minimum year."""
    return rows.filter_min_year(
        release_year(spark, data_dir), "release_year", MIN_RELEASE_YEAR
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of all raw tracks, including those that fail validation."""
    return rows.cast_columns(
        Catalogue(spark, data_dir).table("raw_tracks"), TRACK_NUMERIC_TYPES
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, decade and duration in minutes for silver tracks, before the year cutoff."""
    silver_df = (
        Catalogue(spark, data_dir)
        .silver_tracks()
        .select("id", "release_date", "duration_ms")
    )
    year = dates.release_year(col("release_date"))
    minutes = numbers.duration_minutes(col("duration_ms"))
    return rows.derive_columns(
        silver_df,
        {
            "release_year": year,
            "decade": dates.decade(year),
            "duration_minutes": minutes,
        },
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver tracks without the audio feature columns."""
    return rows.project_columns(
        Catalogue(spark, data_dir).silver_tracks(), drop=AUDIO_FEATURES
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver track's release year, or null for an invalid calendar date."""
    return derive_columns(spark, data_dir).select("id", "release_date", "release_year")


def decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver track's decade."""
    return derive_columns(spark, data_dir).select("id", "release_year", "decade")


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver track's duration in minutes."""
    return derive_columns(spark, data_dir).select(
        "id", "duration_ms", "duration_minutes"
    )


def popularity_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base track's popularity bucket."""
    return _read_bucketed_tracks(spark, data_dir).select(
        "id", "popularity", "popularity_bucket"
    )


def instrumentalness_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base track's instrumentalness bucket."""
    return _read_bucketed_tracks(spark, data_dir).select(
        "id", "instrumentalness", "instrumentalness_bucket"
    )


def label_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base track's popularity and instrumentalness buckets with their sort ranks."""
    popularity = col("popularity_bucket")
    instrumentalness = col("instrumentalness_bucket")
    return _read_bucketed_tracks(spark, data_dir).select(
        "id",
        popularity,
        bands.label_rank(popularity, bands.POPULARITY_ORDER).alias("popularity_rank"),
        instrumentalness,
        bands.label_rank(instrumentalness, bands.INSTRUMENTALNESS_ORDER).alias(
            "instrumentalness_rank"
        ),
    )


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of explicit tracks per release year."""
    explicit_pct = numbers.percentage(F.sum("explicit"), count("*"))
    tracks_by_year = Catalogue(spark, data_dir).base_tracks().groupBy("release_year")
    return tracks_by_year.agg(explicit_pct.alias("explicit_percentage"))


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each base track's duration and instrumentalness to the gold tables' precision."""
    minutes = numbers.round_half_up(col("duration_minutes"), 2).alias(
        "duration_minutes"
    )
    instrumentalness = numbers.round_half_up(col("instrumentalness"), 3).alias(
        "instrumentalness"
    )
    return (
        Catalogue(spark, data_dir).base_tracks().select("id", minutes, instrumentalness)
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count base tracks per decade and instrumentalness bucket."""
    keys = ["decade", "instrumentalness_bucket"]
    return aggregates.group_count(
        _read_bucketed_tracks(spark, data_dir), keys, "total_tracks"
    )


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded means of duration and audio features per decade."""
    base_df = Catalogue(spark, data_dir).base_tracks()
    return aggregates.group_means(base_df, ["decade"], POPULARITY_MEANS)


def group_flag_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count explicit tracks per decade."""
    base_df = Catalogue(spark, data_dir).base_tracks()
    return aggregates.group_flag_sum(base_df, ["decade"], "explicit")


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort base tracks by release date."""
    keys = ["decade", "release_date", "id"]
    return ordering.sort_by_keys(
        Catalogue(spark, data_dir).base_tracks().select(*keys), keys
    )


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort base tracks by decade, then by popularity bucket from `Top Hits` to `Low`."""
    tracks = _read_bucketed_tracks(spark, data_dir).select(
        "decade", "popularity_bucket", "id"
    )
    return ordering.sort_by_label(
        tracks, "popularity_bucket", bands.POPULARITY_ORDER, ["decade"]
    )


def _read_bucketed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_buckets(Catalogue(spark, data_dir).base_tracks())
