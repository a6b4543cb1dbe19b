"""Data quality queries over a catalogue directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from trackmill.operators import ordering, reports
from trackmill.operators.rows import union_labelled
from trackmill.plans.catalogue import Catalogue
from trackmill.plans.silver import build_silver_artists, build_silver_tracks
from trackmill.quality import feeds, gaps, impact, profiles, rejects
from trackmill.schema import AUDIO_FEATURES
from trackmill.sources.lake import Lake


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver tracks."""
    return reports.row_count(Catalogue(spark, data_dir).silver_tracks())


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographic min and max release dates of the silver tracks."""
    return reports.column_range(
        Catalogue(spark, data_dir).silver_tracks(), "release_date"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten silver release dates for spot checks."""
    silver_df = Catalogue(spark, data_dir).silver_tracks()
    order_columns = [asc_nulls_last("id"), "release_date"]
    return ordering.preview(silver_df, ["id", "release_date"], order_by=order_columns)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, valid and removed rows in both exports."""
    return rejects.export_validation_counts(*_exports(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables and report their stored column names and types."""
    raw_tracks, raw_artists = _exports(spark, data_dir)
    lake = Lake.of_session(spark)
    return union_labelled(
        "table_name",
        tracks_clean=reports.schema_report(build_silver_tracks(raw_tracks, lake).table),
        artists_clean=reports.schema_report(
            build_silver_artists(raw_artists, lake).table
        ),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, nulls and ranges for the release date and each numeric silver column."""
    return profiles.column_profile(Catalogue(spark, data_dir).silver_tracks())


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range values that reach the gold tables."""
    return profiles.value_range_audit(Catalogue(spark, data_dir).base_tracks())


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row dropped by silver or gold, with its rejection reason."""
    return rejects.quarantine_rejected_rows(
        *_exports(spark, data_dir), Lake.of_session(spark)
    )


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that would fail a strict refresh."""
    return rejects.strict_cast_failures(*_exports(spark, data_dir))


def shifted_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tracks from rows whose title was split across multiple fields."""
    return rejects.repair_shifted_rows(Catalogue(spark, data_dir).table("raw_tracks"))


def conflicting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the track ids with conflicting values in each column."""
    return gaps.conflicting_fields(Catalogue(spark, data_dir).silver_tracks())


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing audio features from the artist or decade mean."""
    tracks = Catalogue(spark, data_dir).unique_tracks(
        "id", "id_artists", "decade", *AUDIO_FEATURES
    )
    return gaps.impute_features(tracks)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how repairing shifted rows and deduplicating would change the decade summary."""
    return impact.cleaning_impact(Catalogue(spark, data_dir).table("raw_tracks"))


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, redeliveries and lateness for both change feeds."""
    catalogue = Catalogue(spark, data_dir)
    return union_labelled(
        "source_table",
        track_updates=feeds.delivery_report(catalogue.table("track_updates")),
        artist_updates=feeds.delivery_report(catalogue.table("artist_updates")),
    )


def update_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of incoming audio features relative to the catalogue."""
    catalogue = Catalogue(spark, data_dir)
    return feeds.feature_drift(
        catalogue.silver_tracks(), catalogue.table("track_updates")
    )


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalogue = Catalogue(spark, data_dir)
    return catalogue.table("raw_tracks"), catalogue.table("raw_artists")
