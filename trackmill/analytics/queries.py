"""Query entry points that run track analytics on a catalogue directory."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.analytics import breakdowns, features, rankings, sketches
from trackmill.plans.catalogue import Catalogue
from trackmill.sources.lake import Lake


def yearly_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and five-year moving means of popularity, duration and audio features."""
    return breakdowns.yearly_trends(Catalogue(spark, data_dir).base_tracks())


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube over decade, popularity bucket and instrumentalness bucket."""
    return breakdowns.catalogue_cube(Catalogue(spark, data_dir).base_tracks())


def decade_popularity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each decade's track counts by popularity bucket and add its share of all hits."""
    return breakdowns.popularity_pivot(Catalogue(spark, data_dir).base_tracks())


def key_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track count, share and mean popularity by decade and musical key."""
    return breakdowns.key_mode_summary(Catalogue(spark, data_dir).base_tracks())


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of each measure per decade."""
    return features.feature_quantiles(Catalogue(spark, data_dir).base_tracks())


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each 0-to-1 audio feature per popularity bucket."""
    return features.feature_histograms(Catalogue(spark, data_dir).base_tracks())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of popularity, duration and audio features per decade."""
    return features.feature_correlations(Catalogue(spark, data_dir).base_tracks())


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose duration, loudness or tempo is an outlier for their decade."""
    tracks = Catalogue(spark, data_dir).unique_tracks(
        "id", "decade", *features.OUTLIER_MEASURES
    )
    return features.feature_outliers(tracks)


def top_tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular tracks per release year."""
    columns = ["id", "name", "artists", "popularity", "release_year"]
    return rankings.top_tracks_per_year(
        Catalogue(spark, data_dir).unique_tracks(*columns)
    )


def era_adjusted_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's popularity percentile within its decade, for comparison across eras."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id", "decade", "popularity")
    return rankings.era_adjusted_popularity(tracks)


def decade_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 tracks per decade for manual review, with sampling weights."""
    tracks = Catalogue(spark, data_dir).unique_tracks(
        "id", "decade", "name", "popularity"
    )
    return rankings.listening_sample(tracks)


def sorted_catalogue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalogue, sorted by decade and bucket for browsing."""
    columns = ["id", "name", "decade", "popularity", "instrumentalness"]
    tracks = Catalogue(spark, data_dir).unique_tracks(*columns)
    return rankings.export_sorted_catalogue(
        tracks, Lake.of_session(spark).gold("sorted_catalogue")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per year, per decade and overall."""
    return sketches.distinct_counts(Catalogue(spark, data_dir).base_tracks())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each audio feature per release year."""
    return sketches.approx_feature_percentiles(Catalogue(spark, data_dir).base_tracks())


def approx_prolific_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists estimated to account for at least 0.1% of all credits."""
    return sketches.prolific_artists(Catalogue(spark, data_dir).base_tracks())
