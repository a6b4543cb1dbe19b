"""Model queries over a catalogue directory. Model tables are written to the session's data lake."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.models import clusters, genres, linear, predictions
from trackmill.models.learning import TRACK_FEATURES
from trackmill.plans.catalogue import Catalogue
from trackmill.schema import AUDIO_FEATURES, UNIT_FEATURES
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet


def popularity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each audio feature, duration and release year on popularity."""
    tracks = Catalogue(spark, data_dir).unique_tracks("popularity", *TRACK_FEATURES)
    return linear.popularity_coefficients(tracks)


def popularity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity for every track, including those with a missing score."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id", "id_artists", "popularity", *TRACK_FEATURES)
    return predictions.predict_popularity(tracks, catalogue.unique_artists())


def explicit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each track is to be explicit, to impute or audit its flag."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id", "explicit", *TRACK_FEATURES)
    return predictions.predict_explicit(tracks)


def release_year_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of tracks that are dropped for a missing release date."""
    return predictions.estimate_release_years(
        Catalogue(spark, data_dir).table("raw_tracks")
    )


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tracks to eight audio clusters and write the centres and sizes to a table."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id", *UNIT_FEATURES)
    clustering = clusters.cluster_by_audio_features(tracks)
    overwrite_parquet(
        clustering.centres, Lake.of_session(spark).gold("audio_cluster_centres")
    )
    return clustering.assignments


def audio_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project audio features onto two principal components and write the axes to a table."""
    tracks = Catalogue(spark, data_dir).unique_tracks("id", *AUDIO_FEATURES)
    pca_result = linear.principal_components(tracks)
    overwrite_parquet(pca_result.axes, Lake.of_session(spark).gold("audio_axes"))
    return pca_result.positions


def artist_genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three genres for each untagged artist based on track features."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id_artists", *TRACK_FEATURES)
    return genres.suggest_genres(tracks, catalogue.unique_artists())
