"""Change feed queries over a catalogue directory. Tables are written to the session's lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackmill.changes import followers, history
from trackmill.changes.daily_summary import update_daily_summary
from trackmill.changes.merge import ArtistStore, TrackStore
from trackmill.changes.movers import weekly_movers
from trackmill.changes.year_partitions import TracksByYear
from trackmill.plans.catalogue import Catalogue
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet

NEWEST_DELIVERY_START = datetime(2026, 2, 1)


def silver_tracks_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all upserts and deletes into the silver tracks table and return the result."""
    catalogue = Catalogue(spark, data_dir)
    store = TrackStore(Lake.of_session(spark))
    store.load(catalogue.silver_tracks())
    store.merge(catalogue.table("track_updates"))
    return store.read()


def silver_artists_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all partial updates to the silver artists table and return the result."""
    catalogue = Catalogue(spark, data_dir)
    store = ArtistStore(Lake.of_session(spark))
    store.load(catalogue.unique_artists())
    store.merge(catalogue.table("artist_updates"))
    return store.read()


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of track name, popularity, explicit flag and release date."""
    versions = history.track_history(Catalogue(spark, data_dir).table("track_updates"))
    return overwrite_parquet(versions, Lake.of_session(spark).silver("track_history"))


def catalogue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added, removed or changed by the updates, with their changed columns."""
    catalogue = Catalogue(spark, data_dir)
    return history.diff_after_updates(
        catalogue.silver_tracks(), catalogue.table("track_updates")
    )


def incremental_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the end-of-day decade summary for each day on which updates arrived."""
    catalogue = Catalogue(spark, data_dir)
    updates = catalogue.table("track_updates")
    return update_daily_summary(
        catalogue.silver_tracks(), updates, Lake.of_session(spark)
    )


def year_partition_refresh(
    spark: SparkSession, data_dir: str, delivery_start: datetime = NEWEST_DELIVERY_START
) -> DataFrame:
    """Apply the latest batch of updates and report which year partitions were rewritten."""
    catalogue = Catalogue(spark, data_dir)
    table = TracksByYear(Lake.of_session(spark))
    updates = catalogue.table("track_updates")
    table.load(catalogue.silver_tracks(), updates, before=delivery_start)
    return table.refresh(updates, since=delivery_start)


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten tracks by popularity gain and top ten by loss."""
    catalogue = Catalogue(spark, data_dir)
    tracks = catalogue.unique_tracks("id", "popularity")
    return weekly_movers(tracks, catalogue.table("track_updates"))


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly follower counts and growth per updated artist, forward-filling gaps."""
    return followers.weekly_follower_growth(
        Catalogue(spark, data_dir).table("artist_updates")
    )


def updates_with_artist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track upsert with its lead artist's follower count as of the event time."""
    catalogue = Catalogue(spark, data_dir)
    return followers.upserts_with_followers(
        catalogue.table("track_updates"),
        catalogue.table("artist_updates"),
        catalogue.unique_artists(),
    )
