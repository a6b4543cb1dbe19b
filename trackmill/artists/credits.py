"""The many-to-many relationship between tracks and their credited artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from trackmill.functions.numbers import is_digits
from trackmill.functions.text import list_entries
from trackmill.operators.joins import lookup_join


def track_credits(tracks: DataFrame) -> DataFrame:
    """Explode each track into one row per credited `artist_id`; `credit_no` 1 is the lead."""
    entries = posexplode(list_entries(col("id_artists"))).alias(
        "credit_no", "artist_id"
    )
    exploded = tracks.select("*", entries).drop("id_artists")
    return exploded.withColumn("credit_no", col("credit_no") + 1)


def credit_bridge(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the track-artist bridge table with attributes of the track and any matching artist."""
    artist_dim = artists.select(
        col("id").alias("artist_id"),
        lit(True).alias("is_listed"),
        col("name").alias("artist_name"),
        "followers",
        col("popularity").alias("artist_popularity"),
    )
    return lookup_join(
        track_credits(tracks), artist_dim, ["artist_id"], costly_facts=True
    ).select(
        col("id").alias("track_id"),
        "artist_id",
        "credit_no",
        "release_year",
        col("popularity").alias("track_popularity"),
        col("is_listed").isNotNull().alias("is_listed"),
        "artist_name",
        "followers",
        "artist_popularity",
    )


def orphan_credits(tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Find credited artists missing from silver: `rejected` by cleaning or `absent` from raw."""
    credit_counts = (
        track_credits(tracks)
        .groupBy("artist_id")
        .agg(
            count("*").alias("total_tracks"),
            count_if(col("credit_no") == 1).alias("lead_tracks"),
            F.min("id").alias("example_track_id"),
        )
    )
    valid_row_counts = raw_artists.groupBy(col("id").alias("artist_id")).agg(
        count_if(is_digits(col("popularity"))).alias("valid_rows")
    )
    valid_rows = col("valid_rows")
    reason = when(valid_rows.isNull(), "absent").when(valid_rows == 0, "rejected")
    return (
        credit_counts.join(valid_row_counts, "artist_id", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "artist_id", "reason", "total_tracks", "lead_tracks", "example_track_id"
        )
    )
