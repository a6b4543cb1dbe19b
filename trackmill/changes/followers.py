"""Follower count time series derived from the artist change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    when,
)

from trackmill.changes.feed import CHANGE_ORDER, deduplicate_updates, is_delete
from trackmill.functions.dates import week_start
from trackmill.functions.text import first_entry
from trackmill.operators.rows import cast_columns
from trackmill.operators.scans import LastBefore, with_balanced_blocks, scan


def follower_readings(artist_updates: DataFrame) -> DataFrame:
    """Return deduplicated updates that have a parseable follower count, with their `artist_id`."""
    updates = cast_columns(
        deduplicate_updates(artist_updates, ["followers"]), {"followers": "count"}
    )
    readings = updates.filter(col("followers").isNotNull())
    return readings.select(col("id").alias("artist_id"), *CHANGE_ORDER, "followers")


def weekly_follower_growth(artist_updates: DataFrame) -> DataFrame:
    """Return each artist's end-of-week follower counts, from the first reading to the last.

    Weeks without readings are forward-filled. `growth` is the relative week-over-week change, and
    is null unless the previous week's count was positive.
    """
    week = week_start(col("changed_at")).alias("read_week")
    by_artist_week = follower_readings(artist_updates).groupBy("artist_id", week)
    weekly_latest = by_artist_week.agg(
        count("*").alias("readings"),
        max_by("followers", struct(*CHANGE_ORDER)).alias("followers"),
    )
    # The window input is one row per artist and week, regardless of the number of updates.
    window = Window.partitionBy("artist_id").orderBy("read_week")
    fill_until = coalesce(date_sub(lead("read_week").over(window), 7), "read_week")
    filled = weekly_latest.withColumns(
        {"holds_until": fill_until, "last_reading": lag("followers").over(window)}
    ).withColumn(
        "week_start",
        explode(sequence("read_week", "holds_until", expr("INTERVAL 7 DAYS"))),
    )

    has_reading = col("week_start") == col("read_week")
    previous_count = when(has_reading, col("last_reading")).otherwise(col("followers"))
    delta = (col("followers").cast("decimal(20,0)") - previous_count).cast("double")
    return filled.select(
        "artist_id",
        "week_start",
        when(has_reading, col("readings")).otherwise(0).alias("update_count"),
        "followers",
        when(previous_count > 0, delta / previous_count).alias("growth"),
    )


def upserts_with_followers(
    track_updates: DataFrame, artist_updates: DataFrame, artists: DataFrame
) -> DataFrame:
    """Enrich each track upsert with its lead artist's follower count as of the event time.

    This as-of join unions upserts and readings into one timeline per artist and forward-fills the
    last reading, which avoids joining each upsert to all of the artist's readings. `artists` must
    be deduplicated and supplies the initial count, for which `followers_as_of` is null.
    """
    deduplicated = deduplicate_updates(track_updates, ["op", "id_artists"])
    upserts = deduplicated.filter(~is_delete()).select(
        first_entry(col("id_artists")).alias("artist_id"),
        *CHANGE_ORDER,
        col("id").alias("track_id"),
    )
    initial_counts = artists.select(col("id").alias("artist_id"), "followers")
    is_upsert = col("is_upsert")
    timeline = (
        upserts.unionByName(follower_readings(artist_updates), allowMissingColumns=True)
        .unionByName(initial_counts, allowMissingColumns=True)
        .withColumn("is_upsert", col("track_id").isNotNull())
    )

    order_by = ["changed_at", "is_upsert", "update_id"]
    last_reading = LastBefore(when(~is_upsert, struct("followers", "changed_at")))
    with_blocks = with_balanced_blocks(timeline, ["artist_id"], order_by)
    filled = scan(with_blocks, ["artist_id"], order_by, reading=last_reading)
    return filled.filter(is_upsert).select(
        "update_id",
        "track_id",
        "changed_at",
        col("artist_id").alias("lead_id"),
        col("reading.followers").alias("followers"),
        col("reading.changed_at").alias("followers_as_of"),
    )
