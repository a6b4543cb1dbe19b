"""Classify releases as singles, EPs, albums or compilations based on their track lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, try_divide, when

from trackmill.artists.summaries import best_track_sort_key
from trackmill.functions.numbers import duration_minutes
from trackmill.functions.text import first_entry
from trackmill.operators.joins import lookup_join

# Thresholds for classifying a release as a single, EP or album.
MAX_SINGLE_TRACKS = 3
MAX_EP_TRACKS = 6
MIN_ALBUM_MINUTES = 30


def release_summary(release_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each release's lead artist, type, duration and popularity from deduplicated `tracks`.

    `lead_id` is the lead artist on more than half of the release's tracks. A release with up to
    three tracks is a `single`, regardless of duration. A larger release is a `compilation` if it
    has no majority lead artist, an `album` if it has at least seven tracks or 30 minutes, and
    otherwise an `ep`. Duplicate listings count once, and `release_year` is the latest track's year.
    """
    track_attrs = tracks.select(
        "id",
        first_entry(col("id_artists")).alias("lead_id"),
        when(col("duration_ms") > 0, col("duration_ms")).alias("duration_ms"),
        "popularity",
        "release_year",
    )
    unique_listings = release_tracks.select(
        "release_id", col("track_id").alias("id")
    ).distinct()
    lead_totals = (
        lookup_join(unique_listings, track_attrs, ["id"], "inner", costly_facts=True)
        .groupBy("release_id", "lead_id")
        .agg(
            count("*").alias("tracks"),
            F.sum("duration_ms").alias("duration_ms"),
            F.sum("popularity").alias("points"),
            count("popularity").alias("scored"),
            F.max("release_year").alias("release_year"),
            F.min(best_track_sort_key()).alias("best"),
        )
    )
    track_count = F.sum("tracks")
    total_minutes = duration_minutes(F.sum("duration_ms"))
    majority_lead_id = when(
        2 * F.max("tracks") > track_count, max_by("lead_id", "tracks")
    )
    release_type = (
        when(track_count <= MAX_SINGLE_TRACKS, "single")
        .when(majority_lead_id.isNull(), "compilation")
        .when(
            (track_count > MAX_EP_TRACKS) | (total_minutes >= MIN_ALBUM_MINUTES),
            "album",
        )
        .otherwise("ep")
    )
    return lead_totals.groupBy("release_id").agg(
        majority_lead_id.alias("lead_id"),
        release_type.alias("release_type"),
        F.max("release_year").alias("release_year"),
        track_count.alias("total_tracks"),
        total_minutes.alias("total_minutes"),
        try_divide(F.sum("points"), F.sum("scored")).alias("avg_popularity"),
        F.min("best")["id"].alias("top_track_id"),
    )
