"""Reissue detection and audio similarity search over deduplicated tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, struct, xxhash64

from trackmill.functions.text import first_entry, plain_title
from trackmill.operators.aggregates import group_count
from trackmill.operators.joins import lookup_join
from trackmill.operators.neighbours import nearest_neighbours
from trackmill.operators.rows import derive_once
from trackmill.operators.runs import number_runs
from trackmill.schema import UNIT_FEATURES
from trackmill.sources.scratch import checkpoint, spool


def group_reissues(tracks: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """Link remasters and re-releases to the earliest track of the same recording.

    Tracks with the same lead artist and normalised title form one recording as long as the gaps
    between their sorted durations are at most `tolerance_ms`. Tracks with no reissue are excluded.
    """
    song_keys = ["lead_id", "title"]
    keyed = derive_once(
        tracks.filter(col("duration_ms") > 0),
        lead_id=first_entry(col("id_artists")),
        title=plain_title(col("name")),
        slot=floor(col("duration_ms") / (tolerance_ms + 1)),
    ).filter(col("lead_id").isNotNull() & (col("title") != ""))
    candidates = _filter_duplicate_keys(
        keyed.select("id", "release_year", "duration_ms", *song_keys, "slot"), song_keys
    )

    duration_buckets = candidates.groupBy(*song_keys, "slot").agg(
        F.min("duration_ms").alias("shortest"),
        F.max("duration_ms").alias("longest"),
        count("*").alias("tracks"),
        F.min(struct("release_year", "id")).alias("earliest"),
    )
    recording_window = Window.partitionBy(*song_keys, "recording_no")
    groups = number_runs(
        duration_buckets,
        song_keys,
        "shortest",
        "longest",
        lit(tolerance_ms),
        "recording_no",
    )
    reissued = groups.select(
        *song_keys,
        "slot",
        F.min("earliest").over(recording_window).alias("original"),
        F.sum("tracks").over(recording_window).alias("group_size"),
    ).filter(col("group_size") > 1)
    return lookup_join(candidates, reissued, [*song_keys, "slot"], "inner").select(
        "id",
        col("original.id").alias("original_id"),
        "group_size",
        (col("release_year") - col("original.release_year")).alias("years_after"),
    )


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows with duplicate `keys`. Hash collisions can add rare false positives."""
    hashed = spool(df.withColumn("key_hash", xxhash64(*keys)))
    duplicate_hashes = (
        group_count(hashed, ["key_hash"]).filter(col("rows") > 1).select("key_hash")
    )
    return checkpoint(
        lookup_join(hashed, duplicate_hashes, ["key_hash"], "left_semi").drop(
            "key_hash"
        )
    )


def similar_tracks(tracks: DataFrame, k: int = 5, reach: float = 0.5) -> DataFrame:
    """Find each track's `k` nearest neighbours by unit features, skipping tracks missing any.

    The default `reach` gives well over 90% recall; a `reach` of 1 makes the search exact.
    """
    complete_tracks = tracks.dropna(subset=UNIT_FEATURES)
    points = complete_tracks.select("id", array(*UNIT_FEATURES).alias("vector"))
    return nearest_neighbours(points, k, reach)
