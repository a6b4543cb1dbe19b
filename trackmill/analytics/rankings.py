"""Ranking, sampling and sorting of deduplicated tracks by year or decade."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, least, lit, xxhash64

from trackmill.functions.bands import (
    INSTRUMENTALNESS_ORDER,
    POPULARITY_ORDER,
    label_rank,
)
from trackmill.functions.ranges import in_valid_range
from trackmill.operators.aggregates import group_count
from trackmill.operators.distributions import cumulative_counts, value_counts
from trackmill.operators.joins import lookup_join
from trackmill.operators.ordering import number_rows, top_per_group
from trackmill.plans.gold import with_buckets
from trackmill.sources.parquet import overwrite_parquet
from trackmill.sources.scratch import checkpoint, spool

# Sentinel decade used to rank tracks against the whole catalogue.
_ALL_DECADES = -1


def top_tracks_per_year(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most popular tracks per release year, ignoring scores outside 0 to 100."""
    valid = tracks.filter(in_valid_range("popularity"))
    top_k = top_per_group(
        valid, ["release_year"], [desc("popularity"), "id"], k, "track_rank"
    )
    return top_k.select(
        "release_year", "track_rank", "id", "name", "artists", "popularity"
    )


def era_adjusted_popularity(tracks: DataFrame) -> DataFrame:
    """Compute each track's popularity percentile within its decade and across the catalogue.

    Ties get their average rank. Percentiles are derived from counts per score, which avoids
    sorting the tracks.
    """
    scored = tracks.filter(col("popularity").isNotNull())
    scores = checkpoint(scored.select("id", "decade", col("popularity").alias("value")))
    exploded = scores.withColumn("decade", explode(array("decade", lit(_ALL_DECADES))))
    ranks = checkpoint(
        cumulative_counts(value_counts(exploded, ["decade"]), ["decade"])
    )

    percentile = (col("below") + col("frequency") / 2) * 100 / col("total")
    is_overall = col("decade") == _ALL_DECADES
    by_decade = ranks.select("decade", "value", percentile.alias("decade_percentile"))
    overall = ranks.filter(is_overall).select(
        "value", percentile.alias("overall_percentile")
    )
    joined = lookup_join(
        lookup_join(scores, by_decade, ["decade", "value"]), overall, ["value"]
    )
    popularity = col("value").alias("popularity")
    return joined.select(
        "id", "decade", popularity, "decade_percentile", "overall_percentile"
    )


def listening_sample(
    tracks: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` tracks per decade, with sampling weights.

    Tracks are selected by a hash of their id, so the sample does not depend on input order or
    partitioning. Change `seed` to get a different sample.
    """
    tracks = spool(tracks)
    id_hash = xxhash64(lit(seed), "id")
    sample = top_per_group(tracks, ["decade"], [id_hash, "id"], sample_size, "draw_no")
    decade_sizes = group_count(tracks, ["decade"], "decade_tracks")
    weight = col("decade_tracks") / least("decade_tracks", lit(sample_size))
    return sample.join(decade_sizes, "decade").select(
        *tracks.columns, weight.alias("sample_weight")
    )


def export_sorted_catalogue(tracks: DataFrame, path: str) -> DataFrame:
    """Write tracks sorted by decade and bucket, with a contiguous range of positions per file."""
    labelled = with_buckets(tracks).select(
        "id",
        "name",
        "decade",
        "popularity",
        "popularity_bucket",
        "instrumentalness_bucket",
    )
    sort_keys = [
        "decade",
        label_rank(col("popularity_bucket"), POPULARITY_ORDER),
        label_rank(col("instrumentalness_bucket"), INSTRUMENTALNESS_ORDER),
        "id",
    ]
    return overwrite_parquet(number_rows(labelled, sort_keys, "sort_position"), path)
