"""Detect conflicts between rows with the same track id and impute missing audio features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    struct,
    when,
    xxhash64,
)

from trackmill.functions.ranges import in_valid_range
from trackmill.functions.text import first_entry
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import stack_rows
from trackmill.schema import AUDIO_FEATURES, TRACK_FIELDS
from trackmill.sources.scratch import checkpoint


def conflicting_fields(silver_df: DataFrame) -> DataFrame:
    """Count the ids with conflicting values in each column, with the smallest id as an example.

    Values are compared by a 64-bit hash to avoid shuffling strings. Null is a distinct value.
    """

    def has_conflict(name: str) -> Column:
        return F.min(xxhash64(name)) < F.max(xxhash64(name))

    conflicts = array_compact(
        array(*(when(has_conflict(name), name) for name in TRACK_FIELDS))
    )
    return (
        silver_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(explode(conflicts).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("conflicting_ids"), F.min("id").alias("example_id"))
    )


def impute_features(tracks: DataFrame) -> DataFrame:
    """Impute each missing or out-of-range audio feature of the deduplicated tracks.

    `imputed_value` is the mean over the lead artist's other tracks, falling back to the decade
    mean. `imputed_from` records which was used. Both are null if neither mean is available.
    """
    lead_id = first_entry(col("id_artists")).alias("lead_id")
    valid_features = [
        when(in_valid_range(name), col(name)).alias(name) for name in AUDIO_FEATURES
    ]
    features_df = checkpoint(tracks.select("id", "decade", lead_id, *valid_features))
    means = struct(*(avg(name).alias(name) for name in AUDIO_FEATURES))

    incomplete_df = features_df.filter(
        greatest(*(col(name).isNull() for name in AUDIO_FEATURES))
    )
    for key in ("lead_id", "decade"):
        incomplete_df = lookup_join(
            incomplete_df, features_df.groupBy(key).agg(means.alias(f"by_{key}")), [key]
        )

    def impute_feature(name: str) -> dict[str, Column]:
        artist_mean = col("by_lead_id")[name]
        decade_mean = col("by_decade")[name]
        source = when(artist_mean.isNotNull(), "artist").when(
            decade_mean.isNotNull(), "decade"
        )
        return {
            "is_missing": col(name).isNull(),
            "imputed_value": coalesce(artist_mean, decade_mean),
            "imputed_from": source,
        }

    stacked_features = stack_rows(
        "feature", {name: impute_feature(name) for name in AUDIO_FEATURES}
    )
    return (
        incomplete_df.select("id", stacked_features)
        .filter("is_missing")
        .drop("is_missing")
    )
