"""Models that impute missing track values: popularity, the explicit flag and the release year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, when

from trackmill.functions.numbers import duration_minutes
from trackmill.functions.ranges import VALID_RANGES, in_valid_range
from trackmill.functions.text import first_entry
from trackmill.models.learning import (
    TRACK_FEATURES,
    clamp,
    classify,
    is_held_out,
    regress,
)
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import cast_columns
from trackmill.plans.gold import build_gold_base
from trackmill.plans.silver import clean_tracks
from trackmill.schema import ALL_TRACK_NUMERIC_TYPES, AUDIO_FEATURES
from trackmill.sources.scratch import checkpoint

# Pseudo-count that shrinks the correction towards zero for artists with few training tracks.
_PRIOR_TRACKS = 4


def predict_popularity(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Predict each deduplicated track's popularity from its audio features, year and lead artist.

    Fits a regression on track and artist features, then corrects each prediction by the smoothed
    mean residual of the artist's training tracks.
    """
    profiles = artists.select(
        col("id").alias("lead_id"),
        col("popularity").alias("artist_popularity"),
        log1p("followers").alias("log_followers"),
    )
    held_out = is_held_out(col("id"))
    with_lead_id = tracks.withColumn("lead_id", first_entry(col("id_artists"))).drop(
        "id_artists"
    )
    enriched = lookup_join(
        with_lead_id, profiles, ["lead_id"], costly_facts=True
    ).withColumn(
        "label", when(~held_out & in_valid_range("popularity"), col("popularity"))
    )
    predictions = regress(
        enriched, [*TRACK_FEATURES, "artist_popularity", "log_followers"]
    )
    baseline = checkpoint(
        predictions.select("id", "lead_id", "popularity", "label", "prediction")
    )

    residual = col("label") - col("prediction")
    corrections = baseline.groupBy("lead_id").agg(
        (F.sum(residual) / (count(residual) + _PRIOR_TRACKS)).alias("correction")
    )
    corrected = col("prediction") + coalesce("correction", lit(0.0))
    return lookup_join(baseline, corrections, ["lead_id"]).select(
        "id",
        held_out.alias("is_held_out"),
        "popularity",
        clamp(corrected, *VALID_RANGES["popularity"]).alias("predicted_popularity"),
    )


def predict_explicit(tracks: DataFrame) -> DataFrame:
    """Predict the probability that each deduplicated track is explicit from `TRACK_FEATURES`."""
    held_out = is_held_out(col("id"))
    label = when(~held_out & in_valid_range("explicit"), col("explicit"))
    return classify(tracks.withColumn("label", label), TRACK_FEATURES).select(
        "id",
        held_out.alias("is_held_out"),
        "explicit",
        col("probability").alias("explicit_probability"),
    )


def estimate_release_years(raw_tracks: DataFrame) -> DataFrame:
    """Estimate release years for undated and held-out raw tracks, alongside any actual year."""
    feature_cols = [*AUDIO_FEATURES, "duration_minutes", "popularity", "explicit"]
    dated = build_gold_base(clean_tracks(raw_tracks)).select(
        "id", *feature_cols, "release_year"
    )
    undated = cast_columns(
        raw_tracks.filter(col("release_date").isNull()), ALL_TRACK_NUMERIC_TYPES
    ).withColumn("duration_minutes", duration_minutes(col("duration_ms")))

    all_tracks = dated.unionByName(
        undated.select("id", *feature_cols), allowMissingColumns=True
    )
    label = when(~is_held_out(col("id")), col("release_year"))
    predictions = regress(all_tracks.withColumn("label", label), feature_cols).filter(
        col("label").isNull()
    )
    year = F.round("prediction").cast("int")
    return predictions.select("id", "release_year", year.alias("estimated_year"))
