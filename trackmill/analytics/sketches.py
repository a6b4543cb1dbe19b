"""Approximate aggregations that shuffle bounded-size, mergeable sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
)

from trackmill.functions.dates import decade
from trackmill.functions.numbers import finite_or_null
from trackmill.functions.text import list_entries
from trackmill.operators.aggregates import aggregate_columns
from trackmill.operators.rows import stack_rows
from trackmill.schema import AUDIO_FEATURES

PERCENT_POINTS = (5, 25, 50, 75, 95)

_SKETCH_MERGERS = 512


def distinct_counts(base: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct track and artist counts per year, per decade and overall, in one pass.

    HyperLogLog sketches are built per year and merged for the coarser grains. The default
    `precision` gives a standard error of 0.8%.
    """
    artist_credits = base.select(
        "release_year",
        "id",
        posexplode_outer(list_entries(col("id_artists"))).alias(
            "position", "artist_id"
        ),
    )
    is_first_track_row = coalesce("position", lit(0)) == 0
    yearly_sketches = artist_credits.groupBy("release_year").agg(
        count_if(is_first_track_row).alias("rows"),
        hll_sketch_agg(when(is_first_track_row, col("id")), precision).alias("tracks"),
        hll_sketch_agg("artist_id", precision).alias("artists"),
    )
    year = col("release_year")
    periods = {
        "year": {"period_start": year},
        "decade": {"period_start": decade(year).cast("int")},
        "all": {"period_start": lit(0)},
    }
    return (
        yearly_sketches.select("*", stack_rows("grain", periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("total_tracks"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("distinct_tracks"),
            hll_sketch_estimate(hll_union_agg("artists")).alias("distinct_artists"),
        )
    )


def approx_feature_percentiles(base: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each audio feature's `PERCENT_POINTS` percentiles per year, within `rank_error`."""
    quantiles = [percent / 100 for percent in PERCENT_POINTS]
    accuracy = round(1 / rank_error)
    agg_exprs = {
        name: {
            "value_count": count(finite_or_null(col(name))),
            "estimates": percentile_approx(
                finite_or_null(col(name)), quantiles, accuracy
            ),
        }
        for name in AUDIO_FEATURES
    }
    percentile_map = map_from_arrays(lit(list(PERCENT_POINTS)), "estimates")
    return (
        aggregate_columns(base, ["release_year"], "feature", agg_exprs)
        .select("*", explode(percentile_map).alias("percent_point", "estimate"))
        .select("release_year", "feature", "percent_point", "value_count", "estimate")
    )


def prolific_artists(base: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find artists estimated to account for at least `min_share` of all credits, in one pass.

    A frequent-items sketch never undercounts, so there are no false negatives. It is sized to
    overestimate a share by at most `min_share / 2`, and avoids shuffling the long tail of artists.
    """
    artist_credits = base.select(
        explode(list_entries(col("id_artists"))).alias("artist_id")
    )
    max_items_tracked = math.ceil(8 / min_share)
    k = math.ceil(2 / min_share)
    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    merge_key = pmod(spark_partition_id(), lit(_SKETCH_MERGERS))
    merge_groups = artist_credits.withColumn("merger", merge_key).groupBy("merger")
    partial_sketches = merge_groups.agg(
        count("*").alias("credits"),
        expr(f"approx_top_k_accumulate(artist_id, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input, which has no sketch to read, returns no rows.
    merged = partial_sketches.groupBy(lit("all").alias("scope")).agg(
        F.sum("credits").alias("total_credits"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {k})"))
    artists = merged.select(
        estimates.alias("artist_id", "estimated_credits"), "total_credits"
    )
    return artists.filter(col("estimated_credits") >= col("total_credits") * min_share)
