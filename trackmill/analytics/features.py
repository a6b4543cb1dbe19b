"""Quantiles, histograms, correlations and outlier detection for track measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, try_divide, when

from trackmill.operators.aggregates import group_count
from trackmill.operators.distributions import (
    compress_outside_brackets,
    exact_quantiles,
    value_counts,
)
from trackmill.operators.joins import lookup_join
from trackmill.operators.moments import pair_moments
from trackmill.operators.rows import unpivot_finite_values
from trackmill.plans.gold import with_buckets
from trackmill.schema import MEASURES, UNIT_FEATURES
from trackmill.sources.scratch import measure, spool

QUANTILE_LEVELS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
OUTLIER_MEASURES = ("duration_minutes", "loudness", "tempo")

# Scale factor and recommended outlier threshold for the Iglewicz-Hoaglin modified z-score.
SCORE_SCALE = 0.6745
OUTLIER_SCORE = 3.5

_GROUP = ("decade", "measure")


def feature_quantiles(base: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of each measure per decade."""
    values = unpivot_finite_values(base, ["decade"], MEASURES, "measure")
    counts = value_counts(
        compress_outside_brackets(values, _GROUP, QUANTILE_LEVELS.values()), _GROUP
    )
    return exact_quantiles(counts, _GROUP, QUANTILE_LEVELS)


def feature_histograms(base: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of each 0-to-1 feature per popularity bucket.

    Bins are 1-based and include their upper edge. Values below 0 go to underflow bin 0, and values
    above 1 go to overflow bin `bins + 1`.
    """
    values = unpivot_finite_values(
        with_buckets(base), ["popularity_bucket"], UNIT_FEATURES, "feature"
    )
    bin_no = _bin_number(col("value"), bins).alias("bin_no")
    counts = group_count(
        values, ["popularity_bucket", "feature", bin_no], "value_count"
    )
    window = Window.partitionBy("popularity_bucket", "feature")
    running_total = F.sum("value_count").over(window.orderBy("bin_no"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("value_count").over(window)
    )


def _bin_number(value: Column, bins: int) -> Column:
    # Floating-point multiplication can round across a bin edge, so compare with the nearest edge.
    edge = rint(value * bins)
    bin_no = greatest(when(value <= edge / bins, edge).otherwise(edge + 1), lit(1))
    return when(value < 0, 0).when(value > 1, bins + 1).otherwise(bin_no).cast("int")


def feature_correlations(base: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per decade, using tracks that have both measures."""
    measures = sorted(MEASURES)
    pairs = pair_moments(base, ["decade"], measures).filter(col("i") < col("j"))
    return pairs.select(
        "decade",
        lit(measures)[col("i")].alias("measure_a"),
        lit(measures)[col("j")].alias("measure_b"),
        "pair_count",
        "correlation",
    )


def feature_outliers(tracks: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """Find duration, loudness and tempo outliers per decade among deduplicated tracks.

    The modified z-score uses the median absolute deviation (MAD), which is robust to outliers.
    No outliers are reported for a decade and measure whose MAD is 0.
    """

    def compute_medians(values: DataFrame, output_col: str) -> DataFrame:
        counts = value_counts(compress_outside_brackets(values, _GROUP, [0.5]), _GROUP)
        return exact_quantiles(counts, _GROUP, {output_col: 0.5}).drop("value_count")

    track_measures = spool(tracks.select("id", "decade", *OUTLIER_MEASURES))
    values = unpivot_finite_values(
        track_measures, ["id", "decade"], OUTLIER_MEASURES, "measure"
    )
    medians = measure(compute_medians(values, "median_value"))

    deviation = col("value") - col("median_value")
    abs_deviations = lookup_join(values, medians, _GROUP).withColumn(
        "value", F.abs(deviation)
    )
    mads = compute_medians(abs_deviations, "median_deviation")
    scored = lookup_join(
        values, medians.frame.join(mads, list(_GROUP)), _GROUP, "inner"
    ).select(
        "id",
        "measure",
        "decade",
        col("value").alias("measured_value"),
        "median_value",
        "median_deviation",
        try_divide(deviation * SCORE_SCALE, "median_deviation").alias("score"),
    )
    return scored.filter(F.abs("score") > threshold)
