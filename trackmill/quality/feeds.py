"""Change feed monitoring: delivery latency and feature drift relative to the catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, min_by, struct, when

from trackmill.changes.feed import delay_seconds, classify_timeliness, track_changes
from trackmill.functions.dates import week_start
from trackmill.operators.distributions import cumulative_counts, value_counts
from trackmill.operators.rows import unpivot_finite_values
from trackmill.operators.scans import (
    GroupSum,
    LastBefore,
    SumBefore,
    with_balanced_blocks,
    scan,
)
from trackmill.schema import AUDIO_FEATURES


def delivery_report(feed: DataFrame) -> DataFrame:
    """Report volume, redeliveries and the delays of new updates per arrival date."""
    received_date = col("received_at").cast("date").alias("received_date")
    arrivals = feed.groupBy("update_id", received_date).agg(
        count("*").alias("rows"),
        F.min("received_at").alias("received_at"),
        min_by("changed_at", "received_at").alias("changed_at"),
    )
    # Each update now has one row per day, regardless of how often it was redelivered.
    first_received_date = F.min("received_date").over(Window.partitionBy("update_id"))
    is_new = col("is_new")
    return (
        arrivals.withColumn("is_new", col("received_date") == first_received_date)
        .groupBy("received_date")
        .agg(
            F.sum("rows").alias("received_rows"),
            count_if(is_new).alias("new_updates"),
            (F.sum("rows") - count_if(is_new)).alias("resent_rows"),
            count_if(is_new & (classify_timeliness() == "late")).alias("late_updates"),
            count_if(is_new & (classify_timeliness() == "early")).alias(
                "early_updates"
            ),
            F.max(when(is_new, delay_seconds()))
            .cast("double")
            .alias("max_delay_seconds"),
        )
    )


def feature_drift(silver_df: DataFrame, track_updates: DataFrame) -> DataFrame:
    """Measure drift between incoming values and the catalogue, per week and audio feature.

    `max_gap` is the exact two-sample Kolmogorov-Smirnov statistic. A week's empirical CDF is
    constant between its observed values, so the largest gap occurs at or just before one of them,
    and the catalogue needs to be ranked only once for all weeks.
    """
    changes = track_changes(track_updates, ["release_date", *AUDIO_FEATURES])
    weekly_changes = changes.withColumn("week_start", week_start(col("received_at")))
    group_keys = ["week_start", "feature"]
    weekly_values = unpivot_finite_values(
        weekly_changes, ["week_start"], AUDIO_FEATURES, "feature"
    )
    weekly_counts = cumulative_counts(
        value_counts(weekly_values, group_keys), group_keys
    )

    baseline_values = unpivot_finite_values(silver_df, [], AUDIO_FEATURES, "feature")
    baseline_counts = value_counts(baseline_values, ["feature"]).withColumnRenamed(
        "frequency", "known"
    )

    # Catalogue rows have a null `week_start`, so they sort first among rows with the same value.
    order_columns = ["value", "week_start"]
    baseline_freq = col("known")
    combined_counts = weekly_counts.unionByName(
        baseline_counts, allowMissingColumns=True
    )
    ranked_df = scan(
        with_balanced_blocks(combined_counts, ["feature"], order_columns),
        ["feature"],
        order_columns,
        known_through=SumBefore(baseline_freq),
        known_total=GroupSum(baseline_freq),
        last_known=LastBefore(
            when(baseline_freq.isNotNull(), struct("value", "known"))
        ),
    ).filter(col("week_start").isNotNull() & col("known_total").isNotNull())

    is_in_baseline = col("last_known.value") == col("value")
    baseline_below = col("known_through") - when(
        is_in_baseline, col("last_known.known")
    ).otherwise(0)
    weekly_cumulative = col("below") + col("frequency")
    gap_at = weekly_cumulative / col("total") - col("known_through") / col(
        "known_total"
    )
    gap_before = col("below") / col("total") - baseline_below / col("known_total")
    return ranked_df.groupBy(*group_keys).agg(
        F.max("known_total").alias("catalogue_values"),
        F.max("total").alias("update_values"),
        F.max(greatest(F.abs(gap_at), F.abs(gap_before))).alias("max_gap"),
    )
