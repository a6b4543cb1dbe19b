"""End-of-day snapshots of the decade summary, maintained incrementally from daily deltas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from trackmill.changes.feed import CHANGE_ORDER, accepted_changes, deduplicate_updates
from trackmill.functions.dates import decade, release_year
from trackmill.functions.numbers import round_half_up
from trackmill.operators.joins import lookup_join
from trackmill.operators.rows import create_small_table
from trackmill.plans.gold import build_gold_base
from trackmill.schema import MIN_RELEASE_YEAR
from trackmill.sources.filesystem import list_matching_names
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import read_parquet, overwrite_partitions
from trackmill.sources.scratch import checkpoint, measure

TABLE = "daily_decade_summary"

# Store the unrounded sums and counts so that the next day can be computed incrementally.
_TOTALS = ("total_tracks", "popularity_sum", "popularity_count")
_SCHEMA = (
    "decade bigint, total_tracks bigint, popularity_sum bigint, popularity_count bigint,"
    " average_popularity double, as_of_date date"
)
_FIELDS = ("release_date", "popularity")


def update_daily_summary(
    silver: DataFrame, track_updates: DataFrame, lake: Lake, since: date | None = None
) -> DataFrame:
    """Write a snapshot for each day on which updates arrived, and return all stored snapshots.

    `silver` is the export and `track_updates` is the full feed since that export. Without `since`,
    the export is aggregated once and the whole table is overwritten. Otherwise, only partitions
    from `since` onward are overwritten, starting from the preceding snapshot's totals.
    """
    path = lake.gold(TABLE)
    deduplicated = measure(
        deduplicate_updates(track_updates, ["op", *_FIELDS]),
        days=collect_set(_arrival_day()),
    )
    days = sorted(deduplicated.metrics["days"])
    processed_days = [day for day in days if since is not None and day < since]
    pending_days = days[len(processed_days) :]

    summary = create_small_table(lake.spark, [], _SCHEMA)
    if pending_days:
        base = build_gold_base(silver).select("id", "decade", "popularity")
        if processed_days:
            initial_totals = read_parquet(
                lake.spark, f"{path}/as_of_date={processed_days[-1]}"
            )
        else:
            initial_totals = _signed_totals(base.withColumn("sign", lit(1)), ["decade"])
        initial_totals = initial_totals.select(
            lit(pending_days[0]).alias("day"), "decade", *_TOTALS
        )
        track_deltas = _decade_deltas(
            base, accepted_changes(deduplicated.frame, _FIELDS), pending_days[0]
        )
        deltas = initial_totals.unionByName(
            _signed_totals(track_deltas, ["day", "decade"])
        )
        summary = _running_totals(deltas, pending_days)

    output = measure(summary, days=collect_set("as_of_date"))
    partition_dirs = list_matching_names(lake.spark, f"{path}/as_of_date=*")
    stored_days = {
        date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
    }
    replaced_days = {
        *pending_days,
        *(day for day in stored_days if since is None or day >= since),
    }
    overwrite_partitions(
        output.frame, path, "as_of_date", replaced_days - set(output.metrics["days"])
    )

    stored = read_parquet(lake.spark, path, _SCHEMA)
    return stored.select("as_of_date", "decade", "total_tracks", "average_popularity")


def _arrival_day() -> Column:
    return col("received_at").cast("date")


def _decade_deltas(base: DataFrame, changes: DataFrame, first_day: date) -> DataFrame:
    """Return deltas by `day`: `sign` is 1 for a track added to a decade and -1 for one removed."""
    year = release_year(col("release_date"))
    release_decade = when(year >= MIN_RELEASE_YEAR, decade(year)).alias("decade")
    daily_latest = changes.groupBy("id", _arrival_day().alias("day")).agg(
        F.max(struct(*CHANGE_ORDER, release_decade, "popularity")).alias("new")
    )
    # The window input is one row per track and day. Changes older than the current one are ignored.
    prior_days = (
        Window.partitionBy("id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new, old = col("new"), col("old")
    is_effective = (col("day") >= first_day) & (old.isNull() | (new > old))
    effective = checkpoint(
        daily_latest.withColumn("old", F.max(new).over(prior_days)).filter(is_effective)
    )

    first_changes = effective.filter(old.isNull()).select("id", "day")
    exported = lookup_join(base, first_changes, ["id"], "inner")
    add_sign = lit(1).alias("sign")
    remove_sign = lit(-1).alias("sign")
    return (
        effective.select("day", "new.decade", "new.popularity", add_sign)
        .unionByName(
            effective.select("day", "old.decade", "old.popularity", remove_sign)
        )
        .unionByName(exported.select("day", "decade", "popularity", remove_sign))
        .filter(col("decade").isNotNull())
    )


def _signed_totals(tracks: DataFrame, keys: Sequence[str]) -> DataFrame:
    sign = col("sign").cast("bigint")
    popularity = col("popularity")
    return tracks.groupBy(*keys).agg(
        F.sum(sign).alias("total_tracks"),
        F.sum(sign * coalesce(popularity, lit(0))).alias("popularity_sum"),
        F.sum(when(popularity.isNotNull(), sign).otherwise(0)).alias(
            "popularity_count"
        ),
    )


def _running_totals(deltas: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute running totals per decade, forward-filling the `days` on which it has no deltas."""
    window = Window.partitionBy("decade").orderBy("day")
    cumulative = deltas.groupBy("decade", "day").agg(
        *(F.sum(F.sum(name)).over(window).alias(name) for name in _TOTALS),
        lead("day", default=date.max).over(window).alias("next_adjusted"),
    )
    as_of_dates = F.filter(
        lit(list(days)), lambda day: (day >= col("day")) & (day < col("next_adjusted"))
    )
    mean = round_half_up(try_divide("popularity_sum", "popularity_count"), 2)
    return cumulative.filter(col("total_tracks") > 0).select(
        "decade",
        *_TOTALS,
        mean.alias("average_popularity"),
        explode(as_of_dates).alias("as_of_date"),
    )
