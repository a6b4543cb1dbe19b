"""The gold layer: four summaries of the silver tracks by decade, popularity and audio features.

Each summary takes the output of `build_gold_base`. With `over=SUBTOTALS` it takes the output of
`summary_subtotals` instead, so the streaming job can publish the same tables from its state.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from trackmill.functions import bands
from trackmill.functions.dates import complete_partial_date, decade
from trackmill.functions.numbers import duration_minutes, fail_if_unparsed, percentage
from trackmill.operators.aggregates import ROWS, Mean, RowAggregates, compute_subtotals
from trackmill.operators.ordering import sort_by_keys, sort_by_label
from trackmill.operators.rows import cast_columns, derive_columns, filter_min_year
from trackmill.plans.silver import TRACKS_TABLE
from trackmill.schema import MIN_RELEASE_YEAR
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import read_parquet
from trackmill.sources.publishing import publish

log = logging.getLogger(__name__)

# The means that each gold table publishes, in column order.
DECADE_MEANS = (Mean("average_popularity", "popularity"),)
POPULARITY_MEANS = (
    Mean("avg_danceability", "danceability"),
    Mean("avg_energy", "energy"),
    Mean("avg_tempo", "tempo"),
    Mean("avg_duration_minutes", "duration_minutes"),
    Mean("avg_valence", "valence"),
    Mean("avg_instrumentalness", "instrumentalness", scale=3),
)
INSTRUMENTALNESS_MEANS = (
    Mean("avg_popularity", "popularity"),
    Mean("avg_energy", "energy"),
    Mean("avg_valence", "valence"),
    Mean("avg_instrumentalness", "instrumentalness"),
    Mean("avg_danceability", "danceability"),
    Mean("avg_duration_minutes", "duration_minutes"),
)

DIMENSIONS = ("decade", "popularity_bucket", "instrumentalness_bucket")


def build_gold_base(
    silver: DataFrame, min_year: int = MIN_RELEASE_YEAR, strict: bool = False
) -> DataFrame:
    """Return silver tracks with a valid release date from `min_year` onwards, ready for analysis.

    Casts `explicit` to int and adds `release_year`, `decade` and `duration_minutes`.
    If `strict` is set, an invalid date such as `1987-13` or an unparseable flag fails the job.
    """
    date_str = col("release_date")
    if strict:
        year = F.year(
            fail_if_unparsed(
                complete_partial_date(date_str), date_str, "impossible release_date"
            )
        )
        valid_tracks = silver.filter(year >= min_year)
    else:
        # Silver dates are well-formed, so the cutoff can be pushed down as a string comparison.
        recent = filter_min_year(silver, "release_date", min_year)
        valid_tracks = recent.filter(date_str.try_cast("date").isNotNull())
        year = substring(date_str, 1, 4).try_cast("int")
    return derive_columns(
        cast_columns(valid_tracks, {"explicit": "int"}, strict),
        {
            "release_year": year,
            "decade": decade(year),
            "duration_minutes": duration_minutes(col("duration_ms")),
        },
    )


def validate_dates_and_flags(silver: DataFrame) -> None:
    """Raise if any silver track, regardless of year, has an invalid date or an unparseable flag."""
    base = build_gold_base(silver, min_year=0, strict=True)
    base.agg(F.max("release_year"), F.max("explicit")).collect()


def with_buckets(tracks: DataFrame) -> DataFrame:
    """Append the popularity and instrumentalness buckets, unless `tracks` has them already."""
    if set(DIMENSIONS) <= set(tracks.columns):
        return tracks
    return derive_columns(
        tracks,
        {
            "popularity_bucket": bands.popularity_bucket(col("popularity")),
            "instrumentalness_bucket": bands.instrumentalness_bucket(
                col("instrumentalness")
            ),
        },
    )


def decade_summary(base: DataFrame, over: RowAggregates = ROWS) -> DataFrame:
    """Return the track count and average popularity per decade."""
    summary = base.groupBy("decade").agg(
        over.count().alias("total_tracks"), *over.rounded_means(DECADE_MEANS)
    )
    return sort_by_keys(summary, ["decade"])


def explicit_summary(base: DataFrame, over: RowAggregates = ROWS) -> DataFrame:
    """Return the percentage of explicit tracks per decade. A null flag counts as not explicit."""
    summary = base.groupBy("decade").agg(
        over.count().alias("total_tracks"),
        over.sum("explicit").alias("total_explicit"),
        percentage(over.sum("explicit"), over.count()).alias("explicit_percentage"),
    )
    return sort_by_keys(summary, ["decade"])


def popularity_summary(base: DataFrame, over: RowAggregates = ROWS) -> DataFrame:
    """Return the track count and average audio features per popularity bucket, `Top Hits` first."""
    groups = with_buckets(base).groupBy("popularity_bucket")
    summary = groups.agg(
        over.count().alias("total_tracks"), *over.rounded_means(POPULARITY_MEANS)
    )
    return sort_by_label(summary, "popularity_bucket", bands.POPULARITY_ORDER)


def instrumentalness_summary(base: DataFrame, over: RowAggregates = ROWS) -> DataFrame:
    """Return average popularity and audio features per decade and instrumentalness bucket.

    Within each decade, the most vocal bucket comes first.
    """
    groups = with_buckets(base).groupBy("decade", "instrumentalness_bucket")
    summary = groups.agg(
        over.count().alias("total_tracks"), *over.rounded_means(INSTRUMENTALNESS_MEANS)
    )
    return sort_by_label(
        summary,
        "instrumentalness_bucket",
        bands.INSTRUMENTALNESS_ORDER,
        leading=["decade"],
    )


GOLD_TABLES: dict[str, Callable[..., DataFrame]] = {
    "decade_summary": decade_summary,
    "explicit_summary": explicit_summary,
    "popularity_summary": popularity_summary,
    "instrumentalness_summary": instrumentalness_summary,
}


def summary_subtotals(base: DataFrame) -> DataFrame:
    """Compute the unrounded sums and counts for all four summaries (at most 30 rows per decade)."""
    means = (*DECADE_MEANS, *POPULARITY_MEANS, *INSTRUMENTALNESS_MEANS)
    columns = sorted({"explicit", *(mean.column for mean in means)})
    return compute_subtotals(with_buckets(base), DIMENSIONS, columns)


def build_gold_table(
    lake: Lake, table: str, strict: bool = False, **publish_options
) -> DataFrame:
    """Rebuild and overwrite one of `GOLD_TABLES` from the stored silver tracks, and return it.

    `publish_options` are forwarded to `publish`.
    """
    silver = read_parquet(lake.spark, lake.silver(TRACKS_TABLE))
    summary = GOLD_TABLES[table](build_gold_base(silver, strict=strict))
    published = publish(summary, lake.gold(table), **publish_options)
    log.info("wrote %s", lake.gold(table))
    return published
