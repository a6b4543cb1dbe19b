"""Report rejected rows and cast failures, and repair rows with shifted fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, elt, lit, when

from trackmill.functions.dates import (
    complete_partial_date,
    is_date_shaped,
    release_year,
)
from trackmill.functions.numbers import is_digits, parse_number
from trackmill.operators.reports import validation_counts
from trackmill.operators.rows import (
    derive_once,
    filter_date_shape,
    filter_digits,
    stack_rows,
    union_labelled,
)
from trackmill.schema import (
    ALL_TRACK_NUMERIC_TYPES,
    ARTIST_NUMERIC_TYPES,
    MIN_RELEASE_YEAR,
    TRACK_COLUMNS,
)
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import overwrite_parquet

# Assume a title was split on at most this many commas.
MAX_SHIFT = 3


def export_validation_counts(
    raw_tracks: DataFrame, raw_artists: DataFrame
) -> DataFrame:
    """Count the rows in each export that pass and fail silver validation."""
    return union_labelled(
        "source_table",
        raw_tracks=validation_counts(raw_tracks, is_date_shaped(col("release_date"))),
        raw_artists=validation_counts(raw_artists, is_digits(col("popularity"))),
    )


def rejected_tracks(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows excluded from the gold layer, each with a rejection `reason`."""
    release_date = col("release_date")
    reason = (
        when(release_date.isNull(), "missing_date")
        .when(~is_date_shaped(release_date), "malformed_date")
        .when(release_year(release_date).isNull(), "impossible_date")
        .when(
            release_year(release_date) < MIN_RELEASE_YEAR, f"before_{MIN_RELEASE_YEAR}"
        )
    )
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def rejected_artists(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows excluded from the silver layer, each with a rejection `reason`."""
    popularity = col("popularity")
    reason = when(popularity.isNull(), "missing_popularity").otherwise(
        "malformed_popularity"
    )
    return raw_df.filter(popularity.isNull() | ~is_digits(popularity)).withColumn(
        "reason", reason
    )


def quarantine_rejected_rows(
    raw_tracks: DataFrame, raw_artists: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite each export's quarantine table and return the offending value for every row."""
    tracks = overwrite_parquet(
        rejected_tracks(raw_tracks), lake.quarantine("raw_tracks")
    )
    artists = overwrite_parquet(
        rejected_artists(raw_artists), lake.quarantine("raw_artists")
    )
    return union_labelled(
        "source_table",
        raw_tracks=tracks.select(
            "id", "reason", col("release_date").alias("bad_value")
        ),
        raw_artists=artists.select(
            "id", "reason", col("popularity").alias("bad_value")
        ),
    )


def strict_cast_failures(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """List each distinct value that would fail a strict refresh, with a count and an example id."""

    def parse_numeric_columns(column_types: Mapping[str, str]) -> dict[str, Column]:
        return {
            name: parse_number(col(name), dtype) for name, dtype in column_types.items()
        }

    track_casts = {
        **parse_numeric_columns(ALL_TRACK_NUMERIC_TYPES),
        "release_date": complete_partial_date(col("release_date")),
    }
    return union_labelled(
        "source_table",
        raw_tracks=_count_cast_failures(
            filter_date_shape(raw_tracks, "release_date"), track_casts
        ),
        raw_artists=_count_cast_failures(
            filter_digits(raw_artists, "popularity"),
            parse_numeric_columns(ARTIST_NUMERIC_TYPES),
        ),
    )


def _count_cast_failures(raw_df: DataFrame, casts: Mapping[str, Column]) -> DataFrame:
    bad_values = {
        name: {"bad_value": when(value.isNull(), col(name))}
        for name, value in casts.items()
    }
    return (
        raw_df.select("id", stack_rows("column_name", bad_values))
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("failed_rows"), F.min("id").alias("example_id"))
    )


def realign_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw tracks that have a release date, with fields moved left by `shifted_by`.

    A title split on its commas shifts later fields right, so the date appears up to `MAX_SHIFT`
    positions later, immediately after a list field. The title is rejoined, and fields shifted past
    the last column remain null. Rows with a correctly placed date are unchanged, with a shift of 0.
    """
    fields = [*map(col, TRACK_COLUMNS), *[lit(None).cast("string")] * MAX_SHIFT]
    name_idx = TRACK_COLUMNS.index("name")
    date_idx = TRACK_COLUMNS.index("release_date")
    shift = col("shifted_by")
    offsets = range(1, MAX_SHIFT + 1)
    shift_candidates = [
        when(
            is_date_shaped(fields[date_idx + k])
            & fields[date_idx + k - 1].startswith("["),
            k,
        )
        for k in offsets
    ]
    zero_shift = when(is_date_shaped(fields[date_idx]), 0)
    with_shift_df = derive_once(
        raw_df.select(*TRACK_COLUMNS),
        shifted_by=coalesce(zero_shift, *shift_candidates),
    )

    title_parts = [
        coalesce(field, lit(""))
        for field in fields[name_idx : name_idx + MAX_SHIFT + 1]
    ]
    title_candidates = [
        fields[name_idx],
        *(concat_ws(",", *title_parts[: k + 1]) for k in offsets),
    ]
    realigned_columns = [
        elt(shift + 1, *fields[position : position + MAX_SHIFT + 1]).alias(name)
        for position, name in enumerate(TRACK_COLUMNS)
        if position > name_idx
    ]
    title = elt(shift + 1, *title_candidates).alias("name")
    return with_shift_df.filter(shift.isNotNull()).select(
        "id", title, *realigned_columns, shift
    )


def repair_shifted_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw tracks that cleaning would drop but `realign_rows` can recover."""
    release_date = col("release_date")
    return realign_rows(
        raw_df.filter(release_date.isNull() | ~is_date_shaped(release_date))
    )
