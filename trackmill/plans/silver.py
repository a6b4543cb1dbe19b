"""The silver layer: raw exports with invalid rows removed and numeric columns cast.

This layer does not deduplicate. Duplicates and null ids are kept so that row counts can be
reconciled with the export.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from trackmill.functions.dates import (
    complete_partial_date,
    date_precision,
    is_date_shaped,
)
from trackmill.operators.rows import cast_columns, filter_date_shape, filter_digits
from trackmill.schema import (
    ARTIST_COLUMNS,
    ARTIST_NUMERIC_TYPES,
    TRACK_COLUMNS,
    TRACK_NUMERIC_TYPES,
)
from trackmill.sources.csv_exports import LINE_COUNT, Export, read_export
from trackmill.sources.lake import Lake
from trackmill.sources.publishing import publish

TRACKS_TABLE = "tracks_clean"
ARTISTS_TABLE = "artists_clean"

# Quarantine tables holding the malformed lines from the most recent export that had any.
BROKEN_LINES_TABLES = {
    TRACKS_TABLE: "track_export_lines",
    ARTISTS_TABLE: "artist_export_lines",
}

# (declared columns, required columns) for each table's export.
_EXPORT_COLUMNS = {
    TRACKS_TABLE: (TRACK_COLUMNS, ("release_date", *TRACK_NUMERIC_TYPES)),
    ARTISTS_TABLE: (ARTIST_COLUMNS, tuple(ARTIST_NUMERIC_TYPES)),
}

log = logging.getLogger(__name__)


def clean_tracks(
    raw_df: DataFrame, strict: bool = False, keep_clean_date: bool = False
) -> DataFrame:
    """Drop tracks with a malformed release date and cast the numeric columns.

    A malformed date usually means that the row's fields have shifted. The date remains a string
    because it may contain only a year; `keep_clean_date` adds the parsed `release_date_clean`.
    An unparseable number becomes null, or fails the job if `strict`.
    """
    string_date_df = raw_df.withColumn(
        "release_date", col("release_date").cast("string")
    )
    tracks = cast_columns(
        filter_date_shape(string_date_df, "release_date"), TRACK_NUMERIC_TYPES, strict
    )
    if keep_clean_date:
        return tracks.withColumn(
            "release_date_clean", complete_partial_date(col("release_date"))
        )
    return tracks


def clean_artists(
    raw_df: DataFrame, strict: bool = False, followers_from: str = "followers"
) -> DataFrame:
    """Drop artists whose popularity is not a digit string and cast the numeric columns.

    `followers_from="popularity"` produces the legacy layout, where `followers` copies the
    popularity score, for consumers that still depend on it.
    """
    valid_df = filter_digits(raw_df, "popularity").withColumn(
        "followers", col(followers_from)
    )
    return cast_columns(valid_df, ARTIST_NUMERIC_TYPES, strict)


def parse_release_dates(raw_df: DataFrame) -> DataFrame:
    """Parse each well-formed release date and report its original precision."""
    return clean_tracks(raw_df, keep_clean_date=True).select(
        "id",
        "release_date",
        date_precision(col("release_date")).alias("date_precision"),
        "release_date_clean",
    )


@dataclass(frozen=True)
class SilverReport:
    """A published silver table and the metrics collected while writing it."""

    table: DataFrame
    raw_rows: int
    valid_rows: int
    broken_lines: int = 0
    first_release_date: str | None = None
    last_release_date: str | None = None

    @property
    def removed_rows(self) -> int:
        """The number of raw rows that failed validation."""
        return self.raw_rows - self.valid_rows

    def __str__(self) -> str:
        parts = [
            f"{self.raw_rows} raw, {self.valid_rows} valid, {self.removed_rows} removed"
        ]
        if self.broken_lines:
            parts.append(f"{self.broken_lines} broken lines quarantined")
        if self.first_release_date is not None:
            parts.append(
                f"released {self.first_release_date} to {self.last_release_date}"
            )
        return "; ".join([*parts, self.table.schema.simpleString()])


def read_silver_export(
    spark: SparkSession, table: str, locations: str | Sequence[str], **options
) -> Export:
    """Read the source export for a silver table.

    Raises if a column required for cleaning is missing, or if most lines are malformed.
    """
    export = read_export(spark, locations, *_EXPORT_COLUMNS[table], **options)
    if 2 * export.broken_lines > export.data_lines:
        raise ValueError(
            f"most of the export's lines are broken: {export.broken_lines}"
        )
    return export


def build_silver_tracks(
    raw: DataFrame | Export, lake: Lake, strict: bool = False, **publish_options
) -> SilverReport:
    """Overwrite the silver tracks table, reading `raw` once for both the table and its report.

    Malformed export lines are quarantined, or fail the job if `strict`. A failed job leaves the
    existing table in place. `publish_options` are passed to `publish`.
    """
    date_bounds = {"first": F.min("release_date"), "last": F.max("release_date")}
    date_metrics = [
        bound.alias(f"{name}_release_date") for name, bound in date_bounds.items()
    ]
    return _build_silver_table(
        raw, clean_tracks, lake, TRACKS_TABLE, strict, date_metrics, publish_options
    )


def build_silver_artists(
    raw: DataFrame | Export,
    lake: Lake,
    strict: bool = False,
    followers_from: str = "followers",
    **publish_options,
) -> SilverReport:
    """Overwrite the silver artists table. See `build_silver_tracks` for details."""
    clean_fn = partial(clean_artists, followers_from=followers_from)
    return _build_silver_table(
        raw, clean_fn, lake, ARTISTS_TABLE, strict, [], publish_options
    )


def audit_export_lines(export: Export) -> DataFrame:
    """Return the `outcome` and `line_count` of each record or malformed line in a track export.

    A record is either `loaded` into silver or `rejected` because of its date. A malformed line is
    marked `broken` and has `broken_text` instead of parsed fields.
    """
    outcome = when(is_date_shaped(col("release_date")), "loaded").otherwise("rejected")
    records_df = export.records.select(
        outcome.alias("outcome"),
        col(LINE_COUNT).alias("line_count"),
        lit(None).cast("string").alias("broken_text"),
        *TRACK_COLUMNS,
    )
    if export.broken is None:
        return records_df
    malformed_df = export.broken.select(lit("broken"), lit(1), "line_text").toDF(
        *records_df.columns[:3]
    )
    return records_df.unionByName(malformed_df, allowMissingColumns=True)


def _build_silver_table(
    raw: DataFrame | Export,
    clean_fn: Callable[[DataFrame, bool], DataFrame],
    lake: Lake,
    table: str,
    strict: bool,
    extra_metrics: Sequence[Column],
    publish_options: dict,
) -> SilverReport:
    export = raw if isinstance(raw, Export) else Export(raw)
    if export.broken is not None:
        if strict:
            file_name, line_no, _ = export.broken.orderBy(
                "file_name", "line_no"
            ).first()
            raise ValueError(
                f"{export.broken_lines} broken lines, from {file_name}:{line_no} on"
            )
        publish(export.broken, lake.quarantine(BROKEN_LINES_TABLES[table]))

    input_obs = Observation()
    output_obs = Observation()
    cleaned_df = clean_fn(
        export.rows.observe(input_obs, count("*").alias("raw_rows")), strict
    )
    observed_df = cleaned_df.observe(
        output_obs, count("*").alias("valid_rows"), *extra_metrics
    )
    published_df = publish(observed_df, lake.silver(table), **publish_options)
    report = SilverReport(
        published_df,
        broken_lines=export.broken_lines,
        **input_obs.get,
        **output_obs.get,
    )
    log.info("wrote %s: %s", lake.silver(table), report)
    return report
