"""Deduplicate tracks and artists for analyses that must not double-count.

When an id has conflicting rows, the most popular row is kept, with the remaining columns as
tiebreakers. Values from different rows are never merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, xxhash64

from trackmill.functions.numbers import finite_or_null
from trackmill.operators.aggregates import greatest_per_key
from trackmill.schema import AUDIO_FEATURES, TRACK_COLUMNS

_TRACK_PRECEDENCE = (
    "popularity",
    *(c for c in TRACK_COLUMNS if c not in ("id", "popularity")),
)
_ARTIST_PRECEDENCE = ("popularity", "followers", "genres", "name")

# Maps each derived column of the base tracks to its source column in the export.
_DERIVED_FROM = {
    "release_year": "release_date",
    "decade": "release_date",
    "duration_minutes": "duration_ms",
}


def unique_tracks(
    base_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one base track per non-null id, with NaN and infinite values replaced by null.

    Pass only the `columns` you need. Lower-precedence columns cannot affect their deduplicated
    values, so they are neither read nor shuffled.
    """
    columns = columns or base_df.columns
    source_columns = [_DERIVED_FROM.get(name, name) for name in columns]
    ranks = [_precedence(name) for name in source_columns if name != "id"]
    order_columns = _TRACK_PRECEDENCE[: max(ranks, default=0) + 1]
    candidates = _prepare_tracks_for_dedup(base_df).select(
        *dict.fromkeys(["id", *order_columns, *columns])
    )
    return greatest_per_key(candidates, ["id"], order_columns).select(*columns)


def deduplicate_tracks_with_conflicts(base_df: DataFrame) -> DataFrame:
    """Deduplicate tracks, adding each id's `source_rows` count and distinct `version_count`.

    Versions are compared by a 64-bit hash so that full rows are shuffled only once.
    """
    prepared_df = _prepare_tracks_for_dedup(base_df)
    # xxhash64 ignores nulls, so include a null indicator for each column.
    row_hash = xxhash64(*base_df.columns, *map(isnull, base_df.columns))
    version_counts = prepared_df.groupBy("id").agg(
        count_distinct(row_hash).alias("version_count")
    )
    extra_columns = [name for name in base_df.columns if name not in TRACK_COLUMNS]
    deduplicated_df = prepared_df.groupBy("id").agg(
        F.max(struct(*_TRACK_PRECEDENCE, *extra_columns)).alias("winner"),
        count("*").alias("source_rows"),
    )
    tracks = deduplicated_df.join(version_counts, "id")
    return tracks.select("*", "winner.*").select(
        *base_df.columns, "source_rows", "version_count"
    )


def unique_artists(silver_artists: DataFrame) -> DataFrame:
    """Return one silver artist per non-null id."""
    artists_with_id = silver_artists.filter(col("id").isNotNull())
    return greatest_per_key(artists_with_id, ["id"], _ARTIST_PRECEDENCE)


def _precedence(column: str) -> int:
    is_ranked = column in _TRACK_PRECEDENCE
    return _TRACK_PRECEDENCE.index(column) if is_ranked else len(_TRACK_PRECEDENCE)


def _prepare_tracks_for_dedup(base_df: DataFrame) -> DataFrame:
    features = {name: finite_or_null(col(name)) for name in AUDIO_FEATURES}
    return base_df.filter(col("id").isNotNull()).withColumns(features)
