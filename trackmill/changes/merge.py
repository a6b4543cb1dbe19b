"""Merge updates into the stored silver tables without reloading the exports."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from trackmill.changes.feed import (
    CHANGE_ORDER,
    accepted_changes,
    deduplicate_updates,
    latest_changes,
)
from trackmill.functions.numbers import is_digits, parse_number
from trackmill.operators.joins import filter_by_keys
from trackmill.operators.rows import create_small_table
from trackmill.schema import ARTIST_COLUMNS, INPUT_SCHEMAS, TRACK_FIELDS
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import quoted
from trackmill.sources.scratch import checkpoint
from trackmill.sources.versioned import MergedTable, SnapshotTable


def apply_changes(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the output of `latest_changes` into `target`, replacing all rows with the same id.

    Deletes are kept as `is_deleted` tombstones so that an older, late-arriving upsert cannot
    restore the track. Unchanged rows have a null `update_id`.
    """
    latest = checkpoint(latest)
    unchanged = filter_by_keys(target, latest.select("id"), ["id"], "left_anti")
    return unchanged.unionByName(latest, allowMissingColumns=True).fillna(
        {"is_deleted": False}
    )


class _MergeOnReadStore:
    """Merge-on-read table made up of an immutable export and the updates committed since.

    Each merge writes only its own updates, and an interrupted merge leaves the table unchanged.
    """

    table_name: ClassVar[str]
    feed_name: ClassVar[str]
    fields: ClassVar[tuple[str, ...]]

    def __init__(self, lake: Lake) -> None:
        self._spark, self._path = lake.spark, lake.silver(self.table_name)
        self._exports = SnapshotTable(lake.spark, f"{self._path}/export")

    def is_loaded(self) -> bool:
        """Return whether an export has been loaded."""
        return self._exports.next_version() > 0

    def load(self, exported: DataFrame) -> None:
        """Reset the table to the cleaned rows of an export."""
        self._exports.commit(exported)

    def merge(self, feed: DataFrame) -> None:
        """Merge updates idempotently. They may be split across calls in any order."""
        self._merged().commit(self._first_deliveries(feed))

    def _first_deliveries(self, feed: DataFrame) -> DataFrame:
        return deduplicate_updates(feed, self.fields)

    def _merged(self) -> MergedTable:
        version = self._exports.next_version() - 1
        if version < 0:
            raise FileNotFoundError(f"no export has been loaded into {self._path}")
        return MergedTable(
            self._spark, f"{self._path}/updates-{version}", self._first_deliveries
        )

    def _updates(self) -> DataFrame:
        if self._merged().next_version():
            return self._merged().read()
        return create_small_table(self._spark, [], INPUT_SCHEMAS[self.feed_name])


class TrackStore(_MergeOnReadStore):
    """Silver tracks table, maintained from upserts and deletes."""

    table_name, feed_name, fields = (
        "tracks_current",
        "track_updates",
        ("op", *TRACK_FIELDS),
    )

    def read(self) -> DataFrame:
        """Read the current tracks. `last_update_id` is null for tracks that were never updated."""
        exported = self._exports.read()
        merged = apply_changes(
            exported, latest_changes(accepted_changes(self._updates()))
        )
        columns = [
            *map(quoted, exported.columns),
            col("update_id").alias("last_update_id"),
        ]
        return merged.filter(~col("is_deleted")).select(*columns)


class ArtistStore(_MergeOnReadStore):
    """Deduplicated artists table, maintained from partial updates (changed fields only)."""

    table_name, feed_name, fields = (
        "artists_current",
        "artist_updates",
        ARTIST_COLUMNS[1:],
    )

    def read(self) -> DataFrame:
        """Read the current artists, each with an `update_count`.

        Each field takes its latest valid value. An invalid field does not affect the other fields
        in the same update.
        """
        exported = self._exports.read()
        patches = _artist_patches(self._updates())
        columns = [
            (
                coalesce(f"patch.{name}", f"exported.{name}").alias(name)
                if name in self.fields
                else col(quoted(name))
            )
            for name in exported.columns
        ]
        joined = exported.alias("exported").join(patches.alias("patch"), "id", "full")
        return joined.select(
            *columns, coalesce("update_count", lit(0)).alias("update_count")
        )


def _artist_patches(updates: DataFrame) -> DataFrame:
    popularity = col("popularity")
    parsed_columns = {
        "followers": parse_number(col("followers"), "count"),
        "genres": col("genres"),
        "name": col("name"),
        "popularity": when(is_digits(popularity), parse_number(popularity, "int")),
    }
    latest_non_null = [
        max_by(name, when(col(name).isNotNull(), struct(*CHANGE_ORDER))).alias(name)
        for name in parsed_columns
    ]
    by_artist = updates.withColumns(parsed_columns).groupBy("id")
    return by_artist.agg(*latest_non_null, count("*").alias("update_count"))
