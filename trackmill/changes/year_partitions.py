"""Tracks partitioned by release year, refreshed by overwriting only the changed partitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trackmill.changes.feed import latest_changes, track_changes
from trackmill.changes.merge import apply_changes
from trackmill.functions.dates import release_year, timestamp_ntz_literal
from trackmill.operators.aggregates import group_count
from trackmill.operators.joins import filter_by_keys
from trackmill.operators.rows import filter_min_year
from trackmill.schema import MIN_RELEASE_YEAR, TRACK_COLUMNS, TRACK_NUMERIC_TYPES
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import (
    overwrite_parquet,
    read_parquet,
    overwrite_partitions,
)
from trackmill.sources.scratch import checkpoint, measure

_SCHEMA = ", ".join(
    [
        *(
            f"{name} {TRACK_NUMERIC_TYPES.get(name, 'string')}"
            for name in TRACK_COLUMNS
        ),
        "release_year int",
    ]
)


class TracksByYear:
    """The current tracks that the gold layer reports on, partitioned by `release_year`."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.path = lake.silver("tracks_by_year")

    def read(self) -> DataFrame:
        """Read the stored tracks."""
        return read_parquet(self.spark, self.path, _SCHEMA)

    def load(
        self,
        silver: DataFrame,
        track_updates: DataFrame,
        before: datetime = datetime.max,
    ) -> None:
        """Rebuild the table from an export and the updates received earlier than `before`."""
        prior_changes = track_changes(track_updates).filter(~_arrived_since(before))
        merged = apply_changes(silver, latest_changes(prior_changes))
        overwrite_parquet(
            _to_stored_rows(merged), self.path, partition_by="release_year"
        )

    def refresh(self, track_updates: DataFrame, since: datetime) -> DataFrame:
        """Apply the updates received at or after `since`. `track_updates` must be the full feed.

        Only partitions whose rows change are overwritten, so repeating a refresh rewrites
        nothing. Returns each year's `rows_before`, `rows_after` and whether it was `rewritten`.
        """
        stored = self.read()
        counts_before = checkpoint(group_count(stored, ["release_year"], "rows_before"))
        latest = latest_changes(track_changes(track_updates))
        batch = checkpoint(latest.filter(_arrived_since(since)))
        changed_ids = measure(batch.select("id"))
        new_rows = _to_stored_rows(batch)

        old_rows = filter_by_keys(stored, changed_ids, ["id"], "left_semi")
        year_deltas = _find_changed_years(old_rows, new_rows)
        is_rewritten = col("release_year").isin(list(year_deltas))
        if year_deltas:
            unchanged = filter_by_keys(
                stored.filter(is_rewritten), changed_ids, ["id"], "left_anti"
            )
            empty_years = [
                year
                for year, count in counts_before.collect()
                if year_deltas.get(year) == -count
            ]
            # This reads the files being replaced, which are retained until the write completes.
            merged = unchanged.unionByName(new_rows.filter(is_rewritten))
            overwrite_partitions(merged, self.path, "release_year", empty_years)

        counts_after = checkpoint(
            group_count(self.read(), ["release_year"], "rows_after")
        )
        counts = counts_before.join(counts_after, "release_year", "full").fillna(0)
        return counts.withColumn("rewritten", is_rewritten)


def _arrived_since(cutoff: datetime) -> Column:
    return col("received_at") >= timestamp_ntz_literal(cutoff)


def _to_stored_rows(changes: DataFrame) -> DataFrame:
    year = release_year(col("release_date")).alias("release_year")
    active_rows = changes.filter(~col("is_deleted")).select(*TRACK_COLUMNS, year)
    return filter_min_year(active_rows, "release_year", MIN_RELEASE_YEAR)


def _find_changed_years(old_rows: DataFrame, new_rows: DataFrame) -> dict[int, int]:
    """Map each year whose old and new rows differ as multisets to its net change in row count."""
    signed = old_rows.withColumn("sign", lit(-1)).unionByName(
        new_rows.withColumn("sign", lit(1))
    )
    row_deltas = signed.groupBy("release_year", *TRACK_COLUMNS).agg(
        F.sum("sign").alias("balance")
    )
    by_year = row_deltas.filter(col("balance") != 0).groupBy("release_year")
    return dict(by_year.sum("balance").collect())
