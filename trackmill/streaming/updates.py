"""Streaming jobs for the track update feed, which must be consumed in arrival order.

Duplicates can arrive arbitrarily late, so update IDs cannot be safely evicted with a watermark.
Spark retains all IDs in its RocksDB state store, where each batch reads and writes only its keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from trackmill.changes.feed import (
    HEADLINE_FIELDS,
    accepted_changes,
    latest_changes,
    classify_timeliness,
)
from trackmill.operators.rows import cast_columns
from trackmill.schema import INPUT_SCHEMAS
from trackmill.sources.lake import Lake
from trackmill.sources.versioned import AppendTable, MergedTable
from trackmill.streaming.job import StreamJob


def deduplicate_updates(feed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by `update_id` and add `timeliness`. Requires update output mode.

    `dropDuplicates` would keep an arbitrary delivery within a batch. This aggregation keeps the
    earliest delivery and emits it only in the first batch that contains the update.
    """
    delivery = struct("received_at", "changed_at", "id", "op", *fields)
    grouped_updates = feed_df.withColumn("batch_time", current_timestamp()).groupBy(
        "update_id"
    )
    first_deliveries_df = grouped_updates.agg(
        F.min(delivery).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_updates_df = first_deliveries_df.filter("is_new").select("update_id", "first.*")
    return new_updates_df.withColumn("timeliness", classify_timeliness())


class FeedJob(StreamJob):
    """Base job that deduplicates the track feed and commits each micro-batch to `table`."""

    input_schema = INPUT_SCHEMAS["track_updates"]
    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self, lake: Lake, table: AppendTable, fields: Sequence[str] = ()
    ) -> None:
        super().__init__(lake)
        self.table, self.fields = table, fields

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = deduplicate_updates(stream_df, self.fields).writeStream.outputMode(
            "update"
        )
        return {"updates": writer.foreachBatch(self.process)}

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch of new updates idempotently."""
        self.table.commit(self.rows_for(updates_df), batch_id)

    def rows_for(self, updates_df: DataFrame) -> DataFrame:
        """Return the rows to commit for a micro-batch of new updates."""
        return updates_df

    def read(self) -> DataFrame:
        return self.table.read()


class UpdateLogStream(FeedJob):
    """Writes the at-least-once feed to a deduplicated update log with timeliness labels."""

    name = "update_log"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake, AppendTable(lake.spark, lake.silver("track_update_log")))

    def rows_for(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            "update_id", "id", "op", "changed_at", "received_at", "timeliness"
        )


class TrackStateStream(FeedJob):
    """Maintains the current state of every updated track.

    There is no lateness cutoff, but an older update never overwrites a newer one. Deleted tracks
    are retained as tombstones so that a late-arriving upsert cannot restore them.
    """

    name = "track_state"

    def __init__(self, lake: Lake) -> None:
        table = MergedTable(lake.spark, lake.silver("track_state"), latest_changes)
        super().__init__(lake, table, HEADLINE_FIELDS)

    def rows_for(self, updates_df: DataFrame) -> DataFrame:
        changes_df = accepted_changes(updates_df, self.fields)
        return latest_changes(cast_columns(changes_df, {"explicit": "int"}))

    def read(self) -> DataFrame:
        last_update_id = col("update_id").alias("last_update_id")
        return self.table.read().select(
            "id", last_update_id, "changed_at", "is_deleted", *self.fields
        )
