"""Streaming jobs that build the silver and gold layers from raw tracks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from trackmill.operators.aggregates import SUBTOTALS
from trackmill.plans.gold import GOLD_TABLES, build_gold_base, summary_subtotals
from trackmill.plans.refresh import build_concurrently
from trackmill.plans.silver import TRACKS_TABLE, clean_tracks
from trackmill.schema import INPUT_SCHEMAS
from trackmill.sources.parquet import overwrite_parquet, read_parquet
from trackmill.streaming.job import StreamJob


class SilverTracksStream(StreamJob):
    """Appends the valid rows of each batch to the silver tracks table."""

    name = "silver_tracks"
    input_schema = INPUT_SCHEMAS["raw_tracks"]

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = clean_tracks(stream).writeStream.format("parquet")
        return {"tracks": writer.option("path", self.lake.silver(TRACKS_TABLE))}

    def read(self) -> DataFrame:
        return read_parquet(self.lake.spark, self.lake.silver(TRACKS_TABLE))


class GoldSummariesStream(StreamJob):
    """Publishes all four gold tables after each batch.

    The state store holds unrounded sums and counts per decade and bucket pair. State is bounded at
    a few hundred rows however long the stream runs, and earlier input is never reprocessed.
    """

    name = "gold_summaries"
    input_schema = INPUT_SCHEMAS["raw_tracks"]
    # Each shuffle partition writes its own state files, so use few partitions for this small state.
    state_settings = {"spark.sql.shuffle.partitions": "4"}

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        totals_writer = summary_subtotals(
            build_gold_base(clean_tracks(stream))
        ).writeStream
        return {
            "totals": totals_writer.outputMode("complete").foreachBatch(self.publish)
        }

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        """Overwrite the gold tables. They depend only on `totals`, so replays are idempotent."""
        # Materialize the totals first to avoid recomputing the batch for each of the four tables.
        path = f"{self.state_folder}/totals"
        overwrite_parquet(totals, path)
        materialized_totals = read_parquet(self.lake.spark, path, totals.schema)

        def write_gold_table(table: str) -> DataFrame:
            summary = GOLD_TABLES[table](materialized_totals, over=SUBTOTALS)
            return overwrite_parquet(summary, self.lake.gold(table))

        build_concurrently(self.lake.spark, GOLD_TABLES, write_gold_table)

    def read(self, table: str = "popularity_summary") -> DataFrame:
        return read_parquet(self.lake.spark, self.lake.gold(table))
