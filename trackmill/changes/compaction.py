"""Change log storage, partitioned by arrival date and written as hourly files until compacted."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    hour,
    lit,
    pmod,
    xxhash64,
)

from trackmill.operators.rows import create_small_table
from trackmill.schema import INPUT_SCHEMAS
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import read_parquet
from trackmill.sources.publishing import (
    complete_pending_promotions,
    promote_staged_table,
    new_staging_path,
)

PARTITION_COLUMN = "received_date"
ROWS_PER_FILE = 2_000_000


class UpdateLog:
    """Log of all received track updates, including duplicates. Supports one writer at a time."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.path = lake.bronze("track_updates")

    def append(self, updates: DataFrame) -> None:
        """Append updates, writing one file per arrival hour."""
        complete_pending_promotions(self.spark, self.path)
        received_at = col("received_at")
        hourly = updates.withColumn(
            PARTITION_COLUMN, received_at.cast("date")
        ).repartitionById(24, hour(received_at))
        hourly.write.parquet(self.path, mode="append", partitionBy=PARTITION_COLUMN)

    def read(self) -> DataFrame:
        """Read all updates, including the `received_date` partition column."""
        return read_parquet(
            self.spark,
            self.path,
            f"{INPUT_SCHEMAS['track_updates']}, {PARTITION_COLUMN} date",
        )

    def compact(
        self, rows_per_file: int = ROWS_PER_FILE, max_days: int | None = None
    ) -> list[date]:
        """Compact closed partitions that have more files than needed, and return their dates.

        The latest partition is still open and is skipped. A single job stages all new files, then
        partitions are swapped in one at a time. If a run is interrupted or limited to the oldest
        `max_days`, the next run handles the rest. Compaction is idempotent.
        """
        complete_pending_promotions(self.spark, self.path)
        closed_days = sorted(self._file_counts().collect())[:-1]
        targets = (
            (day, num_files, math.ceil(num_rows / rows_per_file))
            for day, num_files, num_rows in closed_days
        )
        to_compact = [
            (day, target) for day, num_files, target in targets if target < num_files
        ][:max_days]
        if not to_compact:
            return []

        # Use the files' own schemas to preserve columns missing from the declared schema.
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        updates = reader.parquet(
            *(f"{self.path}/{PARTITION_COLUMN}={day}" for day, _ in to_compact)
        )
        target_files = create_map(
            *(lit(value) for pair in to_compact for value in pair)
        )[col(PARTITION_COLUMN)]
        bucket = pmod(
            xxhash64("_metadata.file_path", "_metadata.row_index"), target_files
        )
        num_tasks = sum(target for _, target in to_compact)
        staging_path = new_staging_path(f"{self.path}/compacted")
        updates.repartition(num_tasks, PARTITION_COLUMN, bucket).write.parquet(
            staging_path, partitionBy=PARTITION_COLUMN
        )
        for day, _ in to_compact:
            promote_staged_table(
                self.spark,
                f"{staging_path}/{PARTITION_COLUMN}={day}",
                f"{self.path}/{PARTITION_COLUMN}={day}",
            )
        return [day for day, _ in to_compact]

    def files_per_day(self) -> dict[date, int]:
        """Return the number of data files in each daily partition."""
        return {day: num_files for day, num_files, _ in self._file_counts().collect()}

    def report(self, files_before: dict[date, int]) -> DataFrame:
        """Return each partition's current statistics alongside its count in `files_before`."""
        before_rows = [
            (day, day == max(files_before), num_files)
            for day, num_files in files_before.items()
        ]
        before = create_small_table(
            self.spark,
            before_rows,
            f"{PARTITION_COLUMN} date, is_open boolean, files_before long",
        )
        by_day = self.read().groupBy(PARTITION_COLUMN)
        after = by_day.agg(
            count_distinct("update_id").alias("distinct_updates"),
            F.max("received_at").alias("last_received_at"),
        )
        counts = self._file_counts().toDF(PARTITION_COLUMN, "files_after", "row_count")
        return before.join(counts, PARTITION_COLUMN).join(after, PARTITION_COLUMN)

    def _file_counts(self) -> DataFrame:
        file_row_counts = (
            self.read().groupBy(PARTITION_COLUMN, "_metadata.file_path").count()
        )
        return file_row_counts.groupBy(PARTITION_COLUMN).agg(count("*"), F.sum("count"))
