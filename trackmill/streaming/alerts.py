"""Alerts for tracks that move into another popularity bucket.

Alerts are append-only and follow change order, so each is delayed until no earlier upsert can
still arrive on time. The job chains three streaming queries through intermediate files:

1. `updates` deduplicates the feed and stores the scores of on-time upserts.
2. `ordering` buffers scores until the watermark passes and pairs each with its predecessor in the
   same one-minute window. This spreads a hot track across tasks and leaves only the first score
   of each window without a predecessor.
3. `alerts` fills in those predecessors from the last score per track in the state store. Python
   call overhead far exceeds the cost of a comparison, so tracks are hashed into groups that each
   share a state entry.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    timestamp_seconds,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from trackmill.changes.feed import CHANGE_ORDER, MAX_DELAY
from trackmill.functions.bands import popularity_bucket
from trackmill.functions.dates import seconds_between, timestamp_ntz_literal
from trackmill.functions.numbers import parse_number
from trackmill.sources.filesystem import create_directory
from trackmill.sources.lake import Lake
from trackmill.sources.parquet import read_parquet
from trackmill.sources.versioned import AppendTable
from trackmill.streaming.activity import filter_on_time_upserts
from trackmill.streaming.arrivals import read_file_stream
from trackmill.streaming.updates import FeedJob

_TIME_SLICE_DURATION = timedelta(minutes=1)
# Determines the state store keys: changing it breaks score lookups in existing checkpoints.
_NUM_TRACK_GROUPS = 4096
_SCORES_SCHEMA = "id string, changed_at timestamp_ntz, update_id bigint, popularity int"
_SCORE_TRANSITIONS_SCHEMA = f"{_SCORES_SCHEMA}, previous int, closing int"
_LAST_SCORES_SCHEMA = "ids array<string>, popularities array<int>"
_ALERTS_SCHEMA = (
    "update_id bigint, id string, changed_at timestamp_ntz, old_bucket string, new_bucket string,"
    " direction string"
)


class BucketCrossingsStream(FeedJob):
    """Emits an alert whenever a track's popularity moves into another bucket, in change order."""

    name = "bucket_crossings"

    def __init__(self, lake: Lake) -> None:
        scores_table = AppendTable(lake.spark, f"{lake.stream_state(self.name)}/scores")
        super().__init__(lake, scores_table, ("popularity",))
        self._steps = AppendTable(lake.spark, f"{self.state_folder}/steps")

    def rows_for(self, updates: DataFrame) -> DataFrame:
        popularity = parse_number(col("popularity"), "int").alias("popularity")
        return (
            filter_on_time_upserts(updates)
            .select("id", *CHANGE_ORDER, popularity)
            .dropna()
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(stream) | self._later_writers()

    def flush(self) -> None:
        """Advance the watermark past all stored scores to emit pending alerts.

        Call this after the feed has ended and the job has stopped. Upserts that arrive afterwards
        count only if their event time is later than that of the flushed scores.
        """
        if self.table.next_version() == 0:
            return
        sentinel_time = F.max("changed_at") + lit(MAX_DELAY + _TIME_SLICE_DURATION)
        sentinel_df = self.table.read().agg(sentinel_time.alias("changed_at")).dropna()
        sentinel_df.write.parquet(f"{self.table.path}/end-of-feed", mode="append")
        for name, writer in self._later_writers().items():
            self._start(name, writer, {"availableNow": True}).awaitTermination()

    def read(self) -> DataFrame:
        return read_parquet(self.lake.spark, self.lake.gold(self.name), _ALERTS_SCHEMA)

    def _later_writers(self) -> dict[str, DataStreamWriter]:
        transitions = _compute_transitions_within_slices(
            self._follow(self.table, _SCORES_SCHEMA)
        )
        alerts = _build_alerts(
            self._follow(self._steps, _SCORE_TRANSITIONS_SCHEMA)
        ).writeStream.format("parquet")
        return {
            "ordering": transitions.writeStream.foreachBatch(self._steps.commit),
            "alerts": alerts.option("path", self.lake.gold(self.name)),
        }

    def _follow(self, table: AppendTable, schema: str) -> DataFrame:
        create_directory(self.lake.spark, table.path)
        return read_file_stream(self.lake.spark, table.path, schema)


def _compute_transitions_within_slices(scores: DataFrame) -> DataFrame:
    """Add the `previous` and `closing` (last) score within each track's time window."""
    # Watermarks need a zoned timestamp. Epoch seconds keep it independent of the session time zone.
    epoch_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), col("changed_at")
    )
    windowed = (
        scores.withColumn("event_time", timestamp_seconds(epoch_seconds))
        .withWatermark("event_time", f"{MAX_DELAY.total_seconds()} seconds")
        .groupBy(
            "id",
            window("event_time", f"{_TIME_SLICE_DURATION.total_seconds()} seconds"),
        )
        .agg(
            sort_array(collect_list(struct(*CHANGE_ORDER, "popularity"))).alias(
                "scores"
            )
        )
    )
    previous = get("scores", col("place") - 1)["popularity"].alias("previous")
    closing = element_at("scores", -1)["popularity"].alias("closing")
    exploded = windowed.select("*", posexplode("scores").alias("place", "score"))
    return exploded.select("id", "score.*", previous, closing).where(
        col("popularity").isNotNull()
    )


def _build_alerts(transitions: DataFrame) -> DataFrame:
    def fill_previous_scores(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_scores_pdf = pd.concat(batches, ignore_index=True).sort_values(
            "changed_at"
        )
        last_scores = dict(zip(*state.get)) if state.exists else {}
        previous_scores = []
        for track_id, closing in zip(
            first_scores_pdf["id"].tolist(), first_scores_pdf["closing"].tolist()
        ):
            previous_scores.append(last_scores.get(track_id))
            last_scores[track_id] = closing
        state.update((list(last_scores), list(last_scores.values())))
        yield first_scores_pdf.assign(previous=pd.array(previous_scores, "Int32"))

    previous = col("previous")
    current = col("popularity")
    group_key = pmod(xxhash64("id"), lit(_NUM_TRACK_GROUPS))
    first_scores = (
        transitions.where(previous.isNull())
        .withColumn("track_group", group_key)
        .groupBy("track_group")
    )
    filled_scores = first_scores.applyInPandasWithState(
        fill_previous_scores,
        f"{_SCORE_TRANSITIONS_SCHEMA}, track_group bigint",
        _LAST_SCORES_SCHEMA,
        "append",
        "NoTimeout",
    ).drop("track_group")
    score_pairs = transitions.unionByName(filled_scores).where(previous.isNotNull())
    return score_pairs.where(
        popularity_bucket(previous) != popularity_bucket(current)
    ).select(
        "update_id",
        "id",
        "changed_at",
        popularity_bucket(previous).alias("old_bucket"),
        popularity_bucket(current).alias("new_bucket"),
        when(current > previous, "up").otherwise("down").alias("direction"),
    )
