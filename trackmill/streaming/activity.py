"""Sliding-window and session aggregations over on-time upserts.

Each batch writes partial aggregates, which the table merges with those of earlier batches. No rows
are buffered, the tables are up to date after every batch, and there are no duplicate keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_divide, window

from trackmill.artists.genres import tagged_artists
from trackmill.changes.feed import is_delete
from trackmill.functions.dates import time_bucket
from trackmill.functions.numbers import parse_number
from trackmill.functions.text import first_entry
from trackmill.operators.aggregates import compute_subtotals
from trackmill.operators.joins import lookup_join
from trackmill.operators.runs import number_runs
from trackmill.sources.lake import Lake
from trackmill.sources.scratch import measure, spool
from trackmill.sources.versioned import MergedTable
from trackmill.streaming.updates import FeedJob


def filter_on_time_upserts(updates: DataFrame) -> DataFrame:
    """Return the updates that arrived on time, excluding deletes."""
    return updates.filter(~is_delete() & (col("timeliness") == "on_time"))


class GenreWindowsStream(FeedJob):
    """Computes upsert count and mean popularity per lead artist genre over sliding windows."""

    name = "genre_windows"

    def __init__(
        self,
        lake: Lake,
        artists: DataFrame,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        table = MergedTable(lake.spark, lake.gold(self.name), self._add_up)
        super().__init__(lake, table, ("id_artists", "popularity"))
        self.genres = measure(tagged_artists(artists))
        self.length, self.slide = length, slide

    def rows_for(self, updates: DataFrame) -> DataFrame:
        upserts = filter_on_time_upserts(updates).select(
            first_entry(col("id_artists")).alias("artist_id"),
            "changed_at",
            parse_number(col("popularity"), "int").alias("popularity"),
        )
        joined = lookup_join(
            upserts, self.genres, ["artist_id"], "inner", costly_facts=True
        )
        start = window("changed_at", self.length, self.slide)["start"]
        windowed = joined.withColumn("genre", explode("genres")).withColumn(
            "window_start", start
        )
        return compute_subtotals(windowed, ["window_start", "genre"], ["popularity"])

    def read(self) -> DataFrame:
        return self.table.read().select(
            "window_start",
            "genre",
            col("rows").alias("upsert_count"),
            try_divide("popularity_sum", "popularity_count").alias("avg_popularity"),
        )

    @staticmethod
    def _add_up(subtotals: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("rows", "popularity_sum", "popularity_count")
        )
        return subtotals.groupBy("window_start", "genre").agg(*sums)


class EditSessionsStream(FeedJob):
    """Sessionizes upserts by lead artist, ending a session after `max_gap` of inactivity.

    The table has one row per session and track, so tracks are not double-counted when an
    out-of-order upsert merges two sessions.
    """

    name = "edit_sessions"

    _SESSION = ("lead_id", "session_start", "session_end")

    def __init__(self, lake: Lake, max_gap: timedelta = timedelta(minutes=30)) -> None:
        table = MergedTable(lake.spark, lake.gold(self.name), self._join_sessions)
        super().__init__(lake, table, ("id_artists",))
        self.max_gap = max_gap

    def rows_for(self, updates: DataFrame) -> DataFrame:
        lead_id = first_entry(col("id_artists"))
        edits = filter_on_time_upserts(updates).select(
            lead_id, "changed_at", "changed_at", "id", lit(1)
        )
        return self._join_sessions(edits.toDF(*self._SESSION, "id", "upserts").dropna())

    def read(self) -> DataFrame:
        counts = F.sum("upserts").alias("upsert_count"), count("*").alias("track_count")
        return self.table.read().groupBy(*self._SESSION).agg(*counts)

    def _join_sessions(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within `max_gap` of each other.

        To limit skew from very active artists, rows are pre-aggregated to one per artist and time
        bucket before the window functions run.
        """
        bucket = time_bucket(col("session_start"), self.max_gap)
        bucketed = spool(sessions.withColumn("slot", bucket))
        cumulative_window = Window.partitionBy("lead_id").orderBy("slot")
        bucket_bounds = bucketed.groupBy("lead_id", "slot").agg(
            F.min("session_start").alias("first_at"),
            F.max(F.max("session_end")).over(cumulative_window).alias("last_at"),
        )
        runs = number_runs(
            bucket_bounds, ["lead_id"], "first_at", "last_at", lit(self.max_gap), "run"
        )
        run_window = Window.partitionBy("lead_id", "run")
        session_bounds = runs.select(
            "lead_id",
            "slot",
            F.min("first_at").over(run_window).alias("session_start"),
            F.max("last_at").over(run_window).alias("session_end"),
        )
        sessionized = lookup_join(
            bucketed.drop("session_start", "session_end"),
            session_bounds,
            ["lead_id", "slot"],
        )
        return sessionized.groupBy(*self._SESSION, "id").agg(
            F.sum("upserts").alias("upserts")
        )
