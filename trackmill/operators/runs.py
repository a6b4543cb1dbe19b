"""Gaps-and-islands grouping for career periods, editing sessions and tracks of similar length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when


def number_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    run_col: str,
) -> DataFrame:
    """Number each group's runs from 1 in `run_col`; a gap above `max_gap` starts a new run.

    `intervals` holds disjoint intervals from `start_col` to `end_col`. Build them by grouping
    events into buckets no wider than `max_gap`: events in a bucket always belong to the same run,
    and each group then has at most one row per bucket, regardless of its event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    is_same_run = col(start_col) - lag(end_col).over(window) <= max_gap
    flagged = intervals.withColumn(run_col, when(is_same_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        run_col, F.sum(run_col).over(cumulative_window).cast("int")
    )
