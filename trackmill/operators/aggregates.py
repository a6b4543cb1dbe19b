"""Grouped counts, sums and rounded means over raw rows or pre-aggregated subtotals.

All use partial aggregation: each task shuffles one row per group, regardless of group size.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, try_divide

from trackmill.functions.numbers import round_half_up
from trackmill.operators.rows import stack_rows


class Mean(NamedTuple):
    """Specifies the mean of `column`, aliased as `name` and rounded to `scale` decimal places."""

    name: str
    column: str
    scale: int = 2


class RowAggregates:
    """Aggregate expressions for a DataFrame with one row per fact."""

    def count(self) -> Column:
        """Return the number of fact rows."""
        return F.count("*")

    def sum(self, column: str) -> Column:
        """Return the sum of the non-null values, or null if there are none."""
        return F.sum(column)

    def mean(self, column: str) -> Column:
        """Return the unrounded mean of the non-null values, or null if there are none."""
        return avg(column)

    def rounded_means(self, means: Sequence[Mean]) -> list[Column]:
        """Return one rounded, aliased column per entry in `means`."""
        return [
            round_half_up(self.mean(m.column), m.scale).alias(m.name) for m in means
        ]


class SubtotalAggregates(RowAggregates):
    """Equivalent aggregate expressions for the output of `compute_subtotals`."""

    def count(self) -> Column:
        return F.sum("rows")

    def sum(self, column: str) -> Column:
        return F.sum(f"{column}_sum")

    def mean(self, column: str) -> Column:
        return try_divide(self.sum(column), F.sum(f"{column}_count"))


ROWS = RowAggregates()
SUBTOTALS = SubtotalAggregates()


def compute_subtotals(
    df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate each group into a `rows` count and a `_sum` and `_count` per column.

    These are additive, so groups can be joined, regrouped or merged incrementally, and `SUBTOTALS`
    still gives the same results as aggregating the raw rows.
    """
    sums = [F.sum(name).alias(f"{name}_sum") for name in columns]
    counts = [F.count(name).alias(f"{name}_count") for name in columns]
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), *sums, *counts)


def group_count(
    df: DataFrame, keys: Sequence[str | Column], name: str = "rows"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*keys).agg(ROWS.count().alias(name))


def group_means(df: DataFrame, keys: Sequence[str], means: Sequence[Mean]) -> DataFrame:
    """Compute rounded means per group, ignoring nulls. An all-null group yields null."""
    return df.groupBy(*keys).agg(*ROWS.rounded_means(means))


def group_flag_sum(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Sum a 0/1 or boolean flag per group as `total_<flag>`."""
    numeric = df.withColumn(flag, col(flag).cast("int"))
    return numeric.groupBy(*keys).agg(ROWS.sum(flag).alias(f"total_{flag}"))


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    agg_exprs: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute the same named aggregates for several columns, with one row per group and column.

    `agg_exprs` maps each column name, which is output in `label_col`, to its aggregates. They are
    computed in wide format and then unpivoted, which avoids multiplying the input rows.
    """
    wide = df.groupBy(*keys).agg(
        *(
            aggregate.alias(f"{column}_{name}")
            for column, aggregates in agg_exprs.items()
            for name, aggregate in aggregates.items()
        )
    )
    rows = {
        column: {name: col(f"{column}_{name}") for name in aggregates}
        for column, aggregates in agg_exprs.items()
    }
    return wide.select(*keys, stack_rows(label_col, rows))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, F.max)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. Nulls sort lowest."""
    return _pick_per_key(df, keys, order_by, F.min)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    # Break ties on the remaining columns so that the result does not depend on input order.
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*df.columns)
