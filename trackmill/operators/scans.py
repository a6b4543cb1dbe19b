"""Running sums and previous/next values within groups that may be too large for one task.

A window partitioned by key sorts all of that key's rows in one task. This module splits large
groups into consecutive blocks along the sort order. One window runs within each block, a second
runs over the one-row summaries of a group's blocks, and the two results are combined.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from trackmill.operators.skew import HotKeys
from trackmill.sources.scratch import checkpoint

BLOCK = "_block"


@dataclass(frozen=True, eq=False)
class Fold(ABC):
    """A window aggregate of `value` within a group that can be computed block by block."""

    value: Column

    @abstractmethod
    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        """Return the window expression to apply to either rows or block summaries."""

    @abstractmethod
    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression that summarises one block."""

    def combine(self, within_block: Column, across_blocks: Column) -> Column:
        """Merge the result from the row's own block with the result from the block summaries."""
        return coalesce(within_block, across_blocks)


class SumBefore(Fold):
    """The running sum over the preceding rows; 0 for the first row."""

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        return F.sum(value).over(_preceding_window(window, order_by))

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, within_block: Column, across_blocks: Column) -> Column:
        return coalesce(within_block, lit(0)) + coalesce(across_blocks, lit(0))


class GroupSum(Fold):
    """The sum over the whole group."""

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(value).over(
            window.orderBy(*order_by).rowsBetween(*unbounded_frame)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, within_block: Column, across_blocks: Column) -> Column:
        # The unbounded frame over the block summaries already includes the row's own block.
        return coalesce(across_blocks, within_block)


class LastBefore(Fold):
    """The last non-null value among the preceding rows."""

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(_preceding_window(window, order_by))

    def summary(self, order_by: Sequence[str]) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), struct(*order_by)))


class FirstAfter(Fold):
    """The first non-null value among the following rows."""

    def over(
        self, value: Column, window: WindowSpec, order_by: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        descending = [desc(name) for name in order_by]
        return last(value, ignorenulls=True).over(_preceding_window(window, descending))

    def summary(self, order_by: Sequence[str]) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), struct(*order_by)))


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Checkpoint `df` and add a `BLOCK` column using `split_hot_keys`."""
    return split_hot_keys(checkpoint(df), keys, order_by)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a `BLOCK` column that splits the hot keys of `df` into evenly sized ranges.

    All other keys get a null block, so without hot keys Spark reduces a `scan` to a single
    window. `df` is read more than once, so it should be materialized.
    """
    hot_keys = HotKeys.of(df, keys)
    unsplit = df.filter(~hot_keys.is_hot).withColumn(BLOCK, lit(None).cast("int"))
    if not hot_keys:
        return unsplit
    # Range boundaries are sampled, so checkpoint to keep the block IDs stable downstream.
    hot_rows = df.filter(hot_keys.is_hot).repartitionByRange(*keys, *order_by)
    return unsplit.unionByName(
        checkpoint(hot_rows.withColumn(BLOCK, spark_partition_id()))
    )


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add one column per fold, computed within each group of `keys`, ascending by `order_by`.

    `df` needs a `BLOCK` column that is non-decreasing in sort order within each group: either from
    `with_balanced_blocks`, or any coarser form of the sort key that keeps blocks small. Rows with
    different values must not tie on `order_by`. Rows with a null key use only their own block.
    """
    block_keys = [*keys, BLOCK]
    carry_cols = {name: f"_carried_{name}" for name in folds}

    split_rows = df.filter(col(BLOCK).isNotNull())
    summaries = split_rows.groupBy(*block_keys).agg(
        *(
            fold.summary(order_by).alias(carry_cols[name])
            for name, fold in folds.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    across_blocks = summaries.withColumns(
        {
            carry_cols[name]: fold.over(col(carry_cols[name]), group_window, [BLOCK])
            for name, fold in folds.items()
        }
    ).filter(reduce(or_, (col(name).isNotNull() for name in carry_cols.values())))

    block_window = Window.partitionBy(*block_keys)
    within_block = df.withColumns(
        {
            name: fold.over(fold.value, block_window, order_by)
            for name, fold in folds.items()
        }
    )
    combined = {
        name: fold.combine(col(name), col(carry_cols[name]))
        for name, fold in folds.items()
    }
    joined = within_block.join(across_blocks, block_keys, "left").withColumns(combined)
    return joined.select(*within_block.columns)


def _preceding_window(
    window: WindowSpec, order_by: Sequence[str | Column]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
