"""Sorting, previews, top-k and row numbering that avoid processing a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from trackmill.functions.bands import label_rank
from trackmill.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_by_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort all rows in ascending order of `keys`."""
    return df.orderBy(*keys)


def sort_by_label(
    df: DataFrame, column: str, labels: Sequence[str], leading: Sequence[str] = ()
) -> DataFrame:
    """Sort by the `leading` keys, then by the position of the `column` value in `labels`."""
    return sort_by_keys(df, [*leading, label_rank(col(column), labels)])


def preview(
    df: DataFrame,
    columns: Sequence[str],
    n: int = 10,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Return `n` rows of `columns`. Pass `order_by` for repeatable rather than arbitrary rows."""
    return (df.orderBy(*order_by) if order_by else df).select(*columns).limit(n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Spark's window group limit keeps `k` rows per group in each task before the shuffle, so group
    size does not matter. It only applies up to a configured threshold, so a larger `k` is rejected.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(
            f"raise {conf_key} to {k}, or whole groups would be sorted in one task"
        )
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], row_number_col: str
) -> DataFrame:
    """Sort all rows and add a global row number, starting at 1, as `row_number_col`.

    Each output partition holds a contiguous, ascending range of row numbers. Only the partition
    sizes are collected to the driver.
    """
    ordered = checkpoint(df.orderBy(*order_by))
    partition_id = spark_partition_id()
    sizes = dict(
        ordered.select(partition_id.alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = lit(list(offsets))[partition_id]
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return ordered.withColumn(row_number_col, partition_offset + row_in_partition)
