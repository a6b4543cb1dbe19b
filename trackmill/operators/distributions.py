"""Exact ranks and quantiles from value counts.

Spark's exact `percentile` holds a group's values in the memory of one task. Counting distinct
values first and scanning the counts in blocks gives the same result and scales to any group size.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
)

from trackmill.operators.aggregates import group_count
from trackmill.operators.joins import lookup_join
from trackmill.operators.scans import (
    BLOCK,
    GroupSum,
    SumBefore,
    with_balanced_blocks,
    scan,
)

_SKETCH_ACCURACY = 1000
# Twice the sketch's rank error, doubled again to cover the two values adjacent to a quantile.
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `frequency` of each distinct `value` per group."""
    return group_count(df, [*keys, "value"], "frequency")


def compress_outside_brackets(
    df: DataFrame, keys: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Reduce the cardinality of `value` per group without changing its quantiles at `levels`.

    A sketch brackets each quantile. Values outside the brackets snap down to the nearest bound, or
    up if there is none below. This preserves order and leaves few distinct values to rank.
    """
    levels = sorted(levels)
    bound_levels = [
        min(max(level + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for sign in (-1, 1)
        for level in levels
    ]
    sketch = percentile_approx("value", bound_levels, _SKETCH_ACCURACY)
    is_large = count("*") >= _SKETCH_ACCURACY
    brackets = df.groupBy(*keys).agg(when(is_large, sketch).alias("edges"))

    value, bounds = col("value"), col("edges")
    clamped = greatest(bounds[0], least(value, bounds[len(levels)]))
    for i in range(1, len(levels)):
        capped = least(value, bounds[len(levels) + i])
        clamped = when(value >= bounds[i], capped).otherwise(clamped)
    return lookup_join(df, brackets, keys).select(*keys, clamped.alias("value"))


def cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group `total` and the count of smaller values (`below`) to `value_counts` output."""
    frequency = col("frequency")
    with_blocks = with_balanced_blocks(counts, keys, ["value"])
    ranked = scan(
        with_blocks,
        keys,
        ["value"],
        below=SumBefore(frequency),
        total=GroupSum(frequency),
    )
    return ranked.drop(BLOCK)


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `value_count` and named quantiles from `value_counts` output.

    The quantile at level p is at zero-based position p * (n - 1), with linear interpolation.
    """
    quantiles = [_quantile(level).alias(name) for name, level in levels.items()]
    ranked = cumulative_counts(counts, keys)
    return ranked.groupBy(*keys).agg(F.max("total").alias("value_count"), *quantiles)


def _quantile(level: float) -> Column:
    position = (col("total") - 1) * level
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _value_at(position: Column) -> Column:
    return F.max(when(col("below") <= position, col("value")))
