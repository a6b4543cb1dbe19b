"""Means, variances and covariances of many columns in one pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    lit,
    posexplode_outer,
    stddev_pop,
    try_divide,
    when,
)

from trackmill.functions.numbers import finite_or_null

# The summaries of all batches are merged by this many tasks, which each send on one.
_MERGE_TASKS = 8


def pair_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per group and pair of `columns`, the moments over the rows where both are finite.

    A pair is named by its positions `i` <= `j` in `columns`. It has a `pair_count`, the `mean`
    and population `deviation` of column `i`, and a `correlation` that is null if either column
    is constant. Pairs become rows before they are aggregated: one narrow aggregate compiles to
    tight code, where hundreds of aggregates side by side do not.
    """
    values = array(*(finite_or_null(col(name).cast("double")) for name in columns))
    from_i_on = F.slice("values", col("i") + 1, len(columns))
    pairs = (
        df.select(*keys, values.alias("values"))
        .select("*", posexplode_outer("values").alias("i", "x"))
        .select(*keys, "i", "x", posexplode_outer(from_i_on).alias("step", "y"))
        .select(
            *keys,
            "i",
            (col("i") + col("step")).alias("j"),
            when(col("y").isNotNull(), col("x")).alias("x"),
            when(col("x").isNotNull(), col("y")).alias("y"),
        )
    )
    correlation = try_divide(covar_pop("x", "y"), _stddev("x") * _stddev("y"))
    return pairs.groupBy(*keys, "i", "j").agg(
        F.count("x").alias("pair_count"),
        avg("x").alias("mean"),
        _stddev("x").alias("deviation"),
        correlation.alias("correlation"),
    )


def _stddev(column: str) -> Column:
    # Rounding can leave a constant column with a tiny variance; its range tells exactly.
    return when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(0.0)


@dataclass(frozen=True)
class Moments:
    """The moments of a table. A constant column correlates with nothing."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    def standardised(self) -> list[Column]:
        """Each column with mean 0 and deviation 1; a constant column becomes 0."""
        return [
            (col(name) - float(mean)) / float(deviation) if deviation else lit(0.0)
            for name, mean, deviation in zip(self.columns, self.means, self.deviations)
        ]


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """The moments of `columns` as small matrices, each pair over the rows that have both."""
    size = len(columns)
    rows = 0
    means = np.zeros(size)
    deviations = np.zeros(size)
    correlations = np.zeros((size, size))
    for pair in pair_moments(df, [], columns).collect():
        correlations[pair.i, pair.j] = correlations[pair.j, pair.i] = (
            pair.correlation or 0.0
        )
        if pair.i == pair.j:
            rows, means[pair.i], deviations[pair.i] = (
                pair.pair_count,
                pair.mean,
                pair.deviation,
            )
    return Moments(tuple(columns), rows, means, deviations, correlations)


def complete_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """The `table_moments` of rows whose `columns` are all finite, by one matrix product per batch.

    A summary is a matrix with a row each for the count, means, minima and maxima, and then the sums
    of products around the means.
    """
    size = len(columns)

    def merged(summaries: np.ndarray) -> np.ndarray:
        counts, means, minima, maxima = summaries.swapaxes(0, 1)[:4]
        mean = np.average(means, axis=0, weights=counts)
        products = summaries[:, 4:].sum(axis=0) + (counts * (means - mean)).T @ (
            means - mean
        )
        extremes = minima.min(axis=0), maxima.max(axis=0)
        return np.vstack([counts.sum(axis=0), mean, *extremes, products])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.column_stack(batch.columns)
            mean = values.mean(axis=0)
            count = np.full(size, len(values))
            products = (values - mean).T @ (values - mean)
            summary = np.vstack(
                [count, mean, values.min(axis=0), values.max(axis=0), products]
            )
            yield pa.record_batch({"summary": [summary.ravel()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (batch["summary"].flatten().to_numpy() for batch in filter(len, batches))
        if parts := [merged(values.reshape(-1, size + 4, size)) for values in flat]:
            yield pa.record_batch({"summary": [merged(np.stack(parts)).ravel()]})

    numbers = df.select(*(col(name).cast("double") for name in columns))
    batches = numbers.mapInArrow(summarise, "summary array<double>")
    parts = batches.repartition(_MERGE_TASKS).mapInArrow(merge, batches.schema)
    summaries = np.array(parts.collect()).reshape(-1, size + 4, size)
    total = merged(summaries) if len(summaries) else np.zeros((size + 4, size))
    (rows, *_), means, minima, maxima = total[:4]
    covariances = total[4:] / max(rows, 1)
    deviations = np.sqrt(covariances.diagonal()) * (minima < maxima)
    scales = np.outer(deviations, deviations)
    correlations = np.divide(
        covariances, scales, out=np.zeros_like(scales), where=scales > 0
    )
    return Moments(tuple(columns), int(rows), means, deviations, correlations)
