"""Exact top-k inner product search, using radix selection over global histograms.

The full set of scores is never sorted or shuffled. Each pass scores all candidates against a block
of queries and aggregates a histogram per query, narrowing the range of its kth score by a factor of
256. Once that threshold is known, a final pass selects the few candidates that meet it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    floor,
    lit,
    pmod,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from trackmill.llm.batches import Columns, map_partitions, stored, sum_counts
from trackmill.sources.parquet import read_parquet
from trackmill.sources.scratch import measure, new_scratch_path

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_SCORE_BATCH_SIZE = 1 << 19
_DOUBLE_PRECISION_BITS = 53
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`.

    Returns null if any scaled component is null, non-finite or outside the 64-bit range.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vector = transform(embedding, quantize_component)
    return when(~exists(vector, lambda x: x.isNull()), vector)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, each with a range `[low, low + 2 ** bits)` containing its kth score.

    `wanted` is the number of results each query needs from that range; the others score above it.
    """

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    bits: int
    wanted: np.ndarray

    @classmethod
    def start(cls, queries: pa.Table, k: int, score_bound: int) -> Self:
        """Create a block covering the full score range, from `-score_bound` to `score_bound`."""
        dtype = (
            np.float64
            if score_bound.bit_length() <= _DOUBLE_PRECISION_BITS
            else np.int64
        )
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"].combine_chunks())
        low = np.full(len(ids), -score_bound)
        remaining_k = np.full(len(ids), k)
        return cls(
            ids, vectors.astype(dtype), low, (2 * score_bound).bit_length(), remaining_k
        )

    @property
    def _bin_bits(self) -> int:
        return max(self.bits - _BIN_BITS, 0)

    def count(
        self, candidates: Iterator[pa.RecordBatch], histograms: np.ndarray
    ) -> None:
        """Add the scores that fall within each query's range to its histogram."""
        for _, deltas in self._excesses(candidates):
            query_idx, candidate_idx = np.nonzero(deltas >> self.bits == 0)
            bin_indices = query_idx * _BINS + (
                deltas[query_idx, candidate_idx] >> self._bin_bits
            )
            np.add.at(histograms.ravel(), bin_indices, 1)

    def narrowed(self, histograms: np.ndarray) -> Self:
        """Return a copy with each range narrowed to the bin containing the kth score."""
        tail_counts = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1]
        remaining_k = np.minimum(self.wanted, tail_counts[:, 0])
        kth_bin = (tail_counts >= remaining_k[:, None]).sum(axis=1) - 1
        n_above = np.take_along_axis(
            tail_counts - histograms, kth_bin[:, None], axis=1
        )[:, 0]
        low = self.low + (kth_bin << self._bin_bits)
        return replace(self, low=low, bits=self._bin_bits, wanted=remaining_k - n_above)

    def winners(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield candidates at or above the kth score, breaking ties by smallest id in each tile."""
        for ids, deltas in self._excesses(candidates):
            ties = deltas == 0
            ties &= np.cumsum(ties, axis=1) <= self.wanted[:, None]
            query_idx, candidate_idx = np.nonzero(ties | (deltas > 0))
            yield {
                "query": query_idx,
                "query_id": self.ids[query_idx],
                "vec_id": ids[candidate_idx],
                "score": self.low[query_idx] + deltas[query_idx, candidate_idx],
            }

    def _excesses(
        self, candidates: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted candidate ids and the `score - low` matrix for each tile."""
        tile_rows = max(_SCORE_BATCH_SIZE // len(self.ids), 1)
        for batch in candidates:
            for start in range(0, batch.num_rows, tile_rows):
                tile = batch[start : start + tile_rows].sort_by("vec_id")
                ids = tile["vec_id"].to_numpy()
                vectors = _to_matrix(tile["vector"])
                dim = min(vectors.shape[1], self.vectors.shape[1])
                scores = (
                    self.vectors[:, :dim]
                    @ vectors[:, :dim].astype(self.vectors.dtype).T
                )
                deltas = scores.astype(np.int64) - self.low[:, None]
                deltas[self.ids[:, None] == ids] = -1
                yield ids, deltas


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`, and the score is the exact inner product.
    Ties are broken by smallest id, and self-matches by id are excluded. A query returns fewer than
    `k` rows only if there are too few candidates. Queries are broadcast in blocks of about
    `block_rows`.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded.
    Neither queries nor candidates are deduplicated. Raises `OverflowError` if the vectors are large
    enough that a score could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    valid_queries, valid_candidates = (
        measure(_filter_valid_vectors(df), stored, norm=F.max("norm"))
        for df in (queries, candidates)
    )
    # Bound the scores using the Cauchy-Schwarz inequality, with a margin for rounding error.
    score_bound = (
        math.ceil(
            (valid_queries.metrics["norm"] or 0)
            * (valid_candidates.metrics["norm"] or 0)
            * 1.001
        )
        + 1
    )
    if score_bound.bit_length() > 61:
        raise OverflowError("inner products of these vectors may not fit in 64 bits")

    scratch_path = new_scratch_path(spark, "top-k")
    n_blocks = math.ceil(valid_queries.rows / block_rows)
    if n_blocks == 0:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    for block_id in range(n_blocks):
        table = valid_queries.frame.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        if table.num_rows:
            results = _select_top_k(
                _QueryBlock.start(table, k, score_bound),
                valid_candidates.frame.drop("norm"),
                k,
            )
            results.write.parquet(scratch_path, mode="append")
    return read_parquet(spark, scratch_path, _RESULT_SCHEMA)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vec_id = col("vec_id").cast("long")
    vector = col("vector").cast("array<long>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    vectors = df.select(vec_id.alias("vec_id"), vector.alias("vector"))
    return vectors.withColumn("norm", norm).dropna(subset=["vec_id", "norm"])


def _select_top_k(block: _QueryBlock, candidates: DataFrame, k: int) -> DataFrame:
    while block.bits:
        histograms = sum_counts(candidates, block.count, (len(block.ids), _BINS))
        block = block.narrowed(histograms)
    schema = "query int, query_id long, vec_id long, score long"
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = map_partitions(candidates, block.winners, schema).withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
