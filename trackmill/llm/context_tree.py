"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with a context tree over the preceding
bytes. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
weighted probabilities, which gives a mixture over all prunings of the tree.

The estimates depend only on counts, so Spark counts the byte n-grams and the subtrees rooted at the
last three context bytes are weighted independently. Only the top of the tree is computed on the
driver. Its size is bounded by the alphabet, at 255 nodes per pair of bytes.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from trackmill.llm.arrays import lengths_to_offsets
from trackmill.llm.batches import Columns, map_groups, stored
from trackmill.llm.counted_keys import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from trackmill.llm.texts import TextBatch

MAX_DEPTH = 6

_END = b"\n"
_SUBTREE_DEPTH = 3
_SUBTREE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class _Mixture:
    """The contribution of each node's path from the root to the probability of a 1 bit.

    `settled` is the weighted sum along the path; `remaining` is the weight left for deeper nodes.
    """

    settled: np.ndarray
    remaining: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the mixtures of the nodes at `indices`."""
        return type(self)(self.settled[indices], self.remaining[indices])


@dataclass(frozen=True)
class _Level:
    """The context-tree nodes at one `depth`.

    A key packs the context bytes, oldest first, then a sentinel 1 bit and the current byte's prefix
    bits. `split` is the log probability of a node's bits under its children, or None at the leaves.
    """

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray | None

    @cached_property
    def own(self) -> np.ndarray:
        """The log probability of each node's bits under the Krichevsky-Trofimov estimator."""
        numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)

    @cached_property
    def weighted(self) -> np.ndarray:
        """The weighted log probability of each node's bits under its whole subtree."""
        return (
            self.own
            if self.split is None
            else np.logaddexp(self.own, self.split) - math.log(2)
        )

    @cached_property
    def parents(self) -> tuple[Self, np.ndarray]:
        """The parent level, which drops the oldest context byte, and each node's parent index."""
        keys, parent_indices = np.unique(
            self.keys & ((1 << 8 * self.depth) - 1), return_inverse=True
        )
        sums = (
            np.bincount(parent_indices, values)
            for values in (self.zeros, self.ones, self.weighted)
        )
        return type(self)(self.depth - 1, keys, *sums), parent_indices

    def mixture(self, top: "_Top | None" = None) -> _Mixture:
        """Mix the estimates from the root to these nodes, reusing those precomputed in `top`."""
        if top is not None and self.depth == top.depth:
            return top.mixture.take(np.searchsorted(top.keys, self.keys))
        if self.depth == 0:
            parent_mixture = _Mixture(np.zeros(len(self.keys)), np.ones(len(self.keys)))
        else:
            parents, parent_indices = self.parents
            parent_mixture = parents.mixture(top).take(parent_indices)
        leaf_posterior = (
            1.0
            if self.split is None
            else np.exp(self.own - math.log(2) - self.weighted)
        )
        weight = parent_mixture.remaining * np.minimum(leaf_posterior, 1.0)
        kt_estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return _Mixture(
            parent_mixture.settled + weight * kt_estimate,
            parent_mixture.remaining - weight,
        )


@dataclass(frozen=True)
class _Top:
    """Precomputed mixtures for the deepest level shared by the subtrees."""

    depth: int
    keys: np.ndarray
    mixture: _Mixture


class _Subtrees:
    """Complete subtrees, built from the `key` and `trained` count of all their n-grams."""

    def __init__(self, ngrams: pa.RecordBatch, depth: int) -> None:
        keys = ngrams["key"].to_numpy()[:, None]
        shifts = np.arange(8, 0, -1)
        decision_keys = (keys & ~0xFF) | (((keys & 0xFF) | 0x100) >> shifts)
        leaf_keys, self._places = np.unique(decision_keys.ravel(), return_inverse=True)
        self._bits = ((keys >> (shifts - 1)) & 1).ravel()
        counts = np.repeat(ngrams["trained"].to_numpy(), 8)
        ones = np.bincount(self._places, counts * self._bits)
        self._leaves = _Level(
            depth, leaf_keys, np.bincount(self._places, counts) - ones, ones, None
        )

    def evidence(self, depth: int) -> Columns:
        """Return the partial counts and log probabilities for the subtrees' parents at `depth`."""
        level = self._leaves
        while level.depth > depth:
            level, _ = level.parents
        return {
            "node": level.keys,
            "zeros": level.zeros,
            "ones": level.ones,
            "split": level.split,
        }

    def log10_probabilities(self, top: _Top) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context."""
        prob_one = self._leaves.mixture(top).settled[self._places]
        return np.log10(
            np.where(self._bits, prob_one, 1 - prob_one).reshape(-1, 8).prod(axis=1)
        )


def context_tree_scores(
    docs: DataFrame,
    is_training: Column,
    depth: int = 5,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each `text` with a model of `depth` context bytes, trained on the `is_training` rows.

    Each text is normalized by lowercasing A-Z, trimming and collapsing ASCII whitespace, and
    appending an end byte. The model is not updated during scoring. The result has `doc_id`, the
    number of `coded_bytes`, their log10 probability as `score`, and `bits_per_byte`.

    Null text is treated as empty and a null `is_training` as false. Without training text, every
    byte costs eight bits. Rows with null ids and duplicate rows are all counted and returned.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 1 and {MAX_DEPTH}")
    extract_keys = partial(_encode_ngrams, depth=depth)
    root_depth = min(depth, _SUBTREE_DEPTH)
    root_key = shiftright("key", 8).bitwiseAND((1 << 8 * root_depth) - 1)
    ngrams = stored(count_keys(docs, is_training, extract_keys)).withColumn(
        "root", root_key
    )
    top_broadcast = docs.sparkSession.sparkContext.broadcast(
        _weight_top_levels(ngrams, depth, root_depth - 1)
    )

    def score_ngrams(batch: pa.RecordBatch) -> Columns:
        scores = _Subtrees(batch, depth).log10_probabilities(top_broadcast.value)
        return {"key": batch["key"], "seen": batch["seen"], "score": scores}

    schema = "key long, seen long, score double"
    ngram_scores = stored(
        map_groups(ngrams, "root", score_ngrams, schema, _SUBTREE_BATCH_BYTES)
    )
    return sum_over_keys(
        docs, extract_keys, ngram_scores, ["score"], broadcast_keys
    ).select(
        "doc_id",
        col("keys").alias("coded_bytes"),
        "score",
        (-col("score") / math.log10(2) / col("keys")).alias("bits_per_byte"),
    )


def _weight_top_levels(ngrams: DataFrame, depth: int, top_depth: int) -> _Top:
    def aggregate_subtrees(batch: pa.RecordBatch) -> Columns:
        return _Subtrees(batch, depth).evidence(top_depth)

    schema = "node long, zeros double, ones double, split double"
    partial_stats = map_groups(
        ngrams, "root", aggregate_subtrees, schema, _SUBTREE_BATCH_BYTES
    )
    nodes = (
        partial_stats.groupBy("node")
        .sum("zeros", "ones", "split")
        .toArrow()
        .sort_by("node")
    )
    level = _Level(top_depth, *(column.to_numpy() for column in nodes.columns))
    return _Top(top_depth, level.keys, level.mixture())


def _encode_ngrams(texts: TextBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its `depth` context bytes into an integer, left-padding with end bytes."""
    raw_texts = texts.slices(texts.offsets[:-1], texts.offsets[1:])
    normalized = [b" ".join(text.lower().split()) + _END for text in raw_texts]
    windows = [
        np.ndarray(len(text), ">i8", 7 * _END + text, strides=(1,))
        for text in normalized
    ]
    ngrams = np.concatenate(windows, dtype=np.int64)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return ngrams, lengths_to_offsets(np.array([len(text) for text in normalized]))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    results = np.array([math.lgamma(value) for value in distinct.tolist()])
    return results[np.searchsorted(distinct, values)]
