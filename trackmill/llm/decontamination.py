"""Detect benchmark contamination in training text using SimHash over item-sized windows.

Every window of a document is fingerprinted. Multi-index hashing (Norouzi et al., 2012) retrieves
all item fingerprints within a Hamming radius, and each candidate is verified with exact
weighted-shingle similarity.

Items of similar length share a window size, chosen from a geometric progression. Each item is
indexed by all of its windows of that size, so a verbatim copy always has a window at distance zero.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from trackmill.llm.arrays import lengths_to_offsets, concat_ranges
from trackmill.llm.batches import Columns, select_docs_with_id, map_texts, stored
from trackmill.llm.texts import PUNCTUATION_TRANSLATION, TextBatch, WordBatch

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_GROWTH_FACTOR = 1.25
_WINDOW_BATCH_SIZE = 1 << 16
_COUNTERS_IN_CACHE = 1 << 11
_LEAKS_SCHEMA = "doc_id long, item_id long, similarity double, first_word int"

# Fingerprints use word bigrams, which are less sensitive to edits than longer shingles.
_FEATURE_WORDS = 2

# Latin-1, general and CJK punctuation, treated as word separators like ASCII punctuation.
_OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a document window to a benchmark item.

    A window with the same word count as the item matches if the weighted Jaccard similarity of
    their `shingle_words`-word shingles is at least `similarity`. Each shingle is weighted by its
    byte length times its count, so sequences of short, common words contribute less. Windows are
    only compared if their fingerprints differ in at most `radius` of 64 bits.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 11


class HammingIndex:
    """Index for Hamming radius search over 64-bit fingerprints, split into four 16-bit blocks.

    The radius is divided among the blocks so that, by the pigeonhole principle, any match is within
    the per-block radius in at least one block. Each block's table holds all such variants.

    Each bucket also stores a pivot fingerprint and a bound on the distance from it. By the triangle
    inequality, this prunes most queries without scanning the bucket's entries.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        for block in range(min(_BLOCKS, radius + 1)):
            masks = np.flatnonzero(popcounts <= (radius - block) // _BLOCKS).astype(
                np.uint16
            )
            variants = (_extract_block(fingerprints, block)[:, None] ^ masks).ravel()
            entries = np.argsort(variants, kind="stable") // len(masks)
            offsets = lengths_to_offsets(np.bincount(variants, minlength=_BLOCK_VALUES))

            pivots = np.zeros(_BLOCK_VALUES, np.uint64)
            radii = np.zeros(_BLOCK_VALUES, np.uint8)
            pivots[variants] = repeated = np.repeat(fingerprints, len(masks))
            np.maximum.at(
                radii, variants, np.bitwise_count(repeated ^ pivots[variants]) + radius
            )
            buckets = offsets.astype(np.int32), entries.astype(np.int32)
            self._tables.append((pivots, radii, *buckets))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return all pairs within the radius as two rows: query indices and entry indices.

        The same pair may appear once per block.
        """
        pairs = []
        for block, (pivots, radii, offsets, entries) in enumerate(self._tables):
            buckets = _extract_block(queries, block).astype(np.intp)
            pivot_distances = np.bitwise_count(queries ^ pivots.take(buckets))
            hits = np.flatnonzero(pivot_distances <= radii.take(buckets))
            starts = offsets.take(buckets[hits])
            counts = offsets.take(buckets[hits] + 1) - starts
            query_indices = np.repeat(hits, counts)
            entry_indices = entries.take(concat_ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(entry_indices)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append([query_indices[matches], entry_indices[matches]])
        return np.concatenate(pairs, axis=1)


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS]


class SlidingSimHash:
    """Sliding-window SimHash over a sequence of hashes, for window sizes up to `max_size`."""

    def __init__(self, hashes: np.ndarray, max_size: int) -> None:
        # Several bit counters are packed into each machine word. Carries between them cancel out
        # when a window's prefix sums are subtracted.
        self._counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8))
        packed = bits.astype(self._counter, copy=False).view(np.uint64)
        self._totals = np.cumsum(packed.reshape(len(hashes) + 1, -1), axis=0)

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of length `size`, ordered by start position."""
        end_sums = self._totals[size:]
        start_sums = self._totals[:-size]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for start in range(0, len(end_sums), _COUNTERS_IN_CACHE):
            chunk = slice(start, start + _COUNTERS_IN_CACHE)
            counts = (end_sums[chunk] - start_sums[chunk]).view(self._counter)
            fingerprints[chunk] = np.packbits(counts > size // 2).view(np.uint64)
        return fingerprints


def window_size(num_features: int) -> int:
    """Return the largest size in the geometric progression that is at most `num_features`.

    Sizes are odd to avoid ties in the per-bit majority vote.
    """
    size = 1
    while (
        next_size := max(size + 2, int(size * _WINDOW_GROWTH_FACTOR) | 1)
    ) <= num_features:
        size = next_size
    return size


@dataclass(frozen=True)
class _ShingledTexts:
    """Word bigram hashes and weighted shingles for a batch of texts."""

    offsets: np.ndarray
    features: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        words = WordBatch.of(TextBatch.of(normalized), PUNCTUATION_TRANSLATION)
        cumulative_bytes = lengths_to_offsets(words.ends - words.starts)
        weights = cumulative_bytes[shingle_words:] - cumulative_bytes[:-shingle_words]
        features = words.shingles(_FEATURE_WORDS)
        shingles = words.shingles(shingle_words)
        return cls(words.offsets, features, shingles, weights)

    def bag(self, start: int, stop: int) -> Counter:
        """Return the total weight of each shingle starting in the word range `[start, stop)`."""
        totals = Counter()
        span = slice(start, max(start, stop))
        for shingle, weight in zip(
            self.shingles[span].tolist(), self.weights[span].tolist()
        ):
            totals[shingle] += weight
        return totals


class _ItemIndex:
    """One shard of the benchmark, with a Hamming index for each window size."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._rule = rule
        self._items = _ShingledTexts.of(
            items["text"].combine_chunks(), rule.shingle_words
        )
        lengths = np.diff(self._items.offsets)
        eligible = np.flatnonzero(lengths >= max(rule.shingle_words, _FEATURE_WORDS))
        feature_counts = lengths[eligible] - _FEATURE_WORDS + 1
        sizes = np.array(
            [window_size(count) for count in feature_counts.tolist()], np.int64
        )
        self._max_size = int(sizes.max(initial=1))

        simhash = SlidingSimHash(self._items.features, self._max_size)
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            group = eligible[sizes == size]
            counts = feature_counts[sizes == size] - size + 1
            starts = concat_ranges(self._items.offsets[group], counts)
            item_indices = np.repeat(group, counts)
            index = HammingIndex(simhash.fingerprints(size)[starts], rule.radius)
            self._by_size[size] = (
                index,
                item_indices,
                starts - self._items.offsets[item_indices],
            )

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the most similar window for each document-item pair that meets the threshold."""
        docs = _ShingledTexts.of(batch["text"], self._rule.shingle_words)
        best_matches = {}
        for candidates in self._candidates(docs):
            for doc, item, start in candidates.tolist():
                similarity = self._similarity(docs, doc, item, start)
                sort_key = (similarity, docs.offsets[doc] - start)
                if similarity >= self._rule.similarity:
                    best_matches[doc, item] = max(
                        sort_key, best_matches.get((doc, item), sort_key)
                    )
        doc_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "similarity": [similarity for similarity, _ in best_matches.values()],
            "first_word": [
                -negated_start for _, negated_start in best_matches.values()
            ],
        }

    def _candidates(self, docs: _ShingledTexts) -> Iterator[np.ndarray]:
        """Yield batches of distinct (document index, item index, start word) candidates."""
        item_lengths = np.diff(self._items.offsets)
        for offset in range(
            0, len(docs.features) if self._by_size else 0, _WINDOW_BATCH_SIZE
        ):
            features = docs.features[
                offset : offset + _WINDOW_BATCH_SIZE + self._max_size - 1
            ]
            simhash = SlidingSimHash(features, self._max_size)
            hits = []
            for size, (index, item_indices, window_offsets) in self._by_size.items():
                windows, entries = index.search(
                    simhash.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                )
                midpoints = offset + windows + size // 2
                hits.append(
                    [
                        midpoints,
                        item_indices[entries],
                        offset + windows - window_offsets[entries],
                    ]
                )
            midpoints, item_indices, starts = np.concatenate(hits, axis=1)
            doc_indices = np.searchsorted(docs.offsets, midpoints, side="right") - 1
            starts = np.minimum(
                starts, docs.offsets[doc_indices + 1] - item_lengths[item_indices]
            )
            starts = np.maximum(starts, docs.offsets[doc_indices])
            yield np.unique(
                np.column_stack([doc_indices, item_indices, starts]), axis=0
            )

    def _similarity(
        self, docs: _ShingledTexts, doc: int, item: int, start: int
    ) -> float:
        item_start, item_end = self._items.offsets[item : item + 2]
        tail_words = self._rule.shingle_words - 1
        item_bag = self._items.bag(item_start, item_end - tail_words)
        window_bag = docs.bag(
            start,
            min(start + item_end - item_start, docs.offsets[doc + 1]) - tail_words,
        )
        intersection = (item_bag & window_bag).total()
        return intersection / (item_bag.total() + window_bag.total() - intersection)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Return a (`doc_id`, `item_id`) row for each `benchmark` item whose `text` is in a document.

    `similarity` is the score of the best window and `first_word` is its zero-based start. Ties go
    to the earliest window. Case and punctuation are ignored. The benchmark is broadcast in shards
    of about `shard_bytes`, each requiring one pass over the documents and no shuffle.

    Null texts are treated as empty, and items with fewer words than a shingle never match.
    Documents with a null id are dropped, but items may have a null id. Duplicate documents each
    produce their own rows, while duplicate items are deduplicated.
    """
    spark = docs.sparkSession
    text = make_valid_utf8(col("text").cast("string"))
    texts = select_docs_with_id(docs).withColumn("text", text)
    items = benchmark.select(col("item_id").cast("long"), text.alias("text"))
    items = items.filter(text.isNotNull()).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    shard_results = []
    for shard in range(num_shards):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(_ItemIndex(table, rule))
        shard_results.append(
            stored(map_texts(texts, partial(_search, index), _LEAKS_SCHEMA))
        )
        index.unpersist()
    return reduce(DataFrame.union, shard_results)


def _search(index: Broadcast, batch: pa.RecordBatch) -> Columns:
    return index.value.leaks(batch)
