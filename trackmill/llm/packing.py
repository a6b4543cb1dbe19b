"""Pack related documents into training sequences using BM25 retrieval.

Documents are partitioned into shards of bounded size, each with its own inverted index. They are
partitioned by *topic*, the MinHash of their words, so the more words two documents share, the more
likely they are to be in the same shard.

Each sequence starts with a seed document and is filled with the seed's highest-scoring unused
neighbours. A document that overflows a sequence continues in the next one and becomes its seed, so
only the last sequence of a shard has any padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, pmod, xxhash64

from trackmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from trackmill.llm.batches import (
    Columns,
    split_batches_by_bytes,
    map_groups,
    sum_counts,
    make_text_udf,
)
from trackmill.llm.texts import PUNCTUATION_TRANSLATION, TextBatch, WordBatch
from trackmill.llm.tokenization import worker_encoder

_TERM_BITS = 18
_TERMS = 1 << _TERM_BITS
_K1, _B = 1.2, 0.75
_COMMON_TERM_FRACTION = 1 / 16

# Bytes of text per batch, small enough for the working arrays to fit in the CPU cache.
_CACHED_BYTES = 1 << 18

# Fixed overhead added to each document's text size, so the shard size also bounds its row count.
_DOCUMENT_BYTES = 256

_RANGE_TYPE = "struct<start: long, size: long>"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)


def _assign_topics(words: WordBatch) -> np.ndarray:
    """Assign each text to a topic bucket using the low bits of its minimum word hash."""
    non_empty = np.flatnonzero(np.diff(words.offsets))
    min_hashes = np.zeros(len(words.folded), np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(words.hashes, words.offsets[non_empty])
    return (min_hashes & (_TERMS - 1)).astype(np.int64)


def _count_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term and frequency of each distinct (text, term), sorted by text."""
    terms = (words.hashes >> (64 - _TERM_BITS)).astype(np.int64)
    doc_term_keys, term_freqs = np.unique(
        offsets_to_segment_ids(words.offsets) << _TERM_BITS | terms, return_counts=True
    )
    return doc_term_keys >> _TERM_BITS, doc_term_keys & (_TERMS - 1), term_freqs


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide statistics shared by all shards, over a fixed number of term and topic buckets.

    `topic_offsets` gives the byte range each topic would occupy if the corpus were sorted by topic.
    """

    idf: np.ndarray
    mean_words: float
    topic_offsets: np.ndarray

    @classmethod
    def of(cls, docs_df: DataFrame) -> Self:
        """Compute the statistics in a single pass over the `text` column."""

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch], counters: np.ndarray
        ) -> None:
            for batch in split_batches_by_bytes(batches, _CACHED_BYTES):
                texts = TextBatch.of(batch["text"])
                words = WordBatch.of(texts, PUNCTUATION_TRANSLATION)
                np.add.at(counters[0], _count_terms(words)[1], 1)
                np.add.at(
                    counters[1], _assign_topics(words), texts.lengths + _DOCUMENT_BYTES
                )
                counters[2, :2] += len(texts), len(words.starts)

        doc_freqs, topic_bytes, totals = sum_counts(
            docs_df.select("text"), accumulate_counts, (3, _TERMS)
        )
        num_docs, num_words = totals[:2]
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(
            idf, max(num_words, 1) / max(num_docs, 1), lengths_to_offsets(topic_bytes)
        )

    def topic_ranges(self, texts: pa.Array) -> pa.StructArray:
        """Return the byte range (`start`, `size`) of each text's topic."""
        topics = _assign_topics(
            WordBatch.of(TextBatch.of(texts), PUNCTUATION_TRANSLATION)
        )
        starts = self.topic_offsets[topics]
        ends = self.topic_offsets[topics + 1]
        return pa.StructArray.from_arrays(
            [starts, np.maximum(ends - starts, 1)], ["start", "size"]
        )


class Bm25Index:
    """An inverted index over one shard, queried with all the terms of one of its documents.

    Posting lists of common terms are stored as dense rows of weights, which are faster to sum.
    """

    def __init__(self, texts: TextBatch, statistics: TermStatistics) -> None:
        doc_indices, terms, term_freqs = _count_terms(
            WordBatch.of(texts, PUNCTUATION_TRANSLATION)
        )
        relative_lengths = (
            np.bincount(doc_indices, term_freqs, len(texts)) / statistics.mean_words
        )
        saturation = term_freqs + (_K1 * (1 - _B + _B * relative_lengths))[doc_indices]
        weights = statistics.idf[terms] * term_freqs * (_K1 + 1) / saturation

        doc_freqs = np.bincount(terms, minlength=_TERMS)
        is_common = doc_freqs > _COMMON_TERM_FRACTION * len(texts)
        self._rows = np.where(is_common, np.cumsum(is_common) - 1, -1)[terms]
        common_postings = np.flatnonzero(self._rows >= 0)
        rare_postings = np.flatnonzero(self._rows < 0)
        self._common = np.zeros((is_common.sum(), len(texts)), np.float32)
        self._common[self._rows[common_postings], doc_indices[common_postings]] = (
            weights[common_postings]
        )

        order = np.sort(terms[rare_postings] << 32 | rare_postings) & 0xFFFFFFFF
        doc_freqs[is_common] = 0
        self._docs = doc_indices[order]
        self._weights = weights[order]
        self._posting_sizes = doc_freqs[terms]
        self._posting_starts = (np.cumsum(doc_freqs) - doc_freqs)[terms]
        self._offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Return the BM25 score of each document in the shard, with document `seed` as the query."""
        query_slice = slice(self._offsets[seed], self._offsets[seed + 1])
        dense_rows = self._rows[query_slice]
        postings = concat_ranges(
            self._posting_starts[query_slice], self._posting_sizes[query_slice]
        )
        scores = self._common[dense_rows[dense_rows >= 0]].sum(axis=0)
        return scores + np.bincount(
            self._docs[postings], self._weights[postings], len(scores)
        )


def order_by_retrieval(
    index: Bm25Index, token_counts: np.ndarray, window: int
) -> list[int]:
    """Return document indices in the order they are packed into consecutive context windows.

    Score ties go to the lowest index. An empty window is seeded with the first unused document.
    """
    is_unused = np.ones(len(token_counts), bool)
    order = []
    window_offset = 0
    while len(order) < len(token_counts):
        unused = np.flatnonzero(is_unused)
        if window_offset == 0:
            selected = unused[:1]
        else:
            ranked = unused[np.argsort(-index.scores(order[-1])[unused], kind="stable")]
            selected = ranked[
                : np.searchsorted(
                    np.cumsum(token_counts[ranked]), window - window_offset
                )
                + 1
            ]
        is_unused[selected] = False
        order.extend(selected.tolist())
        window_offset = (window_offset + token_counts[selected].sum()) % window
    return order


def pack_by_retrieval(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and pack into sequences of `window` tokens.

    Returns one row per document piece: its `doc_id`, its `start` within the document's `doc_tokens`
    tokens, its `length`, its `ids` as little-endian unsigned 32-bit integers, and its `sequence_id`
    and `offset`. `tokenizer_path` points to a vocabulary. The text is shuffled once, into shards of
    about `shard_bytes`; a large topic or group of duplicates is split across shards as needed.
    Retrieval is local to a shard: larger shards give closer neighbours at a higher cost per seed.

    A null or empty text produces only `eos_token_id`. Rows with a null `doc_id` and duplicate rows
    are packed like any other row.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    input_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    broadcast_stats = docs_df.sparkSession.sparkContext.broadcast(
        TermStatistics.of(input_df)
    )
    topic_range_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_stats.value.topic_ranges(texts),
        _RANGE_TYPE,
        _CACHED_BYTES,
    )

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = TextBatch.of(shard["text"])
        token_ids, offsets = worker_encoder(tokenizer_path).ids(texts)
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        order = order_by_retrieval(
            Bm25Index(texts, broadcast_stats.value), np.diff(offsets), window
        )
        return _split_into_pieces(shard, token_ids, offsets, np.array(order), window)

    byte_offset = col("topic.start") + pmod(xxhash64("doc_id"), col("topic.size"))
    with_topic_df = input_df.withColumn("topic", topic_range_udf(col("text")))
    sharded_df = with_topic_df.select(
        "doc_id", "text", floor(byte_offset / shard_bytes).alias("shard")
    )
    return map_groups(sharded_df, "shard", pack_shard, _PIECES_SCHEMA)


def _split_into_pieces(
    shard: pa.RecordBatch,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    order: np.ndarray,
    window: int,
) -> Columns:
    """Concatenate the documents in `order` and split them at context window boundaries."""
    token_stream = np.concatenate(
        [token_ids[offsets[doc_index] : offsets[doc_index + 1]] for doc_index in order]
    )
    token_counts = np.diff(offsets)[order]
    doc_starts = np.cumsum(token_counts) - token_counts
    piece_starts = np.union1d(doc_starts, np.arange(0, len(token_stream), window))
    piece_offsets = np.append(piece_starts, len(token_stream))
    doc_positions = np.searchsorted(doc_starts, piece_starts, "right") - 1
    return {
        "doc_id": shard["doc_id"].take(order[doc_positions]),
        "start": piece_starts - doc_starts[doc_positions],
        "length": np.diff(piece_offsets),
        "ids": TextBatch(
            token_stream.astype("<u4", copy=False).tobytes(), 4 * piece_offsets
        ).to_arrow(),
        "doc_tokens": token_counts[doc_positions],
        "sequence_id": (shard["shard"][0].as_py() << 32) + piece_starts // window,
        "offset": piece_starts % window,
    }
