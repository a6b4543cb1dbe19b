"""Near-duplicate passage removal using the compact windows of Peng et al. (2023).

Hash a text's word shingles and build the Cartesian tree of the hashes. All subsequences that lie
within a node's range and contain its centre have the same min-hash, so one *compact window*
represents all of them. An interval join of the windows of several hash functions gives the ranges
of passages that share all these min-hashes. Such a range is a candidate if an earlier document has
the same min-hashes, and its passages are then verified against the words of that document.

Most duplicates match the first document with these min-hashes, which keeps their cost linear. That
document may contain only part of a passage, or an older version of it. Passages that fail
verification are therefore matched against all other sources by their rarest shingles, in rounds,
until each is verified or has no sources left.

In a new combination of common lines, even the rarest shingle has many sources. A *probe* therefore
pairs it with a second shingle of the passage and is keyed by their *anchors*, the chunks of text in
which they first occur. It matches only sources that have shingles of both anchors close together.

Near duplicates of one text match each other's probes, so passages are not joined directly with
sources. Both sides are partitioned into *tiles* of bounded size, within which each excerpt is read
once and identical sources are deduplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from trackmill.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from trackmill.llm.batches import (
    Columns,
    split_batches_by_bytes,
    select_docs_with_id,
    map_groups,
    map_partitions,
    map_texts,
    stored,
)
from trackmill.llm.occurrences import repeated_keys
from trackmill.llm.overlaps import ShingleIndex, has_min_overlap
from trackmill.llm.spans import remove_spans
from trackmill.llm.texts import TextBatch, WordBatch, to_list_array
from trackmill.operators.joins import JoinSalter, lookup_join
from trackmill.sources.scratch import measure

_TEXT = ["doc_id", "origin"]
_SOURCE = ["first_doc_id", "first_origin"]
# The text digest distinguishes segments of different rows with the same id.
_SEGMENT_COLUMNS = [*_TEXT, "digest"]
_EXCERPT_BYTES = 4096
_ANCHOR_BYTES = 1024
_VERIFY_BATCH_BYTES = 1 << 19
_PASSAGE_BATCH_SIZE = 1 << 12
_KEY_BATCH_SIZE = 1 << 18

# Approximate rows per block. A tile pairs a block of a key's sources with a block of its queries.
_BLOCK_ROWS = 512

# Each round covers this many times as many blocks, or more if the pair count stays small.
_ROUND_GROWTH = 8
_FEW_PAIRS = 1 << 16

# An anchor has 64 cells. `cells` is a bitmask of the cells in which a set of shingles first occur.
_CELL_BYTES = _ANCHOR_BYTES // 64
_PROBES_TYPE = "array<struct<start: int, end: int, step: int>>"
_MATCH_SCHEMA = "doc_id long, start int, end int, source_id long"
_SEGMENT_INDEX_SCHEMA = (
    "doc_id long, origin int, digest int, text binary,"
    " runs array<struct<first: int, last: int, home: long, cells: long>>,"
    f" asking array<struct<key: long, cells: long, start: int, end: int, probes: {_PROBES_TYPE}>>"
)

# Break hash ties by a scrambled position, which keeps the tree of a periodic text shallow.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_INVERSE_HASH_MULTIPLIER = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


@dataclass(frozen=True)
class PassageRule:
    """Similarity threshold and LSH settings for near-duplicate passage detection.

    A passage has `passage_words` words. Two are near duplicates if the multiset Jaccard similarity
    of their shingles of `shingle_words` words is at least `similarity`. They become candidates if
    they share all `band_hashes` min-hashes in any of the `bands`. The defaults find all identical
    passages and 98% of those at the threshold, or more if neighbouring passages also match.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.passage_words and 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a shingle must fit in a passage, and similarity must lie in (0, 1]"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles shared by two near-duplicate passages."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Return the Cartesian tree nodes spanning at least `width` hashes, for ascending ranges.

    The result has the rows `left`, `centre` and exclusive `right`, ordered by centre. The trees of
    all ranges are built together, top-down, one level at a time.
    """
    keys = np.zeros(len(hashes) + 1, np.uint64)
    keys[:-1] = (hashes >> 32 << 32) | (
        np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    bounds = np.column_stack([lefts, rights])
    levels = [np.empty((3, 0), np.int64)]
    while len(bounds := bounds.compress(bounds[:, 1] - bounds[:, 0] >= width, axis=0)):
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        centres = (min_keys.astype(np.uint32) * _INVERSE_HASH_MULTIPLIER).astype(
            np.int64
        )
        levels.append(np.array([bounds[:, 0], centres, bounds[:, 1]]))
        bounds = np.column_stack(
            [bounds[:, 0], centres, centres + 1, bounds[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return nodes.take(np.argsort(nodes[1]), axis=1)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), carry: Column | None = None
) -> DataFrame:
    """Remove each passage that has a near duplicate in a document with a smaller `doc_id`.

    The result has `doc_id`, the `kept` text, the maximal `removed` spans as UTF-8 offsets into
    `text`, the sorted `source_ids` that they were verified against, and `carry` as `carried`.
    Words are split on ASCII whitespace, with A-Z lower-cased. A removed passage starts and ends
    with a shingle of its source, so the text around a duplicate is preserved.

    Null text is treated as empty. Texts shorter than a passage and repeats within one document are
    left unchanged. Rows without an id are dropped. Rows that share an id count as one document:
    they are not matched against each other, and byte ranges found in any are removed from all.
    """
    rows = (
        select_docs_with_id(docs)
        if carry is None
        else select_docs_with_id(docs, carry.alias("carried"))
    )
    texts = rows.select("doc_id", lit(0).alias("origin"), col("text").cast("binary"))
    # A word takes about six bytes, and each hash function has two windows per passage width.
    keys_per_byte = rule.bands * rule.band_hashes * 2 / (rule.width + 1) / 6
    extract_keys = partial(_minhash_keys, rule=rule)
    collisions = repeated_keys(
        texts, extract_keys, ("origin", "start", "end"), keys_per_byte
    )
    results = _match(collisions, texts, rule)
    is_verified = col("source_id").isNotNull()

    # If a key occurs only twice, its only pair has already been compared.
    frequent_keys = collisions.filter(col("occurrences") > 2)
    segments = _build_segments(texts, frequent_keys, results.filter(~is_verified))
    spans = reduce(
        DataFrame.union,
        _match_unverified_passages(segments, rule),
        results.filter(is_verified),
    )

    source_ids = sort_array(collect_set("source_id")).alias("source_ids")
    return remove_spans(rows, spans, source_ids).select(
        "doc_id",
        col("kept").cast("string"),
        "removed",
        coalesce("source_ids", array().cast("array<long>")).alias("source_ids"),
        *rows.drop("doc_id", "text").columns,
    )


def _match(pairs: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Verify `pairs` of ranges in `texts`, where each text starts at byte `origin` of a `doc_id`.

    Each output row is a document range from `start` to `end`, with the `source_id` that its
    passages were verified against, or null if verification failed.
    """
    excerpts = stored(_with_source_text(_candidates(pairs), texts))
    candidates = collect_list(struct("start", "end", "source_id", "source")).alias(
        "candidates"
    )
    joined = texts.join(excerpts.groupBy(*_TEXT).agg(candidates).hint("merge"), _TEXT)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            sources = batch["candidates"].flatten().field("source")
            row_ids = pc.list_parent_indices(batch["candidates"]).to_numpy()
            np.add.at(row_bytes, row_ids, pc.binary_length(sources).to_numpy())
            for chunk in balanced_slices(row_bytes, _VERIFY_BATCH_BYTES):
                yield _verify_candidates(batch[chunk], rule)

    return stored(map_partitions(joined, verify_partition, _MATCH_SCHEMA))


def _candidates(pairs: DataFrame) -> DataFrame:
    """Select the pairs whose `first_` range is in an earlier document, and merge nearby pairs."""
    buckets = (floor(col(name) / _EXCERPT_BYTES) for name in ("start", "first_start"))
    bound_aggs = {
        "start": F.min,
        "end": F.max,
        "first_start": F.min,
        "first_end": F.max,
    }
    return stored(
        pairs.filter(col("first_doc_id") < col("doc_id"))
        .groupBy(*_TEXT, *_SOURCE, *buckets)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in bound_aggs.items()))
        .select(*_TEXT, *_SOURCE, *bound_aggs)
    )


def _build_segments(
    texts: DataFrame, source_ranges: DataFrame, failed: DataFrame
) -> DataFrame:
    """Merge `source_ranges` into segments, each with its `text` and overlapping `failed` ranges.

    Segments with no failed ranges serve only as sources, so they are deduplicated by text, keeping
    the earliest.
    """
    bounds = collect_list(struct("start", "end"))
    source_ranges = (
        source_ranges.repartition("doc_id").groupBy("doc_id").agg(bounds.alias("held"))
    )
    with_ranges = texts.join(source_ranges.hint("merge"), "doc_id")
    segments = map_texts(
        with_ranges, _merge_source_ranges, "doc_id long, origin int, text binary"
    )
    joined = segments.join(
        failed.groupBy("doc_id").agg(bounds.alias("failed")), "doc_id", "left"
    )
    start = col("origin")
    end = col("origin") + octet_length("text")
    overlapping = F.filter(
        "failed", lambda span: (span["start"] < end) & (span["end"] > start)
    )
    return stored(
        joined.withColumn("failed", overlapping)
        .groupBy("text", when(size("failed") > 0, struct(*_TEXT)))
        .agg(F.min(struct(*_TEXT, "failed")).alias("earliest"))
        .select("earliest.*", "text")
    )


def _merge_source_ranges(batch: pa.RecordBatch) -> Columns:
    texts = TextBatch.of(batch["text"])
    starts, ends = _get_absolute_ranges(batch, "held", texts)
    # Use inclusive ends so that segments of adjacent texts do not merge.
    starts, lasts = merge_intervals(starts[starts < ends], ends[starts < ends] - 1)
    row_ids = texts.owners(starts)
    return {
        "doc_id": batch["doc_id"].take(row_ids),
        "origin": starts - texts.offsets[row_ids],
        "text": texts.slices(starts, lasts + 1),
    }


def _get_absolute_ranges(
    batch: pa.RecordBatch, name: str, texts: TextBatch
) -> list[np.ndarray]:
    """Return the starts and ends of the ranges in a list column, as offsets into `texts`."""
    row_ids = pc.list_parent_indices(batch[name]).to_numpy()
    spans = batch[name].flatten()
    low = texts.offsets[row_ids]
    high = texts.offsets[row_ids + 1]
    shifts = low - batch["origin"].to_numpy()[row_ids]
    return [
        np.clip(spans.field(bound).to_numpy() + shifts, low, high)
        for bound in ("start", "end")
    ]


def _match_unverified_passages(
    segments: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Return the ranges of failed passages that match any segment of an earlier document."""
    hashed = segments.withColumn("digest", F.hash("text"))
    fields = ("origin", "digest", "start")
    shingles = repeated_keys(
        hashed.drop("failed"), partial(_shingle_keys, rule=rule), fields, 1 / 6
    )
    # The rows are unordered, so partial aggregation before the shuffle would save nothing.
    by_segment = shingles.repartition(*_SEGMENT_COLUMNS).groupBy(*_SEGMENT_COLUMNS)
    mark = struct("start", "first_doc_id", "first_start", "occurrences")
    with_marks = hashed.join(
        by_segment.agg(collect_list(mark).alias("marks")).hint("merge"),
        _SEGMENT_COLUMNS,
    )
    indexed = stored(
        map_texts(
            with_marks,
            partial(_index_segments, rule=rule),
            _SEGMENT_INDEX_SCHEMA,
            _VERIFY_BATCH_BYTES,
        )
    )

    def extract_source_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _VERIFY_BATCH_BYTES):
            yield from _generate_source_keys(batch, rule)

    schema = (
        "key long, cells long, doc_id long, origin int, digest int, start int, end int"
    )
    source_keys = stored(
        map_partitions(indexed.drop("asking"), extract_source_keys, schema)
    )
    queries = indexed.select(*_SEGMENT_COLUMNS, inline("asking"))
    return _match_in_rounds(
        queries, source_keys, indexed.select(*_SEGMENT_COLUMNS, "text"), rule
    )


def _get_mark_indices(
    batch: pa.RecordBatch, words: WordBatch, rule: PassageRule
) -> np.ndarray:
    """Return the index of each word's shingle in the batch's `marks`, or -1 if absent."""
    row_ids = pc.list_parent_indices(batch["marks"]).to_numpy()
    shifts = words.folded.offsets[:-1] - batch["origin"].to_numpy()
    starts = batch["marks"].flatten().field("start").to_numpy() + shifts[row_ids]
    mark_indices = np.full(len(words.starts), -1)
    mark_indices[np.searchsorted(words.starts, starts)] = np.arange(len(starts))
    positions, first_positions = _find_first_occurrences(words, rule)
    mark_indices[positions] = mark_indices[first_positions]
    return mark_indices


def _index_segments(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return each segment with its `runs` of same-anchor shingles and query excerpts (`asking`)."""
    words = WordBatch.of(TextBatch.of(batch["text"]))
    marks = batch["marks"].flatten()
    mark_indices = _get_mark_indices(batch, words, rule)
    row_ids = offsets_to_segment_ids(words.offsets)
    first_ids, first_starts, source_counts = (
        marks.field(name).to_numpy()[mark_indices]
        for name in ("first_doc_id", "first_start", "occurrences")
    )
    anchors = _hash_pairs(first_ids, first_starts // _ANCHOR_BYTES)
    is_repeated = mark_indices >= 0
    cells = np.int64(1) << (first_starts % _ANCHOR_BYTES // _CELL_BYTES)
    source_counts *= is_repeated & (first_ids < batch["doc_id"].to_numpy()[row_ids])

    excerpt_ids = (words.starts - words.folded.offsets[row_ids]) // _EXCERPT_BYTES
    bounds = run_offsets(row_ids, anchors, is_repeated, excerpt_ids)
    firsts, lasts = (
        bound[is_repeated[bounds[:-1]]] for bound in (bounds[:-1], bounds[1:] - 1)
    )
    row_starts = words.offsets[row_ids[firsts]]
    run_masks = np.bitwise_or.reduceat(cells * is_repeated, firsts)
    runs = _to_struct_array(
        first=firsts - row_starts,
        last=lasts - row_starts,
        home=anchors[firsts],
        cells=run_masks,
    )

    passages = _find_candidate_passages(batch, words, source_counts, rule)
    chunks = np.array_split(passages, len(passages) // _PASSAGE_BATCH_SIZE + 1)
    rarest, partners = np.hstack(
        [_choose_probes(chunk, source_counts, anchors, rule) for chunk in chunks]
    )
    has_source = source_counts[rarest] > 0
    passages = np.repeat(passages, has_source.sum(axis=1))
    rarest = rarest[has_source]
    keys = _hash_pairs(anchors[rarest], anchors[partners[has_source]])
    spans = _locate_word_ranges(
        batch, words, passages, passages + rule.passage_words - 1
    )
    probes = _to_struct_array(
        start=spans["start"], end=spans["end"], step=rarest - passages
    )
    return {
        **{name: batch[name] for name in (*_SEGMENT_COLUMNS, "text")},
        "runs": to_list_array(np.searchsorted(firsts, words.offsets), runs),
        "asking": _group_probes_by_key(
            np.searchsorted(passages, words.offsets), probes, keys, cells[rarest]
        ),
    }


def _group_probes_by_key(
    offsets: np.ndarray, probes: pa.StructArray, keys: np.ndarray, cells: np.ndarray
) -> pa.ListArray:
    """Group the ascending `probes` of each segment into query excerpts with one `key` each."""
    starts, ends = (probes.field(bound).to_numpy() for bound in ("start", "end"))
    excerpt_ids = offsets_to_segment_ids(
        run_offsets(offsets_to_segment_ids(offsets), starts // _EXCERPT_BYTES)
    )
    order = np.lexsort([keys, excerpt_ids])
    group_offsets = run_offsets(keys[order], excerpt_ids)
    queries = _to_struct_array(
        key=keys[order[group_offsets[:-1]]],
        cells=np.bitwise_or.reduceat(cells[order], group_offsets[:-1]),
        start=starts[order[group_offsets[:-1]]],
        end=ends[order[group_offsets[1:] - 1]],
        probes=to_list_array(group_offsets, probes.take(order)),
    )
    return to_list_array(np.searchsorted(group_offsets, offsets), queries)


def _find_candidate_passages(
    batch: pa.RecordBatch,
    words: WordBatch,
    source_counts: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the first word index of failed passages with enough shingles in earlier documents."""
    passages = _passage_starts(words, rule)
    shared_cumsum = lengths_to_offsets(source_counts > 0)
    failed_starts, failed_ends = merge_intervals(
        *_get_absolute_ranges(batch, "failed", words.folded)
    )
    range_indices = np.searchsorted(failed_starts, words.starts[passages], "right")
    return passages[
        (
            words.ends[passages + rule.passage_words - 1]
            <= np.append(0, failed_ends)[range_indices]
        )
        & (source_counts[passages] > 0)
        & (source_counts[passages + rule.width - 1] > 0)
        & (
            shared_cumsum[passages + rule.width] - shared_cumsum[passages]
            >= rule.min_shared
        )
    ]


def _choose_probes(
    passages: np.ndarray,
    source_counts: np.ndarray,
    anchors: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the positions of each passage's rarest shingles and of their partner shingles.

    The pairs are disjoint, and there is one more pair than the number of shingles a near duplicate
    may lack, so every near duplicate contains a complete pair. A partner is the farthest shingle
    with a different anchor, falling back to the shingle itself. Shingles that occur in no earlier
    document rank as the rarest and get no partner.
    """
    steps = np.arange(rule.width)
    counts, anchors = (
        values[passages[:, None] + steps] for values in (source_counts, anchors)
    )
    rarest = np.argsort(counts, kind="stable")[:, : rule.width - rule.min_shared + 1]
    partners, is_available = rarest.copy(), counts > 0
    np.put_along_axis(is_available, rarest, False, axis=1)
    for probe, partner in zip(rarest.T, partners.T):
        rows = np.flatnonzero(source_counts[passages + probe])
        is_eligible = is_available[rows] & (
            anchors[rows] != anchors[rows, probe[rows], None]
        )
        farthest = (np.abs(steps - probe[rows, None]) * is_eligible).argmax(axis=1)
        rows, farthest = (
            values[is_eligible.any(axis=1)] for values in (rows, farthest)
        )
        partner[rows], is_available[rows, farthest] = farthest, False
    return passages[:, None] + np.array([rarest, partners])


def _generate_source_keys(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[Columns]:
    """Pair each run's anchor with nearby anchors, emitting each join `key` once per excerpt."""
    words = WordBatch.of(TextBatch.of(batch["text"]))
    runs = batch["runs"].flatten()
    digests = batch["digest"].to_numpy()
    anchors, cells = (runs.field(name).to_numpy() for name in ("home", "cells"))
    row_starts = words.offsets[pc.list_parent_indices(batch["runs"]).to_numpy()]
    firsts, lasts = (
        runs.field(bound).to_numpy() + row_starts for bound in ("first", "last")
    )

    def shift_clipped(positions: np.ndarray, distance: int) -> np.ndarray:
        row_ids = words.owners(positions)
        return np.clip(
            positions + distance, words.offsets[row_ids], words.offsets[row_ids + 1] - 1
        )

    first_neighbours = np.searchsorted(lasts, shift_clipped(firsts, 1 - rule.width))
    counts = (
        np.searchsorted(firsts, shift_clipped(lasts, rule.width - 1), "right")
        - first_neighbours
    )
    starts = _locate_word_ranges(batch, words, firsts, firsts)["start"]
    bounds = run_offsets(words.owners(firsts), starts // _EXCERPT_BYTES)
    excerpt_ids = offsets_to_segment_ids(bounds)
    padding = 2 * rule.width - rule.min_shared - 1
    for chunk in balanced_slices(
        np.diff(lengths_to_offsets(counts)[bounds]), _KEY_BATCH_SIZE
    ):
        run_ids = np.arange(bounds[chunk.start], bounds[chunk.stop])
        run_ids, neighbours = np.repeat(run_ids, counts[run_ids]), concat_ranges(
            first_neighbours[run_ids], counts[run_ids]
        )
        keys = _hash_pairs(anchors[run_ids], anchors[neighbours])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run_ids = run_ids[order]
        neighbours = neighbours[order]
        group_offsets = run_offsets(keys, excerpt_ids[run_ids])
        heads = group_offsets[:-1]
        tails = group_offsets[1:] - 1
        low = np.maximum(
            firsts[run_ids[heads]], firsts[neighbours[heads]] - rule.width + 1
        )
        high = np.minimum(
            lasts[run_ids[tails]], lasts[neighbours[tails]] + rule.width - 1
        )
        low = shift_clipped(low, -padding)
        high = shift_clipped(high, rule.shingle_words - 1 + padding)
        yield {
            "key": keys[heads],
            "cells": np.bitwise_or.reduceat(cells[run_ids], heads),
            "digest": digests[words.owners(low)],
            **_locate_word_ranges(batch, words, low, high),
        }


def _match_in_rounds(
    asking: DataFrame, source_keys: DataFrame, segments: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Verify the query passages in `asking` against all earlier sources matching their `probes`.

    Each round covers more source blocks. Verified passages are excluded from later rounds, so a
    large cluster of near duplicates does not generate every tile.
    """
    query_stats = F.max("doc_id").alias("latest"), bit_or("cells").alias("wanted")
    sources = lookup_join(
        source_keys,
        measure(asking.groupBy("key").agg(*query_stats), stored),
        ["key"],
        "inner",
    )
    sources = sources.filter("doc_id < latest AND (cells & wanted) != 0")
    sources = stored(sources.drop("cells", "latest", "wanted"))

    source_stats = _block_count().alias("blocks"), F.min("doc_id").alias("earliest")
    asking = lookup_join(
        asking,
        measure(sources.groupBy("key").agg(*source_stats), stored),
        ["key"],
        "inner",
    )
    asking = _extract_excerpts(
        asking.filter("earliest < doc_id"), segments, "blocks", "probes"
    )
    pending, start_block = measure(asking, stored), 0
    while pending.rows:
        end_block = max(
            _ROUND_GROWTH * start_block, _FEW_PAIRS // (_BLOCK_ROWS * pending.rows), 1
        )
        lane_counts = pending.frame.groupBy("key", "blocks").agg(
            _block_count().alias("lanes")
        )
        tile_dims = measure(lane_counts, stored)

        blocks = sequence(lit(start_block), least("blocks", lit(end_block)) - 1)
        queries = lookup_join(pending.frame.drop("blocks"), tile_dims, ["key"], "inner")
        queries = queries.withColumn("lane", pmod(xxhash64(*_TEXT), "lanes"))
        queries = queries.withColumn("block", explode(blocks))
        candidates = lookup_join(sources, tile_dims, ["key"], "inner")
        candidates = candidates.withColumn(
            "block", pmod(xxhash64("doc_id", "start"), "blocks")
        )
        candidates = candidates.filter(col("block").between(start_block, end_block - 1))
        candidates = _extract_excerpts(candidates, segments, "block", "lanes")
        candidates = candidates.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        spans = _match_tiles(
            _assign_tiles(queries, "probes"), _assign_tiles(candidates), rule
        )
        yield spans

        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("cuts")
        )
        is_covered = (
            "exists(cuts, cut -> own.start >= cut.start AND own.end <= cut.end)"
        )
        remaining = pending.frame.filter(col("blocks") > end_block)
        remaining = remaining.join(spans_by_doc.hint("merge"), "doc_id", "left")
        remaining = remaining.withColumn(
            "probes", expr(f"filter(probes, own -> {is_covered} IS NOT TRUE)")
        )
        pending = measure(remaining.filter(size("probes") > 0).drop("cuts"), stored)
        start_block = end_block


def _block_count() -> Column:
    """Return the number of blocks needed for the rows of a group."""
    return ceil(count("*") / _BLOCK_ROWS)


def _extract_excerpts(
    ranges: DataFrame, segments: DataFrame, *columns: str
) -> DataFrame:
    """Extract each range's `text` from `segments`, with `key`, `columns` and start as `origin`."""
    start = col("start")
    text = substring("text", start - col("origin") + 1, col("end") - start)
    joined = segments.join(ranges.hint("merge"), _SEGMENT_COLUMNS)
    return joined.select(
        "key", "doc_id", start.alias("origin"), text.alias("text"), *columns
    )


def _assign_tiles(excerpts: DataFrame, *columns: str) -> DataFrame:
    """Assign a `tile` id by hashing the key, source bucket (`block`) and query bucket (`lane`)."""
    tile = xxhash64("key", "block", "lane").alias("tile")
    return excerpts.select(tile, *_TEXT, "text", *columns)


def _match_tiles(
    queries: DataFrame, sources: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ranges of passages in `queries` that match `sources` in the same `tile`."""
    rows = queries.unionByName(sources, allowMissingColumns=True)
    search = partial(_search_tiles, rule=rule)
    return stored(
        map_groups(rows, "tile", search, _MATCH_SCHEMA, _VERIFY_BATCH_BYTES, "text")
    )


def _search_tiles(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the runs of verified passages in complete tiles. Rows without `probes` are sources."""
    # Sort so that the first matching source does not depend on the input row order.
    batch = batch.sort_by([(name, "ascending") for name in ("tile", *_TEXT, "text")])
    words = WordBatch.of(TextBatch.of(batch["text"]))
    doc_ids = batch["doc_id"].to_numpy()
    counts = np.maximum(np.diff(words.offsets) - rule.shingle_words + 1, 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    tiles = np.repeat(batch["tile"].to_numpy(), counts)
    shingles = _hash_pairs(tiles, words.shingles(rule.shingle_words)[positions])
    index = ShingleIndex(shingles, counts, doc_ids, rule.width, rule.min_shared)

    starts, _ = _get_absolute_ranges(batch, "probes", words.folded)
    passages = np.searchsorted(words.starts[positions], starts)
    probes = passages + batch["probes"].flatten().field("step").to_numpy()
    is_source = batch["probes"].is_null().to_numpy(zero_copy_only=False)
    sources = index.sources(passages, probes, is_source)

    verified = positions[sources >= 0]
    source_ids = doc_ids[sources[sources >= 0]]
    runs = run_offsets(
        verified - np.arange(len(verified)), words.owners(verified), source_ids
    )
    firsts = verified[runs[:-1]]
    lasts = verified[runs[1:] - 1] + rule.passage_words - 1
    return {
        **_locate_word_ranges(batch, words, firsts, lasts),
        "source_id": source_ids[runs[:-1]],
    }


def _minhash_keys(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return each band's min-hashes as a `key`, with the byte range of the passages sharing it."""
    words = WordBatch.of(TextBatch.of(batch["text"]))
    shingles = words.shingles(rule.shingle_words)
    seeds = mix64(np.arange(1, rule.bands * rule.band_hashes + 1, dtype=np.uint64))
    band_results = [
        _compute_band_hashes(words, shingles, band, rule)
        for band in seeds.reshape(rule.bands, -1)
    ]
    keys, firsts, lasts = map(np.concatenate, zip(*band_results))
    return {
        "key": keys,
        **_locate_word_ranges(batch, words, firsts, lasts + rule.passage_words - 1),
    }


def _content_keys(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return each passage's content hash as a `key`, with its byte range."""
    words = WordBatch.of(TextBatch.of(batch["text"]))
    passages = _passage_starts(words, rule)
    keys = words.shingles(rule.passage_words)[passages]
    return {
        "key": keys,
        **_locate_word_ranges(
            batch, words, passages, passages + rule.passage_words - 1
        ),
    }


def _shingle_keys(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return each distinct shingle of a segment as a `key`, with its first position."""
    words = WordBatch.of(TextBatch.of(batch["text"]))
    positions, first_positions = _find_first_occurrences(words, rule)
    positions = positions[positions == first_positions]
    return {
        **_locate_word_ranges(batch, words, positions, positions),
        "key": words.shingles(rule.shingle_words)[positions],
        "digest": batch["digest"].to_numpy()[words.owners(positions)],
    }


def _find_first_occurrences(
    words: WordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index of every shingle and of its first occurrence in the same text."""
    counts = np.maximum(np.diff(words.offsets) - rule.shingle_words + 1, 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    keys = _hash_pairs(
        offsets_to_segment_ids(lengths_to_offsets(counts)),
        words.shingles(rule.shingle_words)[positions],
    )
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return positions, positions[first_indices[inverse]]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each pair of integers."""
    return (
        mix64(left.astype(np.uint64)) + right.astype(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _locate_word_ranges(
    batch: pa.RecordBatch, words: WordBatch, firsts: np.ndarray, lasts: np.ndarray
) -> Columns:
    """Map the word ranges `firsts` to `lasts` to `doc_id`, `origin` and document byte offsets."""
    row_ids = words.owners(firsts)
    origins = batch["origin"].to_numpy()[row_ids]
    shifts = origins - words.folded.offsets[row_ids]
    return {
        "doc_id": batch["doc_id"].to_numpy()[row_ids],
        "origin": origins,
        "start": words.starts[firsts] + shifts,
        "end": words.ends[lasts] + shifts,
    }


def _passage_starts(words: WordBatch, rule: PassageRule) -> np.ndarray:
    """Return the first word index of every passage."""
    counts = np.maximum(np.diff(words.offsets) - rule.passage_words + 1, 0)
    return concat_ranges(words.offsets[:-1], counts)


def _compute_band_hashes(
    words: WordBatch, shingles: np.ndarray, seeds: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the compact windows of several hash functions on the passage starts that they cover.

    Returns each intersection's combined min-hashes, and its first and last passage start.
    """
    lefts = words.offsets[:-1]
    rights = words.offsets[1:] - rule.shingle_words + 1
    windows = []
    for seed in seeds:
        hashes = mix64(shingles + seed)
        left, centre, right = compact_windows(hashes, lefts, rights, rule.width)
        first = np.maximum(left, centre - rule.width + 1)
        windows.append((first, np.minimum(centre, right - rule.width), hashes[centre]))

    firsts = np.sort(np.concatenate([first for first, _, _ in windows]))
    firsts = firsts[run_offsets(firsts)[:-1]]
    keys = np.zeros(len(firsts), np.uint64)
    lasts = np.full(len(firsts), len(shingles))
    for first, last, min_hashes in windows:
        window_ids = np.searchsorted(first, firsts, side="right") - 1
        keys = mix64(keys + min_hashes[window_ids])
        lasts = np.minimum(lasts, last[window_ids])
    return keys, firsts, lasts


def _with_source_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's `source` bytes. Salting spreads skewed sources across all tasks."""
    salter = JoinSalter(candidates, _SOURCE)
    salted = salter.spread(candidates, by=xxhash64("doc_id"))
    joined = salter.replicate(texts.toDF(*_SOURCE, "text")).join(
        salted, salter.join_keys
    )
    start = col("first_start")
    source = substring(
        "text", start - col("first_origin") + 1, col("first_end") - start
    )
    source_id = col("first_doc_id").alias("source_id")
    return joined.select(*_TEXT, "start", "end", source_id, source.alias("source"))


def _verify_candidates(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the runs of verified passages, then the merged ranges of those matching no source."""
    texts = TextBatch.of(batch["text"])
    doc_shifts = batch["origin"].to_numpy() - texts.offsets[:-1]
    *_, source_ids, sources = batch["candidates"].flatten().flatten()
    starts, ends = _get_absolute_ranges(batch, "candidates", texts)
    queries = WordBatch.of(
        TextBatch.of(pa.array(texts.slices(starts, ends), pa.binary()))
    )

    passages = _passage_starts(queries, rule)
    excerpt_ids = queries.owners(passages)
    shifts = (starts - queries.folded.offsets[:-1])[excerpt_ids]
    starts = queries.starts[passages] + shifts
    ends = queries.ends[passages + rule.passage_words - 1] + shifts
    verified = np.searchsorted(
        passages,
        _find_near_duplicates(queries, WordBatch.of(TextBatch.of(sources)), rule),
    )
    runs = run_offsets(verified - np.arange(len(verified)), excerpt_ids[verified])
    first = verified[runs[:-1]]
    last = verified[runs[1:] - 1]

    is_failed = ~np.isin(starts, starts[verified], kind="table")
    # Use inclusive ends so that ranges of adjacent texts do not merge.
    failed_starts, failed_lasts = merge_intervals(
        starts[is_failed], ends[is_failed] - 1
    )
    starts = np.append(starts[first], failed_starts)
    ends = np.append(ends[last], failed_lasts + 1)
    row_ids = texts.owners(starts)
    return {
        "doc_id": batch["doc_id"].take(row_ids),
        "start": starts + doc_shifts[row_ids],
        "end": ends + doc_shifts[row_ids],
        "source_id": source_ids.take(excerpt_ids[first]).to_pylist()
        + [None] * len(failed_starts),
    }


def _find_near_duplicates(
    queries: WordBatch, sources: WordBatch, rule: PassageRule
) -> np.ndarray:
    """Return the first word index of passages in query `i` with a near duplicate in source `i`."""
    query_shingles, source_shingles = (
        words.shingles(rule.shingle_words)
        + offsets_to_segment_ids(words.offsets).astype(np.uint64) * GOLDEN_GAMMA
        for words in (queries, sources)
    )
    passages = _passage_starts(queries, rule)
    passages = passages[
        (np.diff(sources.offsets) >= rule.passage_words)[queries.owners(passages)]
    ]
    if len(passages) == 0:
        return passages
    distinct, source_positions, counts = np.unique(
        source_shingles, return_index=True, return_counts=True
    )
    indices = np.minimum(np.searchsorted(distinct, query_shingles), len(distinct) - 1)
    is_shared = distinct[indices] == query_shingles
    shared_cumsum = lengths_to_offsets(is_shared)
    last = rule.width - 1
    passages = passages[
        is_shared[passages]
        & is_shared[passages + last]
        & (
            shared_cumsum[passages + rule.width] - shared_cumsum[passages]
            >= rule.min_shared
        )
    ]

    # Align each passage with the source on its first shingle, its last shingle, or its last
    # shingle that occurs exactly once in the source.
    positions = np.arange(len(query_shingles))
    shifts = source_positions[indices] - positions
    last_unique = np.maximum.accumulate(
        positions * (is_shared & (counts[indices] == 1))
    )
    excerpt_ids = queries.owners(passages)
    low = sources.offsets[excerpt_ids]
    high = sources.offsets[excerpt_ids + 1] - rule.passage_words
    query_shingles = sliding_window_view(query_shingles, rule.width)
    source_windows = sliding_window_view(source_shingles, rule.width)
    # Fast path: most passages occur verbatim in the source and need no window comparison.
    contiguous_cumsum = lengths_to_offsets(is_shared[1:] & (np.diff(shifts) == 0))
    aligned = source_positions[indices[passages]]
    is_exact_match = (
        contiguous_cumsum[passages + last] - contiguous_cumsum[passages] == last
    )
    is_verified = is_exact_match & (low <= aligned) & (aligned <= high)
    for pivots in (passages, passages + last, last_unique[passages + last]):
        aligned = np.clip(passages + shifts[pivots], low, high)
        pending = np.flatnonzero(~is_verified)
        for start in range(0, len(pending), _PASSAGE_BATCH_SIZE):
            chunk = pending[start : start + _PASSAGE_BATCH_SIZE]
            is_verified[chunk] = has_min_overlap(
                query_shingles[passages[chunk]],
                source_windows[aligned[chunk]],
                rule.min_shared,
            )

    # Repeats in the source can make all three alignments wrong, so fall back to a full scan.
    for i in np.flatnonzero(~is_verified):
        source = source_shingles[low[i] : high[i] + rule.width]
        is_verified[i] = (
            _max_window_overlap(query_shingles[passages[i]], source) >= rule.min_shared
        )
    return passages[is_verified]


def _max_window_overlap(passage: np.ndarray, source: np.ndarray) -> int:
    """Return the largest multiset overlap of `passage` with an equal-length window of `source`."""
    values, counts = np.unique(passage, return_counts=True)
    cumsum = np.zeros((len(source) + 1, len(values)), np.int32)
    np.cumsum(source[:, None] == values, axis=0, out=cumsum[1:])
    return (
        np.minimum(cumsum[len(passage) :] - cumsum[: -len(passage)], counts)
        .sum(axis=1)
        .max()
    )
