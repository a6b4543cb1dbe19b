"""Exact substring deduplication using run-length indexes over shards of the corpus.

A *window* is a substring of the minimum length. Identical windows must end up in the same index,
so windows are partitioned by content:

1. A window's *anchor* is its minimizer: its smallest fixed-length substring in hash order. Adjacent
   windows usually share an anchor. A window with a unique anchor cannot repeat and is skipped.
2. An anchor's *bucket* (the `home` column) is the block of text where it first occurs. Consecutive
   windows in the same bucket are shuffled as one segment, so a duplicate and its original reach
   the same index intact.
3. A *hot* anchor (the `crowded` column) would skew its bucket. Its segments are deduplicated, and
   their windows are repartitioned using the whole window as the anchor.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, struct, when, xxhash64

from trackmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from trackmill.llm.batches import (
    BATCH_BYTES,
    Columns,
    select_docs_with_id,
    map_groups,
    stored,
)
from trackmill.llm.occurrences import repeated_keys
from trackmill.llm.run_length_index import RunLengthIndex
from trackmill.llm.spans import remove_spans
from trackmill.llm.texts import TextBatch

_ANCHOR_BYTES = 32
_BUCKET_BYTES = 1024
_INDEX_BYTES = 1 << 17
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 64
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    An earlier occurrence is in a document with a smaller `doc_id` or at a lower offset in the same
    `text`, and may overlap the later one. Substrings are matched against the original input and
    never span documents. The result has `doc_id`, the UTF-8 text length `n_bytes`, the maximal
    `removed` spans as byte offsets, and the `kept` bytes. `kept` is binary because a span boundary
    may fall inside a multi-byte character.

    Anchors with more than `skew_threshold` occurrences are handled as hot keys. The threshold never
    affects the result.

    Null texts are treated as empty, and rows with a null id are dropped. Rows that share an id are
    treated as one document: they do not count as duplicates of each other, and byte ranges found in
    any of them are removed from all of them.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = select_docs_with_id(docs).withColumn("text", col("text").cast("binary"))
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 2) // 3)
    segments = _assign_segments_to_buckets(
        texts.withColumn("origin", lit(0)), min_bytes, anchor_bytes, skew_threshold
    )

    hot_segments, hot_duplicates = _distinct(segments.filter(col("crowded")))
    rebucketed, rebucketed_duplicates = _distinct(
        _assign_segments_to_buckets(hot_segments, min_bytes, min_bytes)
    )
    candidates = (
        segments.filter(~col("crowded")).drop("crowded").unionByName(rebucketed)
    )
    find_spans = partial(_find_repeated_spans, min_bytes=min_bytes)
    schema = "doc_id long, start int, end int"
    matches = map_groups(
        candidates, "home", find_spans, schema, _INDEX_BYTES, payload="text"
    )

    return remove_spans(
        texts, stored(matches.union(hot_duplicates).union(rebucketed_duplicates))
    )


def _assign_segments_to_buckets(
    texts: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Return candidate duplicate segments with their bucket (`home`) and hot-key flag (`crowded`).

    In both the input and the output, `origin` is the offset of a row's `text` within its document.
    """
    texts = texts.select("doc_id", "origin", "text")
    find_anchors = partial(
        _find_anchors, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    density = 2 / (min_bytes - anchor_bytes + 2)
    anchors = repeated_keys(texts, find_anchors, ("origin", "start", "end"), density)

    is_hot = (
        lit(False) if skew_threshold is None else col("occurrences") > skew_threshold
    )
    first_start = col("first_start")
    block = when(is_hot, -1 - first_start).otherwise(floor(first_start / _BUCKET_BYTES))
    bucket = xxhash64("first_doc_id", block)
    bucketed_anchors = anchors.select(
        "doc_id",
        "origin",
        "start",
        "end",
        bucket.alias("home"),
        is_hot.alias("crowded"),
    )
    # A single shuffle co-locates each document with its anchors, so segments are extracted locally.
    combined = texts.unionByName(bucketed_anchors, allowMissingColumns=True)
    extract_segments = partial(_extract_segments, min_bytes=min_bytes)
    schema = "doc_id long, origin int, text binary, home long, crowded boolean"
    return stored(
        map_groups(
            combined, "doc_id", extract_segments, schema, BATCH_BYTES, payload="text"
        )
    )


def _find_anchors(batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int) -> Columns:
    """Return each anchor's hash and the range `[start, end)` of its windows' start offsets."""
    texts = TextBatch.of(batch["text"])
    size = len(texts.data)
    num_candidates = min_bytes - anchor_bytes + 1
    minimizers = (
        texts.prefixes(slice(size), anchor_bytes) * GOLDEN_GAMMA & ~_LOW_32_MASK
    )
    minimizers |= np.arange(size, dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    stops = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    bounds = np.union1d(run_offsets(minimizers), np.concatenate([texts.offsets, stops]))
    text_indices = texts.owners(bounds[:-1])
    is_valid = bounds[:-1] < stops[text_indices]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid]
    text_indices = text_indices[is_valid]
    positions = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)
    keys = texts.hashes(positions, np.full(len(positions), anchor_bytes))

    origins = batch["origin"].to_numpy()[text_indices]
    shifts = origins - texts.offsets[text_indices]
    starts, ends = starts + shifts, ends + shifts
    # Periodic text produces long runs of one anchor. Two occurrences suffice to detect the repeat.
    runs = run_offsets(text_indices, keys, starts // _BUCKET_BYTES)
    runs = np.union1d(runs, runs[:-1] + 1)
    first, last = runs[:-1], runs[1:] - 1
    return {
        "key": keys[first],
        "doc_id": batch["doc_id"].to_numpy()[text_indices[first]],
        "origin": origins[first],
        "start": starts[first],
        "end": ends[last],
    }


def _extract_segments(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Slice texts into segments by their anchor ranges. Anchors are the rows with a null `text`."""
    batch = batch.sort_by(
        [(name, "ascending") for name in ("doc_id", "origin", "start")]
    )
    doc_ids, origins = (batch[name].to_numpy() for name in ("doc_id", "origin"))
    group_ids = offsets_to_segment_ids(run_offsets(doc_ids, origins))
    is_text = batch["text"].is_valid().to_numpy(zero_copy_only=False)
    texts = TextBatch.of(batch["text"].filter(is_text))
    anchors = batch.filter(~is_text)
    starts, ends, buckets = (
        anchors[name].to_numpy() for name in ("start", "end", "home")
    )
    runs = run_offsets(
        group_ids[~is_text], buckets, lengths_to_offsets(starts[1:] > ends[:-1])
    )[:-1]

    # With duplicate ids, one (doc_id, origin) group can contain several texts.
    run_groups = group_ids[~is_text][runs]
    low, high = (
        np.searchsorted(group_ids[is_text], run_groups, side)
        for side in ("left", "right")
    )
    text_indices = concat_ranges(low, high - low)
    anchor_indices = np.repeat(runs, high - low)
    ends = np.repeat(np.maximum.reduceat(ends, runs), high - low) + min_bytes - 1
    shifts = texts.offsets[text_indices] - origins[is_text][text_indices]
    limits = texts.offsets[text_indices + 1]
    bounds = (
        np.minimum(bound + shifts, limits) for bound in (starts[anchor_indices], ends)
    )
    return {
        **{
            name: anchors[name].take(anchor_indices)
            for name in ("doc_id", "home", "crowded")
        },
        "origin": starts[anchor_indices],
        "text": texts.slices(*bounds),
    }


def _distinct(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate segments, returning the first occurrences and the spans of the duplicates."""
    earliest = F.min(struct("doc_id", "origin")).alias("place")
    deduped = (
        segments.groupBy("home", "text").agg(earliest).select("place.*", "text", "home")
    )
    deduped = stored(deduped)
    start = col("origin")
    span_cols = ("doc_id", start.alias("start"), (start + length("text")).alias("end"))
    duplicates = segments.select(*span_cols).join(
        deduped.select(*span_cols[:2]), ["doc_id", "start"], "left_anti"
    )
    return deduped, duplicates


def _find_repeated_spans(segments: pa.RecordBatch, min_bytes: int) -> Columns:
    """Index a batch of bucketed segments and return the spans of windows that occur earlier too."""
    texts = TextBatch.of(segments["text"])
    positions, class_ids = RunLengthIndex.of(texts).equal_windows(min_bytes)
    doc_ids, doc_ranks = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)
    all_locations = concat_ranges(
        (doc_ranks << 32) + segments["origin"].to_numpy(), texts.lengths + 1
    )
    locations = all_locations[positions]
    np.minimum.at(all_locations, class_ids, locations)
    duplicates = locations[locations > all_locations[class_ids]]

    runs = run_offsets(duplicates - np.arange(len(duplicates)))
    ranks, starts = np.divmod(duplicates[runs[:-1]], 1 << 32)
    ends = starts + np.diff(runs) + min_bytes - 1
    return {"doc_id": doc_ids[ranks], "start": starts, "end": ends}
