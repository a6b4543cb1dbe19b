"""Near-duplicate document detection using SimHash and Hamming ball expansion.

Two fingerprints within a given Hamming distance share a bit-flipped variant within half that
distance (rounded up) of both. Each distinct fingerprint is exploded into these variants, and
shuffling by variant co-locates all similar pairs.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, first, lit
from xxhash import xxh64_intdigest

from trackmill.graphs.components import connected_components
from trackmill.llm.batches import Columns, select_docs_with_id, map_texts, stored
from trackmill.llm.texts import TextBatch
from trackmill.operators.joins import lookup_join

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text's word shingles, including duplicates.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is treated
    as one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (`src`, `dst`) between the `id`s of distinct `fingerprint`s, so that any two
    within Hamming distance `max_distance` are in the same connected component.

    Fingerprints that share a variant are paired only with the fingerprint nearest to that variant.
    If any two of them are within `max_distance`, both are also within that distance of the nearest.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), n_flips)
    ]
    fp = col("fingerprint")
    variant = col("variant")
    mask = explode(lit(np.array(masks, np.uint64).view(np.int64)))
    variants = fingerprints.select("id", fp, mask.alias("mask")).select(
        "id", fp, fp.bitwiseXOR(col("mask")).alias("variant")
    )
    by_distance = Window.partitionBy(variant).orderBy(
        bit_count(fp.bitwiseXOR(variant)), fp
    )
    window = by_distance.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = variants.select(
        col("id").alias("src"),
        first("id").over(window).alias("dst"),
        bit_count(fp.bitwiseXOR(first(fp).over(window))).alias("distance"),
    )
    return (
        candidates.filter(col("distance").between(1, max_distance))
        .drop("distance")
        .distinct()
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by the SimHash of `text`, returning `doc_id`, `fingerprint`, `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and each component is
    labelled with its smallest id. Fingerprints are deduplicated first, so exact copies add no
    matching cost. Each distinct one emits 65 variants for a distance of 1 or 2, and 2,081 for 3 or 4.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null id are
    dropped, and duplicate rows are preserved. Different texts with the same id merge their clusters.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingles need a word, and the distance cannot be negative")
    hash_batch = partial(_fingerprints, shingle_words=shingle_words)
    hashed_docs = stored(
        map_texts(
            select_docs_with_id(docs), hash_batch, "doc_id long, fingerprint long"
        )
    )
    vertices = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = connected_components(
        vertices, link_similar_fingerprints(vertices, max_distance)
    )
    clusters = components.select("fingerprint", col("component").alias("component_id"))
    return lookup_join(hashed_docs, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    texts = TextBatch.of(batch["text"])
    raw_texts = texts.slices(texts.offsets[:-1], texts.offsets[1:])
    fingerprints = [fingerprint(text, shingle_words) for text in raw_texts]
    return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
