import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
)
from tests.support.frames import frame
from trackmill.llm import queries
from trackmill.llm.simhash import link_similar_fingerprints, simhash_groups


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(node_count, edges):
    labels = list(range(node_count))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def find_close_pairs(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_groups_match_brute_force(spark, at_scale):
    generator, texts = RandomTextGenerator(1), [
        *EDGE_CASE_TEXTS,
        RandomTextGenerator(2).text(35_000),
    ]
    for _ in range(6):
        words = generator.words(500)
        for _ in range(12):
            words[generator.random.randrange(500)] = generator.text(1)
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 30
    generator.random.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = reference_components(len(texts), find_close_pairs(fingerprints, 2))

    result = collect_sorted_by_id(simhash_groups(make_documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in result] == fingerprints
    assert [row.component_id for row in result] == expected
    assert len(set(expected)) < len(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_hamming_radius_and_preserve_connected_components(
    spark, radius
):
    rng = random.Random(radius)
    bits = [*range(0, 63, 6 - radius), 63]
    fingerprints = list(
        {sum(1 << bit for bit in bits if rng.random() < 0.25) for _ in range(60)}
    )
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
    ]
    edges = link_similar_fingerprints(
        frame(spark, "id long, fingerprint long", signed_rows), radius
    ).collect()
    close_pairs = find_close_pairs(fingerprints, radius)
    assert {tuple(sorted(edge)) for edge in edges} <= set(close_pairs)
    assert reference_components(len(fingerprints), edges) == reference_components(
        len(fingerprints), close_pairs
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = make_documents_with_ids(
        spark, [(7, "a b"), (7, "a b"), (3, "A  b"), (None, "a b")]
    )
    assert collect_sorted_by_id(simhash_groups(docs).drop("fingerprint")) == [
        (3, 3),
        (7, 3),
        (7, 3),
    ]
    assert simhash_groups(make_documents(spark, [])).collect() == []


def test_query_formats_fingerprints_as_sixteen_hex_digits(spark, tmp_path):
    texts = [
        None,
        *(RandomTextGenerator(1).text(word_count) for word_count in range(1, 9)),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = [
        row.fingerprint
        for row in collect_sorted_by_id(queries.simhash_dedup(spark, str(tmp_path)))
    ]
    assert actual == [f"{reference_fingerprint(text):016x}" for text in texts]
