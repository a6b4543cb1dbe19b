from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support.frames import frame
from trackmill.llm import queries
from trackmill.llm.decontamination import HammingIndex, SlidingSimHash, find_leaks


def make_benchmark(spark, rows):
    return with_conflicting_columns(frame(spark, "item_id long, text string", rows))


def best_similarity(doc_words, item_words):
    def compute_shingle_weights(words):
        weights = Counter()
        for shingle in zip(*(words[offset:] for offset in range(5))):
            weights[shingle] += len("".join(shingle).encode())
        return weights

    starts = range(max(len(doc_words) - len(item_words), 0) + 1)
    item_weights = compute_shingle_weights(item_words)
    windows = (
        compute_shingle_weights(doc_words[start : start + len(item_words)])
        for start in starts
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flips = [
        rng.choice(64, rng.integers(radius, radius + 2), replace=False)
        for _ in range(2000)
    ]
    probes = rng.choice(fingerprints, 2000) ^ np.array(
        [sum(1 << int(b) for b in f) for f in flips], "u8"
    )
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    actual = np.unique(HammingIndex(fingerprints, radius).search(probes).T, axis=0)
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("size", [1, 7, 255, 601])
def test_sliding_simhash_matches_per_window_fingerprints(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 700, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = [bits[start : start + size].sum(axis=0) for start in range(701 - size)]
    expected = np.packbits(2 * np.array(votes) > size).view(np.uint64)
    assert SlidingSimHash(hashes, size).fingerprints(size).tolist() == expected.tolist()


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_finds_all_verbatim_copies_ignoring_case_and_punctuation(spark, shard_bytes):
    generator = RandomTextGenerator(1)
    items = [generator.text(num_words) for num_words in (5, 6, 14, 15, 33, 58, 59, 400)]
    starts = [0, 3, 65_530, 140_000, 1, 0, 7, 65_400]
    texts = [
        f"{generator.text(start)} «{item.upper().replace(' ', '!! ', 2)}»\n{generator.text(start % 5)}"
        for start, item in zip(starts, items)
    ]
    docs = make_documents(
        spark, [*texts, *EDGE_CASE_TEXTS, generator.text(500), items[-1][:900]]
    )
    leaks = find_leaks(
        docs, make_benchmark(spark, enumerate(items)), shard_bytes=shard_bytes
    )
    assert collect_sorted_by_id(leaks) == [
        (i, i, 1.0, start) for i, start in enumerate(starts)
    ]


def test_edited_copies_match_brute_force(spark):
    generator = RandomTextGenerator(2)
    items = []
    copies = []
    for i in range(150):
        items.append(generator.words(generator.random.randint(30, 120)))
        copy, position = list(items[-1]), generator.random.randrange(30)
        copy[position : position + i % 3] = generator.words(1)
        copies.append(generator.words(i % 7) + copy + generator.words(i % 4))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    leaks = find_leaks(
        make_documents(spark, list(map(" ".join, copies))), benchmark_df
    ).collect()

    best_scores = [best_similarity(copy, item) for copy, item in zip(copies, items)]
    assert all(
        row.doc_id == row.item_id and 0.8 <= row.similarity <= best_scores[row[0]]
        for row in leaks
    )
    assert (
        len(leaks) >= 0.97 * sum(similarity >= 0.8 for similarity in best_scores) > 80
    )


def test_handles_edge_case_items_null_ids_duplicate_rows_and_empty_input(spark):
    item = RandomTextGenerator(1).text(20)
    edge_case_items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, item[:12]),
    ]
    docs = make_documents_with_ids(
        spark, [(5, f"{item} {item}"), (5, f"{item} {item}"), (None, item), (6, None)]
    )
    leaks = find_leaks(docs, make_benchmark(spark, edge_case_items)).collect()
    assert Counter(leaks) == {(5, 1, 1.0, 0): 2, (5, None, 1.0, 0): 2}
    assert find_leaks(docs, make_benchmark(spark, [])).collect() == []
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, edge_case_items)
        ).collect()
        == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    items = queries.read_corpus_table(spark, sf_dir, "benchmark").collect()
    texts = [
        row.text.lower()
        for row in collect_sorted_by_id(queries.read_documents(spark, sf_dir))
    ]
    expected = [
        [item.item_id for item in items if item.text.lower() in text] for text in texts
    ]
    result = collect_sorted_by_id(queries.decontamination(spark, sf_dir))
    assert [(row.contaminated, row.item_ids) for row in result] == [
        (bool(e), e) for e in expected
    ]
    assert any(expected)
