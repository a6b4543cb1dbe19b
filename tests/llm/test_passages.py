from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    count_retried_pairs,
    make_documents,
    make_documents_with_ids,
    record_stored_row_counts,
    make_merged_word_texts,
)
from trackmill.llm.occurrences import repeated_keys
from trackmill.llm.passages import compact_windows, remove_repeated_passages


def near_duplicate_words(words, source):
    """Return the word indices of passages with a near duplicate in `source`, by brute force."""
    shingles, source_shingles = (
        list(zip(*(text[offset:] for offset in range(5)))) for text in (words, source)
    )
    source_passages = [
        Counter(source_shingles[start : start + 46])
        for start in range(len(source_shingles) - 45)
    ]
    covered = set()
    for start in range(len(shingles) - 45):
        if (
            shingles[start] in source_shingles
            and shingles[start + 45] in source_shingles
        ):
            passage = Counter(shingles[start : start + 46])
            overlap = max(
                (passage & candidate).total() for candidate in source_passages
            )
            if overlap / (92 - overlap) >= 0.8:
                covered.update(range(start, start + 50))
    return covered


def removed_words(text, spans):
    data = text.encode()
    bounds = (
        (data.count(b" ", 0, start), data.count(b" ", 0, end) + 1)
        for start, end in spans
    )
    return {word_index for first, stop in bounds for word_index in range(first, stop)}


def test_each_long_subsequence_maps_to_one_window_with_same_min_hash():
    hashes = np.random.default_rng(0).integers(0, 25, 90).astype(np.uint64) << 32
    bounds = [(0, 40), (44, 46), (50, 90)]
    windows = compact_windows(hashes, *np.array(bounds).T, width=5).T.tolist()
    for low, high in bounds:
        for start in range(low, high):
            for stop in range(start + 5, high + 1):
                [centre] = [
                    c
                    for left, c, right in windows
                    if left <= start <= c < stop <= right
                ]
                assert hashes[centre] == hashes[start:stop].min()


def test_removes_duplicate_passages_at_word_boundaries_and_keeps_first(spark, at_scale):
    generator = RandomTextGenerator(1)
    passages = [generator.text(word_count) for word_count in (50, 51, 3000)]
    passages.append(" ".join(word for word in generator.words(9) for _ in range(19)))
    short_passage = generator.text(49)
    texts = [
        f"{generator.text(30)} {passage} {generator.text(30)}"
        for passage in (*passages, short_passage)
    ]
    expected = [(text, []) for text in texts]
    for i in range(80):
        prefix = generator.text(i)
        suffix = generator.text(30_000 if i == 1 else 20)
        copy = passages[i % 4].replace(" ", "\n ", 3).replace("a", "A")
        texts += [
            f"{prefix} {copy} {suffix}",
            f"{generator.text(9)} {short_passage} {generator.text(9)}",
        ]
        expected += [(f"{prefix}  {suffix}", [i % 4]), (texts[-1], [])]
    texts = [
        text.replace(short_passage, f"<{n} {short_passage} {n}>")
        for n, text in enumerate(texts)
    ]

    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    for row, text, (expected_text, source_ids) in zip(result, texts, expected):
        assert (row.kept, row.source_ids[:1]) == (
            expected_text if source_ids else text,
            source_ids,
        )


def test_edited_copies_match_brute_force(spark):
    generator, pairs = RandomTextGenerator(2), []
    for i in range(45):
        source = generator.words(130)
        copy = source[10:120]
        for _ in range(1 + i % 5):
            position = generator.random.randrange(len(copy))
            copy[position : position + (i % 3 > 0)] = generator.words(int(i % 3 < 2))
        pairs.append((source, generator.words(15) + copy + generator.words(15)))
    texts = [" ".join(words) for pair in pairs for words in pair]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )

    assert not any(row.removed for row in result[::2])
    actual = [
        removed_words(text, row.removed) for text, row in zip(texts[1::2], result[1::2])
    ]
    expected = [near_duplicate_words(copy, source) for source, copy in pairs]
    assert all(removed <= duplicates for removed, duplicates in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.95 * sum(map(len, expected)) > 2000


def test_detects_duplicates_despite_earlier_partial_matches(spark):
    generator = RandomTextGenerator(3)
    passages = [generator.words(50) for _ in range(40)]
    fragments = [
        words[span]
        for span in (slice(49), slice(1, 50), slice(50))
        for words in passages
    ]
    texts = [
        " ".join([f"<{n}", *words, f"{n}>"])
        for n, words in enumerate(fragments + passages)
    ]
    texts = [f"{generator.text(20)} {text} {generator.text(20)}" for text in texts]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row.source_ids for row in result] == [[]] * 120 + [
        [n] for n in range(80, 120)
    ]


@pytest.mark.parametrize("in_small_rounds", [False, True])
def test_detects_near_duplicates_containing_frequent_lines(
    spark, monkeypatch, in_small_rounds
):
    if in_small_rounds:
        monkeypatch.setattr("trackmill.llm.passages._FEW_PAIRS", 1)
    generator = RandomTextGenerator(4)
    lines = [generator.words(44) for _ in range(30)]
    partial_matches = [
        generator.words(20) + line + generator.words(20) for line in lines * 20
    ]
    sources = [
        [f"<{n}", "a", "b", *line, "c", "d", f"{n}>"] for n, line in enumerate(lines)
    ]
    # Repeat each source's prefix and suffix in many documents so that no shingle is unique to it.
    partial_matches += [words[:49] + generator.words(9) for words in sources * 10]
    partial_matches += [generator.words(9) + words[1:] for words in sources * 10]
    copies = [[*words[:25], "<edit>", *words[26:]] for words in sources]
    texts = [" ".join(words) for words in partial_matches + sources + copies]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )

    actual = [
        removed_words(text, row.removed) for text, row in zip(texts[-30:], result[-30:])
    ]
    expected = list(map(near_duplicate_words, copies, sources))
    assert all(removed <= duplicates for removed, duplicates in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.95 * sum(map(len, expected)) > 1400


def test_copies_with_cumulative_edits_match_brute_force(spark):
    generator, chains = RandomTextGenerator(5), []
    for _ in range(30):
        chain = [generator.words(50)]
        for position in (10, 20, 30, 40):
            chain.append([*chain[-1][:position], "<edit>", *chain[-1][position + 1 :]])
        chains.append(chain)
    texts = [" ".join(words) for chain in chains for words in chain]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )

    actual = [removed_words(text, row.removed) for text, row in zip(texts, result)]
    expected = [
        set().union(*(near_duplicate_words(words, source) for source in chain[:i]))
        for chain in chains
        for i, words in enumerate(chain)
    ]
    assert all(removed <= duplicates for removed, duplicates in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected)) > 5000


def test_detects_exact_duplicates_despite_earlier_partial_match_in_source_document(
    spark,
):
    generator = RandomTextGenerator(6)
    passages = [generator.words(length) for length in (50, 51, 55) * 30]
    sources = [
        " ".join([*words[:49], *generator.words(900), *words]) for words in passages
    ]
    copies = [" ".join([f"<{n}", *words, f"{n}>"]) for n, words in enumerate(passages)]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, sources + copies))
    )
    assert [row.kept for row in result[:90]] == sources
    assert sum(row.kept == f"<{n}  {n}>" for n, row in enumerate(result[90:])) == 90
    assert [row.source_ids for row in result[90:]] == [[n] for n in range(90)]


def test_frequent_line_pairs_are_compared_only_to_documents_containing_both(
    spark, monkeypatch
):
    generator = RandomTextGenerator(7)
    lines = [generator.text(25) for _ in range(20)] + [
        " ".join([f"w{n}"] * 25) for n in range(20)
    ]
    texts = [" ".join(pair) for pair in combinations(lines, 2)]
    swapped = [f"{second} {first}" for first, second in zip(lines[2:20], lines[3:20])]
    retried_pair_counts = count_retried_pairs(monkeypatch)
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts + swapped))
    )
    assert [row.kept for row in result] == texts + [""] * len(swapped)
    assert sum(retried_pair_counts) < len(texts)


def test_similar_non_duplicates_are_not_paired(spark, monkeypatch):
    texts = make_merged_word_texts(200)
    row_counts = record_stored_row_counts(monkeypatch)
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row.kept for row in result] == texts
    assert max(row_counts) < 3 * len(texts)


def test_finds_single_matching_source_in_any_block(spark, monkeypatch, at_scale):
    monkeypatch.setattr("trackmill.llm.passages._BLOCK_ROWS", 4)
    monkeypatch.setattr("trackmill.llm.passages._FEW_PAIRS", 1)
    sources = make_merged_word_texts(40)
    copies = [text.replace("<", "<<") for text in sources[1:]]
    retried_pair_counts = count_retried_pairs(monkeypatch)
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, sources + copies))
    )
    assert [row.kept for row in result] == sources + [""] * 40
    assert [row.source_ids for row in result[41:]] == [[n] for n in range(1, 41)]
    assert len(retried_pair_counts) > 3


def test_exact_duplicates_masked_by_partial_matches_need_no_extra_index(
    spark, monkeypatch
):
    generator, indexes = RandomTextGenerator(9), []

    def repeated_keys_spy(*args):
        indexes.append(repeated_keys(*args))
        return indexes[-1]

    monkeypatch.setattr("trackmill.llm.passages.repeated_keys", repeated_keys_spy)
    passages = [generator.words(50) for _ in range(20)]
    fragments = [
        words[span]
        for span in (slice(49), slice(1, 50), slice(50))
        for words in passages
    ]
    texts = [
        " ".join([f"<{n}", *words, f"{n}>"])
        for n, words in enumerate(fragments + passages)
    ]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row.kept for row in result] == texts[:60] + [
        f"<{n}  {n}>" for n in range(60, 80)
    ]
    assert len(indexes) == 2


def test_preserves_edge_case_texts_and_repeats_within_a_document(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        (RandomTextGenerator(1).text(80) + " ") * 3,
        "so " * 100_000,
    ]
    result = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row[1:] for row in result] == [(text or "", [], []) for text in texts]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = RandomTextGenerator(1).text(70)
    docs = make_documents_with_ids(
        spark, [(None, text), (-4, text), (-4, text), (9, text), (9, text)]
    )
    result = remove_repeated_passages(docs).select("doc_id", "kept").collect()
    assert sorted(result) == [(-4, text), (-4, text), (9, ""), (9, "")]
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
