from collections import Counter

import numpy as np
import pytest

from trackmill.llm.overlaps import ShingleIndex, has_min_overlap

WIDTH, NEEDED = 8, 6


def count_overlap(left, right):
    return (Counter(left) & Counter(right)).total()


def is_source(passage, text, margin):
    return any(
        count_overlap(passage, text[start : start + WIDTH]) >= NEEDED
        and {passage[0], passage[-1]}
        <= set(text[max(start - margin, 0) : start + WIDTH + margin])
        for start in range(len(text) - WIDTH + 1)
    )


def find_passage_sources(texts, doc_ids):
    """Return the source of each passage in equal-length texts, probing with all of its shingles."""
    count, length = texts.shape
    starts = np.arange(count, 2 * count)[:, None] * length + np.arange(
        length - WIDTH + 1
    )
    shingles = np.tile(texts.ravel(), 2)
    counts = np.full(2 * count, length)
    index = ShingleIndex(shingles, counts, np.tile(doc_ids, 2), WIDTH, NEEDED)
    probes = (starts.reshape(-1, 1) + np.arange(WIDTH)).ravel()
    return index.sources(starts.repeat(WIDTH), probes, np.arange(2 * count) < count)[
        starts
    ]


@pytest.mark.parametrize("values", [3, 12, 1000])
@pytest.mark.parametrize("edits", [3, 20, 10**9])
def test_sources_match_brute_force(values, edits):
    rng = np.random.default_rng(values + edits)
    indices = np.sort(rng.random((60, 22)).argsort()[:, :20])
    texts, doc_ids = rng.integers(0, values, 22)[indices], rng.integers(-20, 20, 60)
    texts = np.where(
        rng.random(texts.shape) < 0.3, rng.integers(0, edits, indices.shape), texts
    )
    sources, texts = find_passage_sources(texts, doc_ids), texts.tolist()
    for (row, start), source in np.ndenumerate(sources):
        passage, earlier_rows = texts[row][start : start + WIDTH], np.flatnonzero(
            doc_ids < doc_ids[row]
        )
        if source >= 0:
            assert source in earlier_rows and is_source(
                passage, texts[source], margin=20
            )
        else:
            assert not any(
                is_source(passage, texts[other], WIDTH - NEEDED)
                for other in earlier_rows
            )


def test_copies_with_unique_edits_at_same_positions_are_compared_once(monkeypatch):
    texts = np.tile(np.arange(WIDTH), (500, 1))
    texts[:, 2:5] = WIDTH + np.arange(1500).reshape(500, 3)
    original_matching = ShingleIndex._matching
    comparison_counts = []

    def matching_spy(self, passages, positions):
        comparison_counts.append(len(passages))
        return original_matching(self, passages, positions)

    monkeypatch.setattr(ShingleIndex, "_matching", matching_spy)
    assert (find_passage_sources(texts, np.arange(500)) == -1).all()
    assert sum(comparison_counts) <= WIDTH


@pytest.mark.parametrize("values", [3, 10])
def test_overlap_uses_multiset_intersection(values):
    left, right = np.random.default_rng(0).integers(0, values, (2, 2000, WIDTH))
    expected = [
        count_overlap(*pair) >= NEEDED for pair in zip(left.tolist(), right.tolist())
    ]
    assert has_min_overlap(left, right, NEEDED).tolist() == expected
