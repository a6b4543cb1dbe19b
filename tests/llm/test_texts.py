import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.frames import frame
from trackmill.llm.arrays import merge_intervals
from trackmill.llm.batches import map_groups
from trackmill.llm.texts import TextBatch, WordBatch

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAbé\x00 \t\n\x1c", max_size=40), max_size=6))
def test_words_match_whitespace_split_and_hash_consistently(texts):
    words = WordBatch.of(TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = words.folded.slices(words.starts, words.ends)
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged = merge_intervals(starts, starts + lengths)
    points = {
        point for start, length in intervals for point in range(start, start + length)
    }
    assert [
        point for start, end in zip(*merged) for point in range(start, end)
    ] == sorted(points)
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_removed_spans_are_not_merged_across_text_boundaries():
    texts = TextBatch.of(pa.array(["abcd", "", "efgh"]))
    remaining, removed_spans = texts.without(
        np.array([0, 2, 2]), np.array([2, 0, 1]), np.array([9, 1, 2])
    )
    assert remaining.to_arrow().to_pylist() == [b"ab", b"", b"gh"]
    assert removed_spans.to_pylist() == [
        [{"start": 2, "end": 4}],
        [],
        [{"start": 0, "end": 2}],
    ]


def test_groups_are_not_split_across_arrow_batches(spark):
    df = frame(spark, "key long", ([i % 7] for i in range(90_000)))

    def count_by_key(batch):
        return dict(
            zip(("key", "size"), np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    result = map_groups(
        df, "key", count_by_key, "key long, size long", batch_bytes=300_000
    ).collect()
    assert sorted(result) == [(key, len(range(key, 90_000, 7))) for key in range(7)]
