import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
)
from tests.support.frames import frame
from trackmill import session
from trackmill.llm import exact_repeats, queries
from trackmill.llm.exact_repeats import remove_exact_repeats
from trackmill.llm.run_length_index import RunLengthIndex
from trackmill.llm.texts import TextBatch


def brute_force_remove_repeats(texts, min_bytes):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=5), st.integers(1, 9)
)
def test_run_length_index_matches_naive_suffix_array(texts, limit):
    index = RunLengthIndex.of(TextBatch.of(pa.array(texts + texts[:1])))
    symbols = index.symbols.tolist()
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    positions, sources, lengths = map(
        np.concatenate, zip(*index.matching_statistics(limit))
    )
    bwt = np.repeat(index.run_symbols, index.run_lengths)
    assert bwt.tolist() == [symbols[start - 1] for start in suffix_array]
    assert positions.tolist() == list(range(len(symbols)))
    for source, start in zip(suffix_array, suffix_array[1:]):
        lcp_length = 0
        while symbols[start + lcp_length] == symbols[source + lcp_length] > 1:
            lcp_length += 1
        assert (sources[start], lengths[start]) == (source, min(lcp_length, limit))


def test_duplicate_texts_add_few_bwt_runs():
    text = RandomTextGenerator(1).text(300)
    single, duplicated = (
        RunLengthIndex.of(TextBatch.of(pa.array([text] * count))) for count in (1, 50)
    )
    assert len(duplicated.run_lengths) <= len(single.run_lengths) + 5


@pytest.mark.parametrize("length, crowd", [(100, 64), (100, 2), (7, 5)])
def test_removal_matches_brute_force(spark, length, crowd):
    generator = RandomTextGenerator(length + crowd)
    passage = generator.text(400)
    line = generator.text(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        "ab" * 99,
        "語" * 70,
        "z" * 100,
        "z" * 99,
        "y" * 101,
    ]
    texts += [generator.text(30_000) + passage, *[passage] * 90, *EDGE_CASE_TEXTS]
    for _ in range(150):
        start = generator.random.randrange(2000)
        size = generator.random.randint(80, 600)
        texts.append(
            generator.text(15) + passage[start : start + size] + generator.text(15)
        )
        texts.append(
            f"{generator.text(20)} {line} {generator.text(20)} " + "the " * (size // 10)
        )
    generator.random.shuffle(texts)
    result = remove_exact_repeats(make_documents(spark, texts), length, crowd)
    assert collect_sorted_by_id(result) == list(
        brute_force_remove_repeats(texts, length)
    )


def test_each_duplicate_yields_one_segment_regardless_of_batching(spark):
    text = RandomTextGenerator(2).text(100).encode()
    texts = frame(
        spark, "doc_id long, origin int, text binary", [(n, 0, text) for n in range(40)]
    )
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        segments = exact_repeats._assign_segments_to_buckets(
            texts, min_bytes=100, anchor_bytes=32
        )
    assert collect_sorted_by_id(
        segments.select("doc_id", "origin", "text")
    ) == collect_sorted_by_id(texts)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = RandomTextGenerator(1, "abcdefgh").text(50)
    docs = make_documents_with_ids(
        spark, [(None, text), (-4, text), (-4, text), (9, text), (9, text)]
    )
    original = (-4, len(text), [], text.encode())
    duplicate = (9, len(text), [(0, len(text))], b"")
    assert collect_sorted_by_id(remove_exact_repeats(docs)) == [
        original,
        original,
        duplicate,
        duplicate,
    ]
    assert remove_exact_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = [
        row.text for row in collect_sorted_by_id(queries.read_documents(spark, sf_dir))
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(texts, 100)
    ]
    assert collect_sorted_by_id(queries.suffix_array_dedup(spark, sf_dir)) == expected
