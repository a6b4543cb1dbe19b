from itertools import combinations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    RandomTextGenerator,
    collect_sorted_by_id,
    count_retried_pairs,
    record_stored_row_counts,
    make_merged_word_texts,
    with_conflicting_columns,
)
from tests.support.frames import frame
from trackmill.llm.batches import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, corpus_dir, rows, benchmark_text):
    records = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    docs = with_conflicting_columns(frame(spark, SCHEMA, records))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = frame(spark, "item_id long, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return docs


def test_each_stage_filters_expected_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    generator = RandomTextGenerator(1)
    clean_text = generator.text(300)
    passage = generator.text(60)
    benchmark_text = generator.text(25)
    prefix = generator.text(200)
    long_text = generator.text(30_000)
    rows = [
        (0, f"{clean_text} {passage}", "aa"),
        (1, None, "aa"),
        (2, "1 2 3 ?", "aa"),
        (3, "где же", None),
        (4, f"{clean_text}\n{passage}", "aa"),
        (5, f"{prefix} {passage}", "aa"),
        (6, passage, "aa"),
        (7, f"{generator.text(100)} {benchmark_text}", "aa"),
        (8, long_text, None),
        (8, long_text, None),
        (None, generator.text(80), "aa"),
    ]
    docs = input_docs = corpus(spark, tmp_path, rows, benchmark_text)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])

    assert ids_by_stage == [
        [0, 4, 5, 6, 7, 8, 8, None],
        [0, 5, 6, 7, 8],
        [0, 5, 7, 8],
        [0, 5, 8],
    ]
    expected = [rows[0][1], f"{prefix} ", long_text]
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(docs)] == [
        (t, len(t)) for t in expected
    ]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {0, 5, 8}


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [3, 3]),
        ("simhash_dedup", [1, 3]),
        ("substring_dedup", [1, 2, 3, 3]),
        ("decontamination", [1, 2, 3, 3]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, at_scale, name, expected
):
    texts = {1: None, 2: "", 3: "word", None: None}
    rows = [(doc_id, texts[doc_id], None) for doc_id in (1, 2, 3, 3, None)]
    docs = corpus(spark, tmp_path, rows, None)
    result = collect_sorted_by_id(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    )
    assert [row.doc_id for row in result] == expected
    assert name == "packing" or all(row.text == texts[row.doc_id] for row in result)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    corpus(spark, tmp_path, [], "an item of five words")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_passage_removal_avoids_pair_explosion_on_repeated_words(spark, monkeypatch):
    runs = [" ".join([f"w{i}"] * 25) for i in range(20)]
    rows = list(enumerate(map(" ".join, combinations(runs, 2))))
    docs = frame(spark, "doc_id long, text string", [*rows, (len(rows), rows[-1][1])])
    retried_pair_counts = count_retried_pairs(monkeypatch)
    assert (
        collect_sorted_by_id(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
        == rows
    )
    assert sum(retried_pair_counts) < len(rows)


def test_passage_removal_avoids_pair_explosion_on_similar_documents(spark, monkeypatch):
    rows = list(enumerate(make_merged_word_texts(300)))
    row_counts = record_stored_row_counts(monkeypatch)
    docs = frame(spark, "doc_id long, text string", [*rows, (len(rows), rows[-1][1])])
    assert (
        collect_sorted_by_id(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
        == rows
    )
    assert max(row_counts) < 10 * len(rows)
