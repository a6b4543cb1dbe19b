from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support.frames import frame
from trackmill.llm import queries
from trackmill.llm.arrays import lengths_to_offsets
from trackmill.llm.language import LanguageModel, viterbi_decode, identify_languages

# Synthetic languages: two share the Latin script and one uses Cyrillic.
LANGUAGES = {
    "aa": RandomTextGenerator(1, "aeioklmn"),
    "bb": RandomTextGenerator(2, "aeurstvz"),
    "cc": RandomTextGenerator(3, "абвгдежз"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generator.text(300))
        for lang, generator in LANGUAGES.items()
        for _ in range(5)
    ]
    rows += [
        ("aa", LANGUAGES["aa"].text(900)),
        (None, "unlabelled"),
        ("dd", None),
        ("ee", "123"),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(frame(spark, "lang string, text string", rows))
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.normal(size=(offsets[-1], 3))
    scores[::5, 1] = -np.inf
    states = viterbi_decode(scores, offsets, 0.8)
    for start, end in zip(offsets, offsets[1:]):

        def score_path(path):
            switches = np.count_nonzero(np.diff(path))
            return (
                sum(row[state] for row, state in zip(scores[start:end], path))
                - 0.8 * switches
            )

        assert tuple(states[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_fit_ignores_null_labels_and_texts_without_letters(model):
    assert model.languages[0] == "aa" and set(model.languages) == set(LANGUAGES)


def test_segments_mixed_text_into_language_spans(spark, model):
    word_counts = [("aa", 30), ("bb", 80), ("cc", 1), ("aa", 20)]
    parts = [(lang, LANGUAGES[lang].text(num_words)) for lang, num_words in word_counts]
    text = "😀 " + ", ".join(part for _, part in parts).upper()
    [row] = identify_languages(make_documents(spark, [text]), model).collect()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in row.spans
    ] == parts
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.7


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    docs = make_documents(
        spark, [f"{LANGUAGES['aa'].text(20)} rust {LANGUAGES['aa'].text(20)}"]
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=3).first().spans) == 3


def test_handles_edge_case_rows(spark, model):
    long_text = LANGUAGES["bb"].text(40_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "12 !?"),
        (3, "語語"),
        (4, long_text),
        (5, "где"),
        (5, "где"),
    ]
    result = collect_sorted_by_id(
        identify_languages(
            make_documents_with_ids(spark, [*rows, (None, "где")]), model
        )
    )
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["aa", "bb"] + ["cc"] * 3
    assert [row.score for row in result] == [0] * 4 + [1] * 4
    assert result[3].spans == [(0, 2, "und")]
    assert identify_languages(make_documents(spark, [None]), model).collect() == [
        (0, "und", 0, [])
    ]


def test_handles_empty_input(spark, model):
    untrained = LanguageModel.fit(frame(spark, "lang string, text string", []))
    assert identify_languages(make_documents(spark, ["abc"]), untrained).collect() == [
        (0, "und", 0, [])
    ]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels = queries.read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.language_id(spark, sf_dir).filter("held_out").join(labels, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
