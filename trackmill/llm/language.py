"""Span-level language identification for mixed-language text.

Each word is scored by its character n-grams against the languages that use its script. The Viterbi
algorithm then finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from trackmill.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from trackmill.llm.batches import (
    BATCH_BYTES,
    split_batches_by_bytes,
    sum_counts,
    make_text_udf,
)
from trackmill.llm.texts import to_list_array

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script id 0 is reserved for non-letters, and 1 for letters in unlisted scripts.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_RADIUS = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.01
_SCORING_BYTES = 1 << 17
_PATH_BYTES = 8 << 20

_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: int, end: int, lang: string>>>"
)


@cache
def _build_script_table() -> np.ndarray:
    scripts = np.ones(0x110000, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return scripts * np.strings.isalpha(
        np.arange(len(scripts), dtype=np.uint32).view("U1")
    )


class _LetterRuns:
    """A batch of texts tokenized into words: lowercased runs of letters in the same script."""

    def __init__(self, texts: pa.Array) -> None:
        padding = " " * _NGRAM_RADIUS
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            padding.join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        scripts = _build_script_table().take(code_points)
        runs = run_offsets(scripts)
        is_word = scripts[runs[:-1]] > 0
        starts = runs[:-1][is_word]
        self.lengths = np.diff(runs)[is_word]
        text_offsets = _NGRAM_RADIUS + lengths_to_offsets(
            np.array([len(text) + _NGRAM_RADIUS for text in lowered], np.int64)
        )

        self.scripts = scripts[starts]
        self.per_text = np.diff(np.searchsorted(starts, text_offsets))
        self.starts = starts - np.repeat(text_offsets[:-1], self.per_text)
        self._letters = code_points * (scripts > 0)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hash buckets of the n-grams centered on each letter, for n = 1, 3, then 5."""
        size = max(len(self._letters) - 2 * _NGRAM_RADIUS, 0)
        shifted = [
            self._letters[shift : shift + size]
            for shift in range(2 * _NGRAM_RADIUS + 1)
        ]
        positions = np.flatnonzero(shifted[_NGRAM_RADIUS] > 0)
        hashes = shifted[_NGRAM_RADIUS] * _HASH_MULTIPLIER
        for radius in range(_NGRAM_RADIUS + 1):
            if radius:
                hashes = (hashes + shifted[_NGRAM_RADIUS - radius]) * _HASH_MULTIPLIER
                hashes = (hashes + shifted[_NGRAM_RADIUS + radius]) * _HASH_MULTIPLIER
            yield (hashes.take(positions) >> (32 - _FEATURE_BITS)).astype(np.intp)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best-path state for each row of `scores`, with a `penalty` per state change.

    `offsets` delimits independent sequences. They are sorted longest first and decoded in lockstep,
    so each time step is vectorized across all sequences.
    """
    lengths = np.diff(offsets)
    num_active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = lengths_to_offsets(num_active)
    seq_starts = offsets[np.argsort(-lengths, kind="stable")]
    rows = seq_starts[
        concat_ranges(np.zeros_like(num_active), num_active)
    ] + offsets_to_segment_ids(step_offsets)

    # Forward pass: compute each state's score relative to the best state after each word.
    trellis = np.ascontiguousarray(scores[rows].T)
    steps = [
        slice(start, stop)
        for start, stop in zip(step_offsets.tolist(), step_offsets[1:].tolist())
    ]
    previous = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for step in steps:
        current = trellis[:, step]
        current += np.maximum(previous[:, : current.shape[1]], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    path = trellis.argmax(axis=0)
    can_stay = trellis >= -penalty
    columns = np.arange(len(rows))
    for step, next_step in zip(steps[-2::-1], steps[:0:-1]):
        next_states = path[next_step]
        active = slice(step.start, step.start + len(next_states))
        np.copyto(
            path[active], next_states, where=can_stay[next_states, columns[active]]
        )
    states = np.empty_like(path)
    states[rows] = path
    return states


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram statistics and script usage for each language (about 0.5 MB per language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(cls, training_docs: DataFrame) -> Self:
        """Fit a model on `text` and `lang`, ignoring rows with no label or no letters."""
        lang = col("lang").cast("string")
        text = make_valid_utf8(col("text").cast("string"))
        docs = training_docs.select(lang.alias("lang"), text.alias("text")).filter(
            lang.isNotNull()
        )
        labels = sorted(
            row.lang for row in docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        def update_counts(
            batches: Iterator[pa.RecordBatch], counters: np.ndarray
        ) -> None:
            for batch in split_batches_by_bytes(batches, BATCH_BYTES):
                for label in batch["lang"].unique():
                    words = _LetterRuns(
                        batch["text"].filter(pc.equal(batch["lang"], label))
                    )
                    lang_counts = counters[labels.index(label.as_py())]
                    np.add.at(lang_counts[_NUM_FEATURES:], words.scripts, words.lengths)
                    for buckets in words.features():
                        lang_counts[:_NUM_FEATURES] += np.bincount(
                            buckets, minlength=_NUM_FEATURES
                        )

        counts = sum_counts(
            docs.dropna(), update_counts, (len(labels), _NUM_FEATURES + _NUM_SCRIPTS)
        )
        letter_counts = counts[:, _NUM_FEATURES:].sum(axis=1)
        # Sort by descending letter count so that ties go to the most common language.
        order = np.argsort(-letter_counts, kind="stable")[
            : np.count_nonzero(letter_counts)
        ]
        freqs = counts[order] / letter_counts[order, None]
        ngram_freqs = freqs[:, :_NUM_FEATURES]
        background = ngram_freqs.sum(axis=0) / max(len(order), 1) + 1 / _NUM_FEATURES
        return cls(
            tuple(labels[index] for index in order),
            np.log(ngram_freqs + _SMOOTHING * background).astype(np.float32),
            freqs[:, _NUM_FEATURES:] >= _MIN_SCRIPT_SHARE,
        )

    def column(
        self, spark: SparkSession, text: Column, switch_penalty: float = 20.0
    ) -> Column:
        """Return a struct column of `lang_pred`, `score` and `spans`; see `identify_languages`."""
        model = spark.sparkContext.broadcast(self)
        batch_bytes = _PATH_BYTES // max(len(self.languages) // 4, 1)
        predict_udf = make_text_udf(
            spark,
            lambda texts: model.value.label(texts, switch_penalty),
            _PREDICTION_TYPE,
            batch_bytes,
        )
        return predict_udf(text)

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Predict `lang_pred`, `score` and `spans` for a batch of non-null texts."""
        if not self.languages or len(texts) == 0:
            return self._unlabelled(len(texts))
        sizes = pc.binary_length(texts).to_numpy() + 1
        chunks = [
            self._score_words(texts[chunk])
            for chunk in balanced_slices(sizes, _SCORING_BYTES)
        ]
        word_counts, starts, lengths, is_known, scores = map(
            np.concatenate, zip(*chunks)
        )
        offsets = lengths_to_offsets(word_counts)
        text_indices = offsets_to_segment_ids(offsets)
        states = viterbi_decode(scores, offsets, switch_penalty)

        runs = run_offsets(text_indices, states, is_known)
        first, last = runs[:-1], runs[1:] - 1
        span_scores = np.add.reduceat(scores, first, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = (
            odds[np.arange(len(first)), states[first]]
            / odds.sum(axis=1)
            * is_known[first]
        )
        letter_counts = np.add.reduceat(lengths, first)
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (text_indices[first], states[first]),
            letter_counts * confidence,
        )
        total_letters = np.bincount(text_indices[first], letter_counts, len(texts))

        labels = pa.array([*self.languages, UNDETERMINED])
        unknown_index = len(self.languages)
        return _build_predictions(
            labels.take(
                np.where(
                    total_letters > 0, weighted_counts.argmax(axis=1), unknown_index
                )
            ),
            np.minimum(weighted_counts.max(axis=1) / np.maximum(total_letters, 1), 1.0),
            np.searchsorted(first, offsets),
            (starts[first], starts[last] + lengths[last]),
            labels.take(np.where(is_known[first], states[first], unknown_index)),
        )

    def _score_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = _LetterRuns(texts)
        features = list(words.features())
        word_offsets = lengths_to_offsets(words.lengths)[:-1]
        candidates = self.uses_script[:, words.scripts]
        scores = np.full(candidates.shape, -np.inf, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            letter_scores = sum(
                self.log_probabilities[language].take(buckets) for buckets in features
            )
            word_scores = np.add.reduceat(letter_scores, word_offsets) / len(features)
            np.copyto(scores[language], word_scores, where=candidates[language])
        is_known = candidates.any(axis=0)
        scores[:, ~is_known] = 0
        return words.per_text, words.starts, words.lengths, is_known, scores.T

    @staticmethod
    def _unlabelled(num_texts: int) -> pa.StructArray:
        labels = pa.array([UNDETERMINED] * num_texts, pa.string())
        empty = np.zeros(0)
        return _build_predictions(
            labels,
            np.zeros(num_texts),
            np.zeros(num_texts + 1),
            (empty,) * 2,
            labels[:0],
        )


def _build_predictions(
    languages: pa.Array,
    scores: np.ndarray,
    span_offsets: np.ndarray,
    span_bounds: tuple[np.ndarray, np.ndarray],
    span_languages: pa.Array,
) -> pa.StructArray:
    fields = [*(bound.astype(np.int32) for bound in span_bounds), span_languages]
    spans = to_list_array(
        span_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
    return pa.StructArray.from_arrays(
        [languages, scores, spans], ["lang_pred", "score", "spans"]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return each row's `doc_id` and the languages detected in its full `text`, without a shuffle.

    `spans` holds each span's `lang`, `start` and exclusive `end`, measured in code points.
    `lang_pred` is the language with the highest letter count, weighted by the model's confidence in
    each span, and `score` is that count as a fraction of all letters. Ties go to the language with
    more training text. `switch_penalty` is the cost of a language switch, in natural log odds.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model is
    empty. Words in a script that no language uses form `und` spans and lower the score. Rows with
    null ids and duplicate rows are preserved.
    """
    prediction = model.column(docs.sparkSession, col("text"), switch_penalty)
    return docs.select("doc_id", prediction.alias("labelling")).select(
        "doc_id", "labelling.*"
    )
