"""A unigram model used as a baseline for language model scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from trackmill.llm.arrays import GOLDEN_GAMMA
from trackmill.llm.batches import stored
from trackmill.llm.counted_keys import MAX_BROADCAST_KEYS, count_keys, sum_over_keys
from trackmill.llm.texts import TextBatch, WordBatch
from trackmill.sources.scratch import measure

_END_KEY = GOLDEN_GAMMA


def unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score each `text` with a unigram model trained on the rows where `is_training` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Tokens are identified by a 64-bit hash. Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary
    tokens), `train_tokens` (total training tokens) and `base_score`: the log10 probability of the
    text with add-0.5 smoothing over the vocabulary and a single unknown token.

    A null text is treated as empty, and a null `is_training` as false. Rows with null ids and
    duplicate rows are counted and preserved in the output.
    """
    train_count = col("trained")
    metrics = {"tokens": F.sum(train_count), "distinct": count_if(train_count > 0)}
    counts = measure(count_keys(docs, is_training, _token_keys), stored, **metrics)
    train_tokens = counts.metrics["tokens"] or 0
    vocab_size = counts.metrics["distinct"]
    value_cols = {
        "known": (train_count > 0).cast("double"),
        "base_score": log10(
            (train_count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        ),
    }
    token_scores = counts.frame.withColumns(value_cols)
    return sum_over_keys(
        docs, _token_keys, token_scores, list(value_cols), broadcast_keys
    ).select(
        "doc_id",
        col("keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _token_keys(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch.of(texts)
    keys = np.insert(words.hashes, words.offsets[1:], _END_KEY)
    return keys.view(np.int64), words.offsets + np.arange(len(words.offsets))
