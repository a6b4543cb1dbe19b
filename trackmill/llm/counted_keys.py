"""Count hashed tokens across a corpus and sum per-token values for each text.

The token table grows with the corpus, so only a bounded number of its most frequent rows are
broadcast. The remaining tokens are joined, and are too rare to skew the join.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from trackmill.llm.arrays import run_offsets, segment_sums
from trackmill.llm.batches import (
    BATCH_BYTES,
    Columns,
    split_batches_by_bytes,
    map_partitions,
    map_texts,
    stored,
)
from trackmill.llm.texts import TextBatch

# Maps a batch of texts to their 64-bit keys and the offsets that delimit each text's keys.
KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1 << 20

_COUNT_BATCH_BYTES = 4 << 20


def count_keys(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count each `key` in `text` across all rows (`seen`) and training rows (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        keys, offsets = extract_keys(TextBatch.of(batch["text"]))
        unique_keys, total_counts = np.unique(keys, return_counts=True)
        is_held_out = ~batch["is_training"].to_numpy(zero_copy_only=False)
        held_out_keys, held_out_counts = np.unique(
            keys[np.repeat(is_held_out, np.diff(offsets))], return_counts=True
        )
        train_counts = total_counts.copy()
        train_counts[np.searchsorted(unique_keys, held_out_keys)] -= held_out_counts
        return {"key": unique_keys, "seen": total_counts, "trained": train_counts}

    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    texts = docs.select(col("text").cast("string"), training_flag)
    counts = map_texts(
        texts, count_batch, "key long, seen long, trained long", _COUNT_BATCH_BYTES
    )
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def sum_over_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return each row's `doc_id`, key count (`keys`) and sums of `value_cols` over its keys.

    `table` must be materialized and contain every `key` in the texts, along with its total count
    (`seen`) and the double-typed `value_cols`.
    """
    sc = docs.sparkSession.sparkContext
    frequent_keys = sc.broadcast(_FrequentKeys(table, value_cols, max_broadcast_keys))

    def split_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            yield from frequent_keys.value.split(
                batch, *extract_keys(TextBatch.of(batch["text"]))
            )

    row_id = monotonically_increasing_id().alias("row")
    texts = docs.select(row_id, col("doc_id").cast("long"), col("text").cast("string"))
    value_schema = "".join(f", {name} double" for name in value_cols)
    partials = stored(
        map_partitions(
            texts,
            split_keys,
            f"row long, doc_id long, key long, keys long{value_schema}",
        )
    )

    rare_keys = partials.drop(*value_cols).join(table.select("key", *value_cols), "key")
    rare_keys = rare_keys.withColumns(
        {name: col(name) * col("keys") for name in value_cols}
    )
    grouped = (
        partials.where(col("key").isNull())
        .unionByName(rare_keys)
        .groupBy("row", "doc_id")
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("keys", *value_cols))
    ).drop("row")


class _FrequentKeys:
    """Lookup table of values for the most frequent keys, capped at `max_keys` entries."""

    def __init__(
        self, table: DataFrame, value_cols: Sequence[str], max_keys: int
    ) -> None:
        frequency_bin = floor(8 * log2("seen"))
        # With eight bins per power of two, this collects a few hundred rows at most.
        histogram = sorted(table.groupBy(frequency_bin).count().collect(), reverse=True)
        num_bins = np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_keys, side="right"
        )
        is_frequent = (
            frequency_bin >= histogram[num_bins - 1][0] if num_bins else lit(False)
        )
        rows = table.where(is_frequent).select("key", *value_cols).toArrow()
        self._keys = rows["key"].to_numpy()
        # Missing keys map to index -1, so append a zero as their default value.
        self._values = {
            name: np.append(rows[name].to_numpy(), 0.0) for name in value_cols
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def split(
        self, batch: pa.RecordBatch, keys: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Columns]:
        """Yield per-text sums over the frequent keys, then per-text counts of each rare key."""
        indices = self._index.get_indexer(keys)
        rare_positions = np.flatnonzero(indices < 0)
        yield {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "key": pa.nulls(batch.num_rows),
            "keys": np.diff(offsets - np.searchsorted(rare_positions, offsets)),
            **{
                name: segment_sums(values.take(indices), offsets)
                for name, values in self._values.items()
            },
        }
        text_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
        keys = keys[rare_positions][np.lexsort([keys[rare_positions], text_indices])]
        runs = run_offsets(text_indices, keys)
        yield {
            "row": batch["row"].take(text_indices[runs[:-1]]),
            "doc_id": batch["doc_id"].take(text_indices[runs[:-1]]),
            "key": keys[runs[:-1]],
            "keys": np.diff(runs),
            **dict.fromkeys(self._values, pa.nulls(len(runs) - 1)),
        }
