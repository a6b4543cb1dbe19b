"""Removal of byte ranges from documents."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import StructType

from trackmill.llm.batches import Columns, map_texts
from trackmill.llm.texts import SPANS_TYPE, TextBatch


def remove_spans(texts: DataFrame, spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Remove possibly overlapping `spans` (`doc_id`, `start`, `end`) from each document's `text`.

    Replaces `text` with `n_bytes` (original length), `removed` (merged spans) and `kept` (remaining
    bytes). Other columns are preserved, and `extra_aggs` adds aggregates over each document's spans.
    """
    span_list = collect_list(struct("start", "end")).alias("spans")
    joined = texts.join(
        spans.groupBy("doc_id").agg(span_list, *extra_aggs), "doc_id", "left"
    )
    new_fields = StructType.fromDDL(f"n_bytes long, removed {SPANS_TYPE}, kept binary")
    schema = StructType(
        [*joined.drop("text", "spans").schema.toNullable(), *new_fields]
    )
    return map_texts(joined, _remove_spans_batch, schema)


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    texts = TextBatch.of(batch["text"])
    text_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    remaining, removed = texts.without(text_indices, starts, ends)
    input_cols = dict(zip(batch.column_names, batch.columns))
    return {
        **input_cols,
        "n_bytes": texts.lengths,
        "removed": removed,
        "kept": remaining.to_arrow(),
    }
