"""Helpers for applying NumPy functions to a DataFrame in Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trackmill
from trackmill.llm.arrays import balanced_slices, lengths_to_offsets, run_offsets
from trackmill.session import settings
from trackmill.sources.scratch import spool

Columns = Mapping[str, Any]

BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 16

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_docs_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids. Null text becomes empty."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table and clean up its shuffle files.

    A job that shuffles the corpus several times then needs disk space for one shuffle at a time.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spool(df)


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add the library's location to the Python workers' `PYTHONPATH` in local mode.

    On a cluster, the library must be installed or shipped with `--py-files`.
    """
    sc = spark.sparkContext
    package_root = str(Path(trackmill.__file__).parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and package_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, package_root])
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to values."""
    ensure_importable_on_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            table = pa.table({name: columns[name] for name in arrow_schema.names})
            if table.num_rows:
                yield from table.cast(arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of rows containing about `batch_bytes` of `text`."""
    return map_partitions(
        df,
        lambda batches: map(func, split_batches_by_bytes(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = 1,
    payload: str | None = None,
) -> DataFrame:
    """Repartition by the integer column `key_col` and apply `func` to batches of complete groups.

    Small groups are batched together up to about `batch_bytes` of the binary column `payload`; by
    default each group gets its own batch. The caller must ensure that group sizes are bounded.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(func, _rebatch_by_key(batches, key_col, payload, batch_bytes))

    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), process_partition, schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to about `batch_bytes` of valid UTF-8 at a time."""
    ensure_importable_on_workers(spark)

    @arrow_udf(return_type)
    def run(texts: pa.Array) -> pa.Array:
        slices = balanced_slices(_estimate_row_bytes(texts), batch_bytes) or [
            slice(0, 0)
        ]
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return lambda text: run(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `batch_bytes` of `text`."""
    for batch in batches:
        for row_slice in balanced_slices(
            _estimate_row_bytes(batch["text"]), batch_bytes
        ):
            yield batch[row_slice]


def sum_counts(
    df: DataFrame,
    update_counts: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum per-partition counter arrays of a fixed `shape`, filled in place by `update_counts`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        update_counts(batches, counters)
        nonzero_indices = np.flatnonzero(counters)
        yield {"cell": nonzero_indices, "count": counters.ravel()[nonzero_indices]}

    partial_counts = map_partitions(df, count_partition, "cell long, count long")
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.ravel()[table["cell"].to_numpy()] = table["count"].to_numpy()
    return totals


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_col: str,
    payload: str | None,
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_col`, splitting at the first key change after `batch_bytes`."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        sizes = (
            _estimate_row_bytes(batch[payload])
            if payload
            else np.full(len(keys), ROW_BYTES)
        )
        offsets = lengths_to_offsets(sizes)
        group_starts = run_offsets(keys)[int(keys[0] == last_key) : -1]
        group_offsets, start = offsets[group_starts], 0
        while True:
            group_index = np.searchsorted(
                group_offsets, offsets[start] + batch_bytes - buffered_bytes
            )
            if group_index == len(group_starts):
                break
            yield pa.concat_batches([*buffer, batch[start : group_starts[group_index]]])
            buffer = []
            buffered_bytes = 0
            start = group_starts[group_index]
        buffer.append(batch[start:])
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
