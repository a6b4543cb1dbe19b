"""Find duplicate keys in a corpus and the first occurrence of each.

There are tens of keys per kilobyte of text and most are unique, so they are shuffled as packed
binary blobs, one per batch and hash bucket, instead of one row each. A key that is frequent within
a batch sends only a representative (its first occurrence, with a count) to its bucket. The other
occurrences are salted across buckets and joined back to the representative's result afterwards,
so no task ever receives all occurrences of a hot key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh64_intdigest

from trackmill.llm.arrays import lengths_to_offsets, run_offsets
from trackmill.llm.batches import (
    Columns,
    split_batches_by_bytes,
    map_groups,
    map_partitions,
    stored,
)
from trackmill.session import shuffle_partitions

_TEXT_BYTES = 1 << 18
_BATCH_OCCURRENCES = 1 << 19
_BUCKET_OCCURRENCES = 1 << 18
_FREQUENT_IN_BATCH = 4


def repeated_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Columns],
    fields: Sequence[str],
    keys_per_byte: float,
) -> DataFrame:
    """Return one row per occurrence of each key that occurs at least twice.

    `extract_keys` maps a batch of `texts` to occurrences: an unsigned 64-bit `key`, a `doc_id`, and
    the int `fields`, which must include `start`. The result has `doc_id` and `fields`, the same
    columns prefixed with `first_` for the key's earliest occurrence, and the key's total count in
    `occurrences`. `keys_per_byte` is the estimated key density of `text`, used to size the buckets.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = int(total_bytes * keys_per_byte / _BUCKET_OCCURRENCES)
    packer = _PackedOccurrences(
        tuple(fields), max(min_buckets, 4 * shuffle_partitions(texts.sparkSession))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            packer.deal,
            packer.gather(
                map(extract_keys, split_batches_by_bytes(batches, _TEXT_BYTES))
            ),
        )

    location_cols = {"doc_id": "long", **dict.fromkeys(fields, "int")}
    agg_cols = {
        **{f"first_{name}": dtype for name, dtype in location_cols.items()},
        "occurrences": "long",
    }
    column_types = {
        **location_cols,
        **agg_cols,
        "weight": "int",
        "key": "long",
        "batch": "long",
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    # Packing depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    packed = map_partitions(
        sorted_texts, pack_partition, "bucket long, batch long, pack binary"
    )
    resolved = stored(map_groups(packed, "bucket", packer.resolve, schema))

    weight = col("weight")
    join_keys = ["key", "batch"]
    representatives = (
        resolved.filter(weight > 1).select(*join_keys, *agg_cols).distinct()
    )
    salted = (
        resolved.filter(weight == 0)
        .select(*location_cols, *join_keys)
        .join(representatives, join_keys)
    )
    return (
        resolved.filter(weight > 0)
        .select(*location_cols, *agg_cols)
        .union(salted.select(*location_cols, *agg_cols))
    )


@dataclass(frozen=True)
class _PackedOccurrences:
    """Packs and aggregates records. A record's `weight` is how many occurrences it represents."""

    fields: tuple[str, ...]
    buckets: int

    @property
    def _record(self) -> np.dtype:
        int_fields = [(name, "<i4") for name in (*self.fields, "weight")]
        return np.dtype([("key", "<u8"), ("doc_id", "<i8"), *int_fields])

    def gather(self, occurrences: Iterable[Columns]) -> Iterator[np.ndarray]:
        """Buffer occurrences into batches of records."""
        pending, count = [], 0
        for columns in occurrences:
            records = np.empty(len(columns["key"]), self._record)
            for name in ("key", "doc_id", *self.fields):
                records[name] = columns[name]
            pending.append(records)
            count += len(records)
            if count >= _BATCH_OCCURRENCES:
                yield np.concatenate(pending)
                pending, count = [], 0
        if count:
            yield np.concatenate(pending)

    def deal(self, records: np.ndarray) -> Columns:
        """Hash-partition a batch of records into one packed blob per bucket, salting hot keys."""
        indices = np.arange(len(records))
        first_indices = _first_occurrence_indices(records)
        counts = np.bincount(first_indices, minlength=len(records))
        records["weight"] = np.where(
            counts[first_indices] >= _FREQUENT_IN_BATCH, counts, 1
        )
        salt = np.where(records["weight"] == 0, indices, 0).astype(np.uint64)
        buckets = ((records["key"] + salt) % np.uint64(self.buckets)).astype(np.int64)

        buckets, order = np.divmod(
            np.sort(buckets * len(records) + indices), len(records)
        )
        rows = records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
        offsets = run_offsets(buckets)
        # Transpose into byte planes so that the high bytes of ids and offsets compress well.
        blobs = [
            rows[start:stop].T.tobytes() for start, stop in zip(offsets, offsets[1:])
        ]
        # Many batches may start in the same document, so hash all records to get the batch id.
        batch_ids = np.full(len(blobs), xxh64_intdigest(rows.ravel()) >> 1, np.int64)
        return {"bucket": buckets[offsets[:-1]], "batch": batch_ids, "pack": blobs}

    def resolve(self, bucket: pa.RecordBatch) -> Columns:
        """Return a bucket's duplicate-key records with each key's first occurrence and count.

        Salted records (weight 0) are passed through to be joined to their representative later.
        """
        planes = [
            np.frombuffer(blob, np.uint8).reshape(self._record.itemsize, -1)
            for blob in bucket["pack"].to_pylist()
        ]
        records = np.frombuffer(
            b"".join(plane.T.tobytes() for plane in planes), self._record
        )
        batch_ids = np.repeat(
            bucket["batch"].to_numpy(), [plane.shape[1] for plane in planes]
        )
        first_indices = _first_occurrence_indices(records)
        totals = np.bincount(first_indices, records["weight"])[first_indices].astype(
            np.int64
        )

        output_indices = np.flatnonzero((totals > 1) | (records["weight"] == 0))
        output_records = records[output_indices]
        first_records = records[first_indices[output_indices]]
        is_hot = output_records["weight"] != 1
        location_cols = ("doc_id", *self.fields)
        return {
            **{name: output_records[name] for name in (*location_cols, "weight")},
            **{f"first_{name}": first_records[name] for name in location_cols},
            "occurrences": totals[output_indices],
            "key": output_records["key"].astype(np.int64) * is_hot,
            "batch": batch_ids[output_indices] * is_hot,
        }


def _first_occurrence_indices(records: np.ndarray) -> np.ndarray:
    """For each record, return the index of its key's first occurrence by (`doc_id`, `start`)."""
    order = np.argsort(records["key"])
    counts = np.diff(run_offsets(records["key"][order]))
    repeated, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    sort_keys = [records[name][repeated] for name in ("start", "doc_id", "key")]
    repeated = repeated[np.lexsort(sort_keys)]
    first_indices = np.arange(len(records))
    first_indices[repeated] = np.repeat(
        repeated[lengths_to_offsets(counts)[:-1]], counts
    )
    return first_indices
