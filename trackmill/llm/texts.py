"""Text batches stored as flat byte arrays, with vectorised word and shingle hashing."""

import string
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from trackmill.llm.arrays import (
    GOLDEN_GAMMA,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps `separators` to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in one contiguous buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        if len(column) == 0:
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        """A uint8 view of the data buffer."""
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def prefixes(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to the first eight bytes of each byte range into an integer."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full content of each byte range."""
        hashes = (
            mix64(self.prefixes(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        range_indices = np.repeat(long_indices, chunk_counts)
        chunks = self.prefixes(
            starts[range_indices] + chunk_offsets,
            lengths[range_indices] - chunk_offsets,
        )
        chunk_hashes = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
        return mix64(hashes)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the content of each byte range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[Self, pa.Array]:
        """Remove possibly overlapping byte ranges from the texts at `text_indices`.

        Returns the remaining texts and a `SPANS_TYPE` column of the merged spans removed from each.
        """
        ends = np.minimum(ends, self.lengths[text_indices])
        non_empty = starts < ends
        # Leave a one-byte gap between texts so that ranges from different texts are not merged.
        padded_offsets = self.offsets + np.arange(len(self.offsets))
        shifts = padded_offsets[text_indices[non_empty]]
        starts, ends = merge_intervals(
            starts[non_empty] + shifts, ends[non_empty] + shifts
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        text_indices = np.searchsorted(padded_offsets, starts, side="right") - 1

        boundaries = np.column_stack(
            [starts - text_indices, ends - text_indices]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        remaining = self.codes[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        remaining_lengths = self.lengths - segment_sums(ends - starts, span_offsets)
        local_bounds = [
            (bound - padded_offsets[text_indices]).astype(np.int32)
            for bound in (starts, ends)
        ]
        spans = to_list_array(
            span_offsets, pa.StructArray.from_arrays(local_bounds, ["start", "end"])
        )
        return (
            type(self)(remaining.tobytes(), lengths_to_offsets(remaining_lengths)),
            spans,
        )

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. Text `i` contains words `offsets[i]` to `offsets[i + 1]`."""

    folded: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, translation: bytes = WHITESPACE_TRANSLATION) -> Self:
        """Lowercase A-Z and split on ASCII whitespace.

        Pass `PUNCTUATION_TRANSLATION` to also split on ASCII punctuation.
        """
        normalised = TextBatch(texts.data.translate(translation), texts.offsets)
        in_word = normalised.codes != ord(" ")
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(normalised, starts, ends, np.searchsorted(starts, texts.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.folded.hashes(self.starts, self.ends - self.starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def shingles(self, size: int) -> np.ndarray:
        """Hash the shingle of `size` words starting at each word position.

        The last `size - 1` shingles of a text extend past its end, so callers must skip them.
        """
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= GOLDEN_GAMMA
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
