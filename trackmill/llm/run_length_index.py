"""The r-index of Gagie, Navarro and Prezza (2018), for one shard of repetitive text.

Repeated contexts produce runs of equal symbols in the Burrows-Wheeler transform (BWT). Suffix array
samples at both ends of each run are enough to recover, for every position, the lexicographically
preceding suffix and the length of their longest common prefix (LCP).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from trackmill.llm.arrays import balanced_slices, concat_ranges, run_offsets
from trackmill.llm.texts import TextBatch

_TERMINAL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_PRESORTED_SYMBOLS = 4
_STREAMED_POSITIONS = 1 << 18


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of `symbols`, with text positions for each run's first and last row.

    In `symbols`, every text is followed by a separator, and the last one by a terminal as well.
    """

    symbols: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Index a batch of texts. The suffix array is discarded after sampling run boundaries."""
        shifted = texts.codes.astype(np.uint16) + _FIRST_BYTE
        separated = np.insert(shifted, texts.offsets[1:], _SEPARATOR)
        symbols = np.append(separated, np.uint16(_TERMINAL))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        runs = run_offsets(bwt)
        firsts, lasts = runs[:-1], runs[1:] - 1
        return cls(
            symbols, bwt[firsts], np.diff(runs), suffixes[firsts], suffixes[lasts]
        )

    def matching_statistics(
        self, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of positions in text order, with their sources and match lengths.

        The source is the lexicographically preceding suffix. Matches stop at the end of a text, and
        lengths are exact up to `limit`. Between run heads, the source advances with the position
        and the match length decreases by one, so symbols are compared only once per run.
        """
        starts, sources = _sort_pairs(self.first_samples, np.roll(self.last_samples, 1))
        interval_lengths = np.diff(starts, append=len(self.symbols))
        for block in balanced_slices(interval_lengths, _STREAMED_POSITIONS):
            counts = interval_lengths[block]
            shifts = sources[block] - starts[block]
            lasts = starts[block] + counts - 1
            match_ends = lasts + self._common_lengths(lasts, lasts + shifts, limit)
            positions = concat_ranges(starts[block], counts)
            lengths = np.minimum(np.repeat(match_ends, counts) - positions, limit)
            yield positions, positions + np.repeat(shifts, counts), self._clip(
                positions, lengths
            )

    def equal_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start positions of repeated `length`-byte windows and their group ids.

        Two positions have the same group id if and only if their windows are equal.
        """
        parents = np.arange(len(self.symbols))
        is_repeated = np.zeros(len(parents), bool)
        for positions, sources, lengths in self.matching_statistics(length):
            is_full_match = lengths >= length
            positions = positions[is_full_match]
            sources = sources[is_full_match]
            parents[positions] = sources
            is_repeated[positions] = is_repeated[sources] = True
        repeated = active = np.flatnonzero(is_repeated)
        # Equal windows form a chain of sources. Pointer jumping resolves each to the chain's root.
        while len(active):
            grandparents = parents[parents[active]]
            parents[active] = grandparents
            active = active[parents[grandparents] != grandparents]
        return repeated, parents[repeated]

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for length in range(1, limit + 1):
            matches = np.flatnonzero(self.symbols[left] == self.symbols[right])
            if len(matches) == 0:
                break
            active = active[matches]
            left = left[matches] + 1
            right = right[matches] + 1
            lengths[active] = length
        return lengths

    def _clip(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Truncate the match lengths of consecutive `positions` at the next separator."""
        lookahead = self.symbols[positions[0] : positions[-1] + lengths.max() + 1]
        stops = np.append(np.flatnonzero(lookahead < _FIRST_BYTE), len(lookahead))
        next_stops = np.repeat(stops, np.diff(stops, prepend=-1))[: len(positions)]
        return np.minimum(lengths, positions[0] + next_stops - positions)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end in a unique smallest symbol.

    Each step sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    prefix_length = _PRESORTED_SYMBOLS
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    ranks = np.empty(size, np.int32)
    rows = suffixes = np.arange(size)
    while len(suffixes):
        keys, suffixes = _sort_pairs(keys, suffixes)
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ranks.take(tied) * size + ranks[prefix_length:].take(suffixes)
        prefix_length *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative pairs by key, bit-packing them when they fit for a 3x speedup."""
    value_bits = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
