"""Near-duplicate passage detection based on shingle overlap."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trackmill.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_Digest = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PAIR_BATCH_SIZE = 1 << 10
_SLOTS = 1 << 10
_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class ShingleIndex:
    """An index over the concatenated shingles of a set of excerpts, keyed by shingle value.

    Excerpt `i` has `shingle_counts[i]` shingles and belongs to `doc_ids[i]`. A passage is a window
    of `width` shingles, identified by its start position. A source of a passage is an excerpt from
    an earlier document that contains the passage's first and last shingles, and at least
    `min_overlap` of its shingles within a single window. Detection is guaranteed if the first and
    last shingles occur within `width - min_overlap` positions of that window.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        shingle_counts: np.ndarray,
        doc_ids: np.ndarray,
        width: int,
        min_overlap: int,
    ) -> None:
        self._width, self._needed = width, min_overlap
        self._offsets = lengths_to_offsets(shingle_counts)
        self._owners = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
        self._ranks = np.unique(doc_ids, return_inverse=True)[1][self._owners]
        # Use each shingle's first position as its ID, so nearby shingles rarely collide in a slot.
        _, first_indices, inverse = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._names = first_indices[inverse]
        self._contents = np.sort(self._names * len(self._offsets) + self._owners)
        slots = np.pad(self._names % _SLOTS, width - 1).astype(np.int16)
        self._slots = sliding_window_view(slots, 2 * width - 1)

    def sources(
        self, passages: np.ndarray, probes: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return a source excerpt for the passage at each position, or -1 if none is found.

        Only excerpts flagged in `is_candidate` are searched. `passages` has one entry per position
        in `probes`. Each passage is compared with the context around occurrences of its probe
        shingles, earliest document first, until a source is found. Shingles missing from the other
        side are all treated as equal, so copies edited at the same positions are compared once.
        """
        shingle_ids = self._names
        doc_ranks = self._ranks
        num_excerpts = len(is_candidate)
        is_candidate = is_candidate[self._owners]
        min_candidate_rank = np.full(len(shingle_ids), num_excerpts)
        max_query_rank = np.full(len(shingle_ids), -1)
        np.minimum.at(
            min_candidate_rank, shingle_ids[is_candidate], doc_ranks[is_candidate]
        )
        np.maximum.at(
            max_query_rank, shingle_ids[~is_candidate], doc_ranks[~is_candidate]
        )
        is_shared = np.where(
            is_candidate,
            doc_ranks < max_query_rank[shingle_ids],
            doc_ranks > min_candidate_rank[shingle_ids],
        )
        hash_ranges = _build_range_hasher(np.where(is_shared, shingle_ids + 2, 1))

        is_probed = np.isin(shingle_ids, shingle_ids[probes], kind="table")
        candidates = self._distinct(
            np.flatnonzero(is_candidate & is_shared & is_probed), hash_ranges
        )
        keys = shingle_ids[candidates] * num_excerpts + doc_ranks[candidates]
        candidate_starts = np.searchsorted(keys, shingle_ids[probes] * num_excerpts)
        candidate_counts = (
            np.searchsorted(
                keys, shingle_ids[probes] * num_excerpts + doc_ranks[probes]
            )
            - candidate_starts
        )
        query_hashes = hash_ranges(passages, passages + self._width) + mix64(
            shingle_ids[probes].astype(np.uint64)
        )

        # Deduplicate equivalent queries, keeping the one from the latest document. This is safe
        # because no earlier candidate contains its unshared shingles.
        pending = np.argsort(-doc_ranks[probes], kind="stable")
        no_match = num_excerpts * num_excerpts
        best_matches = np.full(len(shingle_ids), no_match)
        num_scanned = 0
        while len(
            pending := pending[
                (candidate_counts[pending] > num_scanned)
                & (best_matches[passages[pending]] == no_match)
            ]
        ):
            scan_limit = num_scanned + min(num_scanned + 1, _PAIR_BATCH_SIZE)
            _, first_indices, inverse = np.unique(
                query_hashes[pending], return_index=True, return_inverse=True
            )
            queries = pending[first_indices]
            results = np.full(len(first_indices), no_match)
            pair_counts = (
                np.minimum(candidate_counts[queries], scan_limit) - num_scanned
            )
            for batch in balanced_slices(pair_counts, _PAIR_BATCH_SIZE):
                query_indices = np.repeat(
                    np.arange(batch.start, batch.stop), pair_counts[batch]
                )
                positions = candidates[
                    concat_ranges(
                        candidate_starts[queries[batch]] + num_scanned,
                        pair_counts[batch],
                    )
                ]
                matches = self._matching(passages[queries[query_indices]], positions)
                positions = positions[matches]
                np.minimum.at(
                    results,
                    query_indices[matches],
                    doc_ranks[positions] * num_excerpts + self._owners[positions],
                )
            is_earlier = results[inverse] // num_excerpts < doc_ranks[passages[pending]]
            np.minimum.at(
                best_matches,
                passages[pending[is_earlier]],
                results[inverse[is_earlier]],
            )
            num_scanned = scan_limit
        return np.where(best_matches < no_match, best_matches % num_excerpts, -1)

    def _distinct(self, positions: np.ndarray, hash_ranges: _Digest) -> np.ndarray:
        """Deduplicate `positions`, keeping enough to cover every distinct passage containing one.

        The result is sorted by shingle and document.
        """
        positions = positions[
            np.lexsort([self._ranks[positions], self._names[positions]])
        ]
        # Keep the first and last occurrence of a shingle in each passage-sized block: a passage
        # that contains any of the occurrences also contains one of those two.
        excerpt_ids = self._owners[positions]
        is_endpoint = np.zeros(len(positions), bool)
        block_ids = (positions - self._offsets[excerpt_ids]) // self._width
        run_bounds = run_offsets(self._names[positions], excerpt_ids, block_ids)
        is_endpoint[run_bounds[:-1]] = is_endpoint[run_bounds[1:] - 1] = True
        positions = positions[is_endpoint]
        excerpt_ids = excerpt_ids[is_endpoint]

        context_radius = 2 * self._width - self._needed - 1
        context_starts = np.maximum(
            positions - context_radius, self._offsets[excerpt_ids]
        )
        context_ends = np.minimum(
            positions + context_radius + 1, self._offsets[excerpt_ids + 1]
        )
        context_hashes = hash_ranges(context_starts, context_ends) + mix64(
            (positions - context_starts).astype(np.uint64)
        )
        return positions[np.sort(np.unique(context_hashes, return_index=True)[1])]

    def _matching(self, passages: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the indices of the matching (passage, position) pairs.

        A pair matches if a window containing the position qualifies its excerpt as a source.
        """
        width = self._width
        shingle_ids = self._names
        excerpt_ids = self._owners[positions]
        pairs = np.arange(len(passages))
        for offset in (0, width - 1):
            endpoint_keys = (
                shingle_ids[passages[pairs] + offset] * len(self._offsets)
                + excerpt_ids[pairs]
            )
            found_keys = self._contents.take(
                self._contents.searchsorted(endpoint_keys), mode="clip"
            )
            pairs = pairs[found_keys == endpoint_keys]

        # Prefilter by hash slot: counting hits in a passage's slots gives an upper bound on overlap.
        rows = np.arange(len(pairs))[:, None] * _SLOTS
        is_occupied = np.zeros(len(pairs) * _SLOTS, bool)
        is_occupied[rows + self._slots[passages[pairs], width - 1 :]] = True
        slot_hits = is_occupied.take(rows + self._slots[positions[pairs]])
        prefix_sums = np.cumulative_sum(
            slot_hits, axis=1, dtype=np.int32, include_initial=True
        )
        rows, window_offsets = np.divmod(
            np.flatnonzero(
                prefix_sums[:, width:] - prefix_sums[:, :width] >= self._needed
            ),
            width,
        )
        pairs = pairs[rows]
        window_starts = positions[pairs] + window_offsets - width + 1
        excerpt_starts = self._offsets[excerpt_ids[pairs]]
        excerpt_ends = self._offsets[excerpt_ids[pairs] + 1]
        in_bounds = (window_starts >= excerpt_starts) & (
            window_starts + width <= excerpt_ends
        )
        pairs = pairs[in_bounds]
        window_starts = window_starts[in_bounds]

        # Check each pair's middle window first, as it is usually enough to confirm a match.
        run_bounds = run_offsets(pairs)
        windows = sliding_window_view(shingle_ids, width)
        is_matched = np.zeros(len(passages), bool)
        for indices in ((run_bounds[:-1] + run_bounds[1:]) // 2, np.arange(len(pairs))):
            indices = indices[~is_matched[pairs[indices]]]
            meets_threshold = has_min_overlap(
                windows[passages[pairs[indices]]],
                windows[window_starts[indices]],
                self._needed,
            )
            is_matched[pairs[indices[meets_threshold]]] = True
        return np.flatnonzero(is_matched)


def _build_range_hasher(values: np.ndarray) -> _Digest:
    """Return a function that computes 64-bit hashes of ranges of `values`, which must be positive."""
    terms = (
        mix64(values.astype(np.uint64)) * np.full(len(values), GOLDEN_GAMMA).cumprod()
    )
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    inverse_powers = np.full(len(values), _INVERSE_GOLDEN).cumprod()
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def has_min_overlap(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Return whether each pair of rows shares at least `min_overlap` values, counting duplicates."""
    meets_threshold = (left == right).sum(axis=1) >= min_overlap
    remaining = np.flatnonzero(~meets_threshold)
    # Tag each value's side in the lowest bit and sort both sides together, so each run of equal
    # values gives that value's left and right counts.
    merged = np.sort(np.hstack([left[remaining] << 1, right[remaining] << 1 | 1]))
    meets_threshold[remaining] = ((merged[:, 1:] ^ merged[:, :-1]) == 1).sum(
        axis=1
    ) >= min_overlap
    is_unresolved = ~meets_threshold[remaining] & (merged[:, 1:] == merged[:, :-1]).any(
        axis=1
    )
    remaining = remaining[is_unresolved]
    merged = merged[is_unresolved].ravel()
    rows = np.repeat(np.arange(len(remaining)), 2 * left.shape[1])
    run_bounds = run_offsets(rows, merged >> 1)
    right_counts = np.diff(lengths_to_offsets((merged & 1).astype(bool))[run_bounds])
    shared_counts = np.minimum(right_counts, np.diff(run_bounds) - right_counts)
    meets_threshold[remaining] = (
        np.bincount(rows[run_bounds[:-1]], shared_counts, len(remaining)) >= min_overlap
    )
    return meets_threshold
