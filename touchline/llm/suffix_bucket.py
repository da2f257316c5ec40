"""Suffix sorting and duplicate detection within one bucket of a distributed suffix array."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    mark_run_starts,
)

_WORD_BYTES = 8


class LeadRange(NamedTuple):
    """Per-segment range of window leads (bytes from window start to anchor); empty if ``most < least``."""

    least: np.ndarray
    most: np.ndarray

    def include(self, rows: np.ndarray, lead: int) -> None:
        """Extend the given segments' ranges to include ``lead``. Leads must be added in ascending order."""
        self.least[rows] = np.minimum(self.least[rows], lead)
        self.most[rows] = lead


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick).

    Each range of rows is partitioned three ways around a pivot in one column. Only rows equal to the pivot advance
    to the next column, so a long common prefix is read once. All unsorted ranges are partitioned together.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        range_ids = lengths_to_parent_indices(sizes)
        offsets = lengths_to_offsets(sizes)[:-1]
        positions = (starts - offsets)[range_ids] + np.arange(len(range_ids))
        values = keys[order[positions], depths[range_ids]]
        pivots = values[offsets + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and longest common prefix (LCP) array for strings of at most ``depth`` bytes.

    The LCP array is indexed by rank and compares each string with its predecessor. Strings are zero-padded,
    so a common prefix may extend past the end of a string.
    """
    width = (depth // _WORD_BYTES + 1) * _WORD_BYTES
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows[np.arange(width) >= (ends - starts)[:, None]] = 0
    order = multikey_quicksort(rows.view(">u8").astype(np.uint64))
    rows = rows[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return np.argsort(order), np.concatenate([[depth], mismatches.argmax(axis=1)])


def compare_windows(
    data: np.ndarray, offsets: np.ndarray, leads: np.ndarray, window_size: int
) -> tuple[LeadRange, LeadRange]:
    """Return the windows that repeat within this bucket and those that may repeat in another.

    ``leads`` holds each anchor's byte offset within its segment. Two windows starting ``lead`` bytes before
    their anchors are equal if the suffixes at the anchors share ``window_size - lead`` bytes and the reversed
    preceding texts share ``lead`` bytes. Each condition defines contiguous runs in sorted order, so equal
    windows belong to the same pair of runs. Only the first and last suffix runs can continue in another
    bucket; one representative of each distinct window in those runs is reported.
    """
    n_segments = len(leads)
    anchors = offsets[:-1] + leads
    forward_ranks, forward_lcp = sort_suffixes(data, anchors, offsets[1:], window_size)
    backward_ranks, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - offsets[:-1], window_size
    )
    min_leads = window_size - (offsets[1:] - anchors)

    repeated, at_boundary = (
        LeadRange(np.full(n_segments, window_size), np.full(n_segments, -1))
        for _ in range(2)
    )
    for lead in range(min_leads.min(), leads.max() + 1):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= leads))
        forward_runs = np.cumsum(forward_lcp < window_size - lead)
        backward_runs = np.cumsum(backward_lcp < lead)
        window_keys = (
            forward_runs[forward_ranks[rows]] * n_segments
            + backward_runs[backward_ranks[rows]]
        )
        order = np.argsort(window_keys)
        rows = rows[order]
        window_keys = window_keys[order]
        is_run_start = mark_run_starts(window_keys)
        repeated.include(rows[~(is_run_start & np.roll(is_run_start, -1))], lead)
        at_boundary.include(
            rows[
                is_run_start
                & (
                    (window_keys < n_segments)
                    | (window_keys >= forward_runs[-1] * n_segments)
                )
            ],
            lead,
        )
    return repeated, at_boundary
