"""Content-defined suffix sampling (minimizers) for a sparse suffix array.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the n-gram with the
smallest hash, taking the leftmost on ties. Identical windows have identical anchors at the same offset, so
sorting only the suffixes that start at anchors still finds every repeat. Consecutive windows that share an
anchor form a *segment*, and a text has about two segments per window length.
"""

from typing import NamedTuple, Self

import numpy as np

from touchline.llm.arrays import mark_run_starts

_POSITION_BITS = np.uint64(32)
_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Byte ranges in a batch of texts: each segment's text index, bounds, anchor position and n-gram hash."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray

    def where(self, selector: np.ndarray) -> Self:
        """Return the segments selected by a boolean mask or an index array."""
        return Segments(*(column[selector] for column in self))


def gram_length(window_size: int) -> int:
    """Return the largest power of two up to a sixth of the window, keeping chance matches rare and anchors sparse."""
    return 1 << max((window_size // 6).bit_length() - 1, 0)


def find_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Return the segments of all texts, in order. Every window within a single text is in exactly one segment."""
    chunks = [(np.empty(0, np.int64),) * 3]
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        window_starts, anchors, hashes = _find_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1],
            window_size,
        )
        chunks.append((window_starts + chunk_start, anchors + chunk_start, hashes))
    window_starts, anchors, hashes = map(np.concatenate, zip(*chunks))
    is_new_anchor = mark_run_starts(anchors)
    window_starts = window_starts[is_new_anchor]
    anchors = anchors[is_new_anchor]
    hashes = hashes[is_new_anchor]

    text_indices = np.searchsorted(offsets, anchors, side="right") - 1
    starts = np.maximum(window_starts, offsets[text_indices])
    ends = np.minimum(
        np.append(window_starts[1:] + window_size - 1, len(data))[: len(window_starts)],
        offsets[text_indices + 1],
    )
    return Segments(text_indices, starts, ends, anchors, hashes).where(
        ends - starts >= window_size
    )


def _find_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start, anchor position and hash at each anchor change. Both scans use prefix doubling."""
    gram_size = gram_length(window_size)
    hashes = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < gram_size:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_MULTIPLIER, span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
    hashes *= np.uint64(_HASH_MULTIPLIER)

    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    grams_per_window = window_size - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    window_starts = np.flatnonzero(mark_run_starts(minimizers))
    anchors = minimizers[window_starts].astype(np.uint32).astype(np.int64)
    return window_starts, anchors, hashes[anchors].view(np.int64)


def split_periodic(
    data: np.ndarray, offsets: np.ndarray, segments: Segments
) -> tuple[Segments, Segments]:
    """Split segments into those that need sorting and merged periodic ranges already known to repeat.

    Text with a short period has an anchor in every period. If a segment equals the bytes one period
    earlier, all of its windows are repeats and are already represented by an earlier segment.
    """
    text_indices, starts, ends, anchors, hashes = segments
    periods = np.diff(anchors, prepend=0)
    candidates = np.flatnonzero(
        ~mark_run_starts(hashes)
        & ~mark_run_starts(text_indices)
        & (starts - periods >= offsets[text_indices])
    )
    content = data.tobytes()
    is_periodic = np.zeros(len(text_indices), bool)
    bounds = zip(
        starts[candidates].tolist(),
        ends[candidates].tolist(),
        periods[candidates].tolist(),
    )
    is_periodic[candidates] = [
        content[start:end] == content[start - period : end - period]
        for start, end, period in bounds
    ]

    # The preceding period is a repeat too. Consecutive periodic segments overlap, so merge each run into one range.
    repeats = segments._replace(start=starts - periods).where(is_periodic)
    run_starts = np.flatnonzero(mark_run_starts(np.cumsum(~is_periodic)[is_periodic]))
    merged_starts = np.minimum.reduceat(repeats.start, run_starts)
    merged_ends = np.maximum.reduceat(repeats.end, run_starts)
    return segments.where(~is_periodic), repeats.where(run_starts)._replace(
        start=merged_starts, end=merged_ends
    )
