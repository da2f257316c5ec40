"""Helpers for viewing Arrow string columns as flat NumPy arrays and for bounding batch sizes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def iter_balanced_slices(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Yield item index ranges of about ``target_size`` elements each. Only a range's last item can overshoot."""
    starts = np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], target_size))
    return pairwise(np.unique([0, *starts, len(offsets) - 1]).tolist())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets into it."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the slices of ``ids`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words in order, with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_parent_indices(word_lists.value_lengths().to_numpy())[non_empty],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text``, regardless of individual text lengths."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - pending_bytes
                    )
                ),
                batch.num_rows,
            )
            pending.append(batch[start:end])
            pending_bytes += offsets[end] - offsets[start]
            start = end
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
