"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. Packing is planned on the histogram of chunk lengths,
whose size is bounded by the capacity regardless of corpus size: the longest remaining chunk starts a sequence,
a subset sum over the remaining lengths fills it as tightly as possible, and that pattern is repeated while
enough chunks remain. Spark then assigns the chunks to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    rebatch_by_size,
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from touchline.llm.documents import doc_id, text, row_struct
from touchline.llm.tokenization import BATCH_BYTES, load_encoder
from touchline.llm.workers import Batches, map_batches
from touchline.operators.ordering import with_row_number
from touchline.storage.scratch import materialize


def pack_documents(
    docs_df: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack the chunks with :func:`assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        chunk_documents(docs_df, tokenizer_file, end_id, capacity), capacity
    )


def chunk_documents(
    docs_df: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Rows with a
    null or duplicate ``doc_id`` are processed like any other.
    """

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            token_ids, offsets = load_encoder(tokenizer_file).encode(
                batch["text"], end_id
            )
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = lengths_to_parent_indices(chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
                }
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(docs_df.select(doc_id(), text()), tokenize_and_chunk, schema)


def assign_chunks_to_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and ``length`` columns. Chunks of equal length fill their slots in id order, so
    the result does not depend on input partitioning. Row numbers come from a range-partitioned sort, which
    spreads a skewed length across partitions.
    """
    unassigned_df = chunks_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        unassigned_df.select(
            row_struct(), F.monotonically_increasing_id().alias("piece")
        )
    )
    keys_df = materialized_df.select("row.length", "row.doc_id", "row.start", "piece")
    histogram = dict(
        keys_df.groupBy(F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Every length must be from 1 to {capacity}")
    broadcast_plan = chunks_df.sparkSession.sparkContext.broadcast(
        _build_placement_table(histogram, capacity)
    )

    def assign_slots(batches: Batches) -> Batches:
        length, first_sequence, first_offset, copies, repeats = broadcast_plan.value.T
        run_starts = lengths_to_offsets(copies * repeats) + 1
        for batch in batches:
            row_numbers = batch["number"].to_numpy()
            run_idx = np.searchsorted(run_starts, row_numbers, side="right") - 1
            repeat_idx, copy_idx = np.divmod(
                row_numbers - run_starts[run_idx], copies[run_idx]
            )
            sequence_ids = first_sequence[run_idx] + repeat_idx
            offsets = first_offset[run_idx] + copy_idx * length[run_idx]
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    numbered_df = with_row_number(keys_df, keys_df.columns, "number").select(
        "piece", "number"
    )
    assignments_df = map_batches(
        numbered_df, assign_slots, "piece bigint, sequence_id bigint, offset bigint"
    )
    return materialized_df.join(assignments_df, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(assigned_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the assigned chunks into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the chunks' ``doc_ids`` and ``lengths``, and ``ids``. Token ids are
    padded to ``capacity`` unless their count is a power of two, since such a sequence can be batched with
    others of the same length without padding.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    byte_length_sql = (
        f"CAST(4 * IF(bit_count(n_tokens) = 1, n_tokens, {capacity}) AS INT)"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad(aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)), {byte_length_sql}, X'{pad_hex}') AS ids",
        )
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, sequence count)`` pairs that exactly cover the histogram; a pattern is a multiset of lengths.

    Each pattern at least halves the count of one of its lengths and leaves fewer chunks of that length than fit
    in a sequence, so there are at most about ``capacity * log2(capacity)`` patterns.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1

        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``max_sum``, preferring earlier entries.

    Uses bitset dynamic programming: bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Each length's
    count is split into groups of 1, 2, 4 and so on (binary splitting), so any number of copies can be selected.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        if length > max_sum:
            continue
        remaining = min(count, max_sum // length)
        group_size = 1
        while remaining:
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> max_sum:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Return sorted rows of (length, first sequence, first offset, copies, repeats), one per length and pattern."""
    runs, sequence_id = [], 0
    for pattern, repeats in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.append((length, sequence_id, offset, copies, repeats))
            offset += length * copies
        sequence_id += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)
