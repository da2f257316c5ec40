"""Hamming distance self-join of 64-bit fingerprints, implemented as a grid range join on segment popcounts.

A fingerprint is embedded as the number of set bits in each of its 32 segments. Flipping a bit changes one
count by one, so the Manhattan distance between two embeddings is a lower bound on the Hamming distance.

The range join uses overlapping grids with unit-width cells, each covering about half of the coordinates. Points
at most ``d`` apart differ in at most ``d`` coordinates, and the grids are chosen so that one of them excludes
all of those. Every pair within the Manhattan range therefore collides in some cell, while unrelated points rarely
do. Candidate pairs are filtered by Manhattan distance over all coordinates, then verified by Hamming distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mark_run_starts
from touchline.llm.components import EDGE_SCHEMA, DisjointSets, build_star_edges
from touchline.llm.workers import Batches, map_batches
from touchline.storage.scratch import materialize

# Short segments preserve the most information: popcounts of longer segments concentrate around the mean.
SEGMENT_BITS = 2
BLOCK_SIZE = 8192

_SHIFTS = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
_SEGMENT_MASK = np.uint64((1 << SEGMENT_BITS) - 1)
_ONE = np.uint64(1)
_ROW_BATCH_SIZE = 1 << 17
_SAMPLES_PER_BLOCK = 64
# Cap the distance covered by one set of grids, since each extra unit doubles the number of grids.
_MAX_COVER_DISTANCE = 4


def embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Replace each fingerprint segment with its unary-encoded popcount.

    With unary encoding, the Manhattan distance between two embeddings is the popcount of their XOR.
    """
    embeddings = np.zeros(len(fingerprints), np.uint64)
    for shift in _SHIFTS:
        popcount = np.bitwise_count(fingerprints >> shift & _SEGMENT_MASK)
        embeddings |= (_ONE << popcount) - _ONE << shift
    return embeddings


def build_covering_grids(max_distance: int) -> np.ndarray:
    """Build one embedding bitmask per grid, such that any ``max_distance`` coordinates are excluded by some grid.

    Coordinates and grids are labeled with vectors of ``d + 1`` bits, and a grid includes the coordinates whose label
    is not orthogonal to its own. Any ``d`` labels are orthogonal to some nonzero vector (Pagh, CoveringLSH).
    For large distances the coordinates are first split round-robin into groups. By the pigeonhole principle,
    some group accounts for at most an equal share of the distance.
    """
    num_groups = max_distance // (_MAX_COVER_DISTANCE + 1) + 1
    # Descending order keeps the grids balanced even when there are fewer coordinates than labels.
    labels = np.arange(1, 2 << max_distance // num_groups)[::-1]
    masks = []
    for group_idx in range(num_groups):
        coordinate_masks = _SEGMENT_MASK << _SHIFTS[group_idx::num_groups]
        included = (
            np.bitwise_count(labels[:, None] & np.resize(labels, len(coordinate_masks)))
            % 2
        )
        masks.append(included @ coordinate_masks)
    return np.unique(np.concatenate(masks))


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return materialized edges with the same connected components as the graph of pairs within ``max_distance``.

    The input should be materialized and have distinct ``fingerprint`` values. Skewed cells are hashed into blocks
    of about ``block_size`` points. Each pair of blocks is processed as a separate tile, so all pairs in a cell are
    compared however it is split. Each tile emits a spanning forest rather than every matching pair.
    """

    def embed_batches(batches: Batches) -> Batches:
        for batch in batches:
            embeddings = embed_fingerprints(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"],
                    "point": embeddings.view(np.int64),
                }
            )

    def build_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield _link_tiles(batch, max_distance)

    grid_masks = map(F.lit, build_covering_grids(max_distance).view(np.int64).tolist())
    cell_keys = F.array(
        *(F.xxhash64(mask, F.col("point").bitwiseAND(mask)) for mask in grid_masks)
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        embeddings_df = map_batches(
            df.select("fingerprint"), embed_batches, "fingerprint bigint, point bigint"
        )
        return embeddings_df.select("fingerprint", F.explode(cell_keys).alias("cell"))

    # Sample cell sizes: most are tiny, and exact counts would cost more than the join. This only affects partitioning.
    sample_modulus = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sample_df = assign_cells(
        fingerprints_df.where(f"pmod(hash(fingerprint), {sample_modulus}) = 0")
    )
    block_counts_df = sample_df.groupBy("cell").agg(
        F.expr(f"ceil(count(*) * {sample_modulus} / {block_size}) AS blocks")
    )
    tiled_df = (
        assign_cells(fingerprints_df)
        .join(materialize(block_counts_df.where("blocks > 1")), "cell", "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    return materialize(
        map_batches(
            tiled_df.repartition("tile").sortWithinPartitions("tile"),
            build_edges,
            EDGE_SCHEMA,
        )
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Combine batches sorted by tile into larger batches aligned to tile boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROW_BATCH_SIZE:
            combined = pa.concat_batches(buffer)
            tile_ids = combined["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            yield combined[:last_tile_start]
            buffer = [combined[last_tile_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _link_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tile_ids = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    union_find = DisjointSets(len(batch))
    pending_edges = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for pairs in _find_close_pairs(
        fingerprints.view(np.uint64), tile_ends, max_distance
    ):
        pending_edges.append(
            pairs[:, union_find.roots[pairs[0]] != union_find.roots[pairs[1]]]
        )
        num_pending += pending_edges[-1].shape[1]
        if num_pending >= _ROW_BATCH_SIZE:
            union_find.unite(*np.hstack(pending_edges))
            pending_edges, num_pending = pending_edges[:1], 0
    union_find.unite(*np.hstack(pending_edges))
    non_root_indices = np.flatnonzero(union_find.roots != np.arange(len(batch)))
    return build_star_edges(
        fingerprints[non_root_indices], fingerprints[union_find.roots[non_root_indices]]
    )


def _find_close_pairs(
    fingerprints: np.ndarray, tile_ends: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield same-tile index pairs within ``max_distance``, using one vectorized comparison per row offset."""
    embeddings = embed_fingerprints(fingerprints)
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[left + offset < tile_ends[left]]):
        candidates = left[
            np.bitwise_count(embeddings[left] ^ embeddings[offset:][left])
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[offset:][candidates]
            )
            <= max_distance
        ]
        if len(matches):
            yield np.stack([matches, matches + offset])
        offset += 1
