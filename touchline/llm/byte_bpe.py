"""Byte-level BPE using a ``.tiktoken`` rank file, vectorized with NumPy.

Text is pre-tokenized with a regex, and each piece starts as one token per byte. Pieces of similar length form
the rows of a padded matrix. In each iteration, every row merges its leftmost lowest-ranked pair and shifts
left, so the matrix shrinks by one column. Rows with no merges left are removed. A token's id is its rank.

There are no special tokens. Null or empty text encodes to an empty id list, which decodes to empty bytes.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    rebatch_by_size,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from touchline.llm.documents import doc_id, text
from touchline.llm.tokenization import BATCH_BYTES, TextEncoder
from touchline.llm.workers import Batches, map_batches

# GPT-2 pre-tokenizer: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = _NO_MERGE - 1
# Each iteration scans the full row, so the cost is quadratic in row width. Longer pieces use a heap instead.
_MAX_ROW_WIDTH = 1024


class MergeRankTable:
    """Hash table with linear probing that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merge_ranks[inserted]
            keys = keys[~inserted]
            merge_ranks = merge_ranks[~inserted]
            slots = self._next(slots[~inserted])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, in an array with the same shape as the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)


class BytePairCodec:
    """Encodes text pieces and decodes token ids. ``ranks`` must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pairs = MergeRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-piece offsets. A piece in the vocabulary is a single token."""
        data, offsets = get_bytes_and_offsets(pa.array(pieces, pa.binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)
        piece_ranks = np.array(
            [self._ranks.get(piece, -1) for piece in pieces], np.int32
        )
        # Each piece's ids are written starting at its byte offset.
        ids = np.full(len(data), _PADDING, np.int32)
        ids[starts[piece_ranks >= 0]] = piece_ranks[piece_ranks >= 0]

        widths = np.where(
            (piece_ranks < 0) & (lengths > 0), _get_padded_width(lengths), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= _MAX_ROW_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            columns = np.arange(width)
            byte_ids = self._byte_ids[
                data.take(starts[bucket, None] + columns, mode="clip")
            ]
            for rows, merged_ids in self._merge_rows(
                np.where(columns < lengths[bucket, None], byte_ids, _PADDING)
            ):
                row, column = np.nonzero(merged_ids != _PADDING)
                ids[starts[bucket[rows[row]]] + column] = merged_ids[row, column]
        for piece_index in np.flatnonzero(widths > _MAX_ROW_WIDTH):
            merged_ids = self._merge_long(pieces[piece_index])
            ids[starts[piece_index] : starts[piece_index] + len(merged_ids)] = (
                merged_ids
            )

        is_token = ids != _PADDING
        return ids[is_token], lengths_to_offsets(is_token)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, which may not be valid UTF-8. Raises ``ValueError`` on an unknown id."""
        in_range = len(ids) == 0 or 0 <= ids.min() <= ids.max() < len(self.tokens)
        if not in_range or (tokens := self.tokens.take(ids)).null_count:
            raise ValueError("An id is not in the vocabulary")
        data, token_offsets = get_bytes_and_offsets(tokens)
        return to_binary_array(data, token_offsets[offsets])

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding the indices and token ids of rows as they finish."""
        rows = np.arange(len(matrix))
        # Pad both sides so every token has two neighbours. A pair's rank is stored at its left token's index.
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PADDING)
        ranks = self._pairs.ranks(matrix, np.roll(matrix, -1, axis=1))
        while len(rows):
            left = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), left]
            done = merged == _NO_MERGE
            if done.any():
                yield rows[done], matrix[done, 1:]
                rows, matrix, ranks, left, merged = (
                    values[~done] for values in (rows, matrix, ranks, left, merged)
                )

            shift_mask = np.arange(matrix.shape[1] - 1) > left[:, None]
            matrix = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row = np.arange(len(rows))
            matrix[row, left] = merged
            ranks[row, left - 1] = self._pairs.ranks(matrix[row, left - 1], merged)
            ranks[row, left] = self._pairs.ranks(merged, matrix[row, left + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode one very long piece using a heap, with the same merge order as :meth:`_merge_rows`."""
        size = len(piece)
        token_ends = {start: start + 1 for start in range(size)}
        token_starts = {start + 1: start for start in range(size)}
        heap = []

        def push_candidate(mid: int) -> None:
            if (
                0 < mid < size
                and (
                    rank := self._ranks.get(piece[token_starts[mid] : token_ends[mid]])
                )
                is not None
            ):
                heapq.heappush(heap, (rank, token_starts[mid], mid, token_ends[mid]))

        for mid in range(1, size):
            push_candidate(mid)
        while heap:
            _, start, mid, end = heapq.heappop(heap)
            if token_ends.get(start) == mid and token_ends.get(mid) == end:
                del token_ends[mid], token_starts[mid]
                token_ends[start], token_starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in token_ends.items()]


def _get_padded_width(lengths: np.ndarray) -> np.ndarray:
    """Round lengths up to 2, 3, 4, 6, 8, 12, 16 and so on, keeping padding under a third of each matrix."""
    step = 1 << np.maximum(np.frexp(lengths)[1].astype(np.int64) - 2, 0)
    return -(-lengths // step) * step


@lru_cache(maxsize=1)
def load_codec(ranks_file: str) -> BytePairCodec:
    """Load a codec from a file with a Base64 token and its rank on each line. Cached per worker."""
    with open(ranks_file, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return BytePairCodec(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )


@lru_cache(maxsize=1)
def load_text_encoder(ranks_file: str, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """Load an encoder for full texts. Word-by-word encoding is only known to be safe with the default pattern."""
    codec = load_codec(ranks_file)
    find_pieces = regex.compile(pattern).finditer

    def encode_words(words: list[str]) -> pa.ListArray:
        pieces = [[match[0].encode() for match in find_pieces(word)] for word in words]
        ids, offsets = codec.encode([piece for word in pieces for piece in word])
        return to_list_array(
            ids, offsets[lengths_to_offsets([len(word) for word in pieces])]
        )

    return TextEncoder(
        encode_words, b" \n" if pattern == SPLIT_PATTERN else b"", len(codec.tokens)
    )


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    decode_back: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``. ``decode_back`` adds ``decoded``, as in :func:`decode`."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, BATCH_BYTES):
            ids, offsets = load_text_encoder(ranks_file, pattern).encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
            if decode_back:
                columns["decoded"] = load_codec(ranks_file).decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if decode_back else ""
    )
    return map_batches(docs.select(doc_id(), text()), encode_batches, schema)


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes. A null ``ids`` list counts as empty; null ids are skipped."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            lengths = batch["ids"].value_lengths().to_numpy()
            decoded = load_codec(ranks_file).decode(ids, lengths_to_offsets(lengths))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = F.expr("coalesce(array_compact(CAST(ids AS array<int>)), array()) AS ids")
    return map_batches(
        encoded_df.select(doc_id(), ids),
        decode_batches,
        "doc_id bigint, decoded binary",
    )
