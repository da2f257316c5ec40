"""Brute-force reference implementations of the operators, written directly from their definitions."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from touchline.llm.byte_bpe import SPLIT_PATTERN
from touchline.llm.tokenization import get_vocabulary_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(serialize_token_ids(ids))


def encode_with_reference_tokenizer(
    name: str, texts: Sequence[str | None]
) -> list[list[int]]:
    tokenizer = cached_tokenizer(name)
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@cache
def cached_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def tiktoken_encoding(name: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(get_vocabulary_path(name), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [
        b" ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    node_ids: Sequence[int], fingerprints: Sequence[int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking nodes within Hamming distance ``max_distance``."""
    hashes = np.array(fingerprints, np.uint64)
    components = {}
    for root in np.argsort(node_ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node_ids[node] not in components:
                components[node_ids[node]] = node_ids[root]
                stack.extend(
                    np.flatnonzero(
                        np.bitwise_count(hashes ^ hashes[node]) <= max_distance
                    )
                )
    return components


def compute_base_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def repeats(
    texts: Sequence[str | None], window_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the maximal byte spans covered by repeated windows and the bytes outside those spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    digests_per_doc = [
        [
            xxhash.xxh3_128_intdigest(content[i : i + window_bytes])
            for i in range(len(content) - window_bytes + 1)
        ]
        for content in encoded_texts
    ]
    digest_counts = Counter(
        digest for doc_digests in digests_per_doc for digest in doc_digests
    )
    results = []
    for content, doc_digests in zip(encoded_texts, digests_per_doc):
        repeat_mask = np.zeros(len(content), bool)
        for start, digest in enumerate(doc_digests):
            if digest_counts[digest] > 1:
                repeat_mask[start : start + window_bytes] = True
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask.tobytes())]
        results.append(
            (spans, np.frombuffer(content, np.uint8)[~repeat_mask].tobytes())
        )
    return results
