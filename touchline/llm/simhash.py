"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. A shingle is a word n-gram joined by spaces; a text
with fewer than n words forms a single shingle. A fingerprint bit is set if it is set in the XXH64 hash of more
than half of the shingles, counting duplicates. A null text or one with no words has fingerprint zero and is
matched like any other. Near-duplicate groups are the connected components of similar fingerprints.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm.arrays import (
    MEGABYTE,
    rebatch_by_size,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_words,
    mark_run_starts,
)
from touchline.llm.components import component_roots
from touchline.llm.documents import (
    DOCUMENT_KEY_TYPE,
    deduplicate_by_key,
    document_key,
    text,
    row_struct,
)
from touchline.llm.popcount_grid import link_fingerprints
from touchline.llm.skew import salted_lookup_join
from touchline.llm.workers import Batches, map_batches
from touchline.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Must be below 2**16 so that a chunk's per-bit counts fit in uint16.
_SHINGLES_PER_CHUNK = 1 << 14


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    joined_words = data.tobytes()
    text_ends = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))[
        text_indices + 1
    ]
    shingle_starts = np.flatnonzero(
        (np.arange(len(words)) + shingle_words <= text_ends)
        | mark_run_starts(text_indices)
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk_offset in range(0, len(shingle_starts), _SHINGLES_PER_CHUNK):
        word_indices = shingle_starts[chunk_offset : chunk_offset + _SHINGLES_PER_CHUNK]
        starts, ends = (
            offsets[word_indices],
            offsets[np.minimum(word_indices + shingle_words, text_ends[word_indices])]
            - 1,
        )
        shingles = [
            joined_words[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .astype(np.uint16)
        )
        run_starts = np.flatnonzero(mark_run_starts(text_indices[word_indices]))
        bit_counts[text_indices[word_indices[run_starts]]] += np.add.reduceat(
            bits.view(np.uint64), run_starts
        ).view(np.uint16)

    majority_bits = (
        2 * bit_counts
        > np.bincount(text_indices[shingle_starts], minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Rows with null or duplicate ids are
    grouped by text like any other; ``component_id`` is null only if every id in the group is null.
    """
    doc_fingerprints, groups = _build_fingerprint_groups(
        docs, shingle_words, max_distance
    )
    component_ids = groups.groupBy("root").agg(
        F.min("first.document.doc_id").alias("component_id")
    )
    component_lookup = salted_lookup_join(
        groups.select("fingerprint", "root"),
        component_ids,
        "root",
        spread_by="fingerprint",
    )
    labeled_docs = salted_lookup_join(
        doc_fingerprints, component_lookup, "fingerprint", spread_by="document"
    )
    return labeled_docs.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id (nulls last) and preserving all columns."""
    _, groups = _build_fingerprint_groups(docs, shingle_words, max_distance)
    retained_keys = (
        groups.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.document")
    )
    unique_docs = deduplicate_by_key(
        docs.select(row_struct(), document_key()), "document"
    )
    return unique_docs.join(retained_keys, "document", "left_semi").select("row.*")


def _build_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their ``first`` document and component ``root``.

    Exact duplicates share a fingerprint, so any number of them adds only one point to the similarity search.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, MEGABYTE):
            fingerprints = compute_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint"
    doc_fingerprints = materialize(
        map_batches(docs.select(document_key(), text()), fingerprint_batches, schema)
    )
    first_doc = F.expr(
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS first"
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc)
    )
    roots = component_roots(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    groups = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return doc_fingerprints, materialize(groups)
