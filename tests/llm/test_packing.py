import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest

from tests.llm import brute_force
from tests.llm.corpus import sort_rows, build_edge_case_documents, read_stored_documents
from touchline.llm import queries
from touchline.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    assign_chunks_to_sequences,
    plan_packing_patterns,
)
from touchline.llm.tokenization import get_vocabulary_path

TOKENIZER = "byte_bpe_50k.json"


def validate_and_group_sequences(chunks, capacity: int) -> dict[int, list]:
    """Group chunks by sequence, asserting that sequence ids and offsets are contiguous and capacity is not exceeded."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    assert list(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= capacity
    return sequences


def compute_expected_chunks(documents, capacity: int) -> list[tuple]:
    doc_ids, texts = zip(*documents)
    return [
        (doc_id, start, [*ids, 1][start : start + capacity], len(ids) + 1)
        for doc_id, ids in zip(
            doc_ids, brute_force.encode_with_reference_tokenizer(TOKENIZER, texts)
        )
        for start in range(0, len(ids) + 1, capacity)
    ]


def test_subset_sum_solution_is_optimal():
    rng = random.Random(1)
    for _ in range(300):
        length_counts, capacity = {
            length: rng.randint(0, 6) for length in rng.sample(range(1, 40), 4)
        }, rng.randint(0, 120)
        candidates = product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        )
        solution = solve_subset_sum(length_counts, capacity)
        assert solution <= Counter(length_counts)
        assert sum(solution.elements()) == max(
            total for total in map(sum, candidates) if total <= capacity
        )


def test_plan_covers_all_chunks_with_bounded_pattern_count():
    rng = random.Random(2)
    histogram = {length: rng.randint(1, 10**12 // length) for length in range(1, 513)}
    patterns = list(plan_packing_patterns(histogram, 512))
    packed_counts = Counter()
    for pattern, num_sequences in patterns:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 512


def test_finds_perfect_packing_missed_by_first_fit():
    assert list(plan_packing_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_packs_and_assembles_edge_case_rows(odd):
    packed_df = pack_documents(
        odd, get_vocabulary_path(TOKENIZER), end_id=1, capacity=300
    )
    expected_chunks = compute_expected_chunks(build_edge_case_documents(), 300)
    expected = [
        (doc_id, start, brute_force.serialize_token_ids(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected_chunks
    ]
    assert sort_rows(
        packed_df.select("doc_id", "start", "ids", "doc_tokens")
    ) == sort_rows(expected)

    sequences = validate_and_group_sequences(packed_df.collect(), 300)
    assembled_rows = assemble_sequences(packed_df, 300, pad_id=258).collect()
    assert len(assembled_rows) == len(sequences)
    for row in assembled_rows:
        chunks, pad_length = sequences[row.sequence_id], (
            0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        )
        assert row.ids == b"".join(
            chunk.ids for chunk in chunks
        ) + brute_force.serialize_token_ids([258] * pad_length)
        assert list(zip(row.doc_ids, row.lengths)) == [
            (chunk.doc_id, chunk.length) for chunk in chunks
        ]


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = spark.sql(
        "SELECT 0 AS sequence_id, 0 AS offset, 7 AS doc_id, 2 AS length, X'0500000001000000' AS ids"
    )
    assert assemble_sequences(
        packed_df, 8, pad_id=0
    ).first().ids == brute_force.serialize_token_ids([5, 1])


def test_chunk_assignment_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS start", "IF(id % 3 = 0, 20, 1 + id % 64) AS length"
    )
    assigned_df = assign_chunks_to_sequences(chunks_df.repartition(7), 64)
    assert sort_rows(assigned_df) == sort_rows(
        assign_chunks_to_sequences(assigned_df.coalesce(1), 64)
    )
    with pytest.raises(ValueError, match="from 1 to 63"):
        assign_chunks_to_sequences(chunks_df, 63)


def test_handles_empty_input(no_documents):
    assert (
        pack_documents(
            no_documents, get_vocabulary_path(TOKENIZER), end_id=1, capacity=8
        ).collect()
        == []
    )


def test_query_matches_reference_and_packs_efficiently(spark, sample):
    chunks = queries.packed_pieces(spark, sample).collect()
    expected = [
        (doc_id, start, len(ids), brute_force.ids_crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in compute_expected_chunks(
            read_stored_documents(sample), 2048
        )
    ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    assert sum(chunk.length for chunk in chunks) > 0.995 * 2048 * len(
        validate_and_group_sequences(chunks, 2048)
    )
