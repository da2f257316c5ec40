import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
    read_stored_documents,
)
from touchline.llm import queries
from touchline.llm.arrays import get_bytes_and_offsets
from touchline.llm.suffix_bucket import multikey_quicksort
from touchline.llm.suffix_dedup import find_repeats, remove_repeats
from touchline.llm.suffix_sampling import find_segments, split_periodic


def assert_matches_brute_force(
    spark, documents, window: int, bucket_suffixes: int
) -> None:
    actual = find_repeats(
        create_documents_df(spark, documents), window, bucket_suffixes
    ).collect()
    reference = brute_force.repeats([text for _, text in documents], window)
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(documents, reference)
    ]
    assert sort_rows(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows, values", [(0, 2), (1, 2), (2000, 1), (2000, 2), (2000, 2**64)]
)
def test_multikey_quicksort(rows, values):
    keys = np.random.default_rng(rows).integers(0, values, (rows, 12), dtype=np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_segments_cover_each_window_once_and_few_need_sorting():
    data, offsets = get_bytes_and_offsets(
        pa.array(
            [generate_prose(1, 20_000), "short", "", "x" * 50_000, "tick tock " * 5000]
        )
    )
    segments = find_segments(data, offsets, 400)
    window_starts = [
        start
        for low, high in zip(segments.start, segments.end)
        for start in range(low, high - 399)
    ]
    assert window_starts == [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - 399)
    ]
    to_sort, periodic = split_periodic(data, offsets, segments)
    assert len(to_sort.start) < offsets[1] / 150 and periodic.owner.tolist() == [3, 4]


@pytest.mark.parametrize(
    "window, letters",
    [(1, "abcdefghijklmnopqrstuvwxyzé"), (14, "ab"), (26, "\x00\x00\x00é")],
)
def test_random_texts_with_many_short_repeats(spark, window, letters):
    rng = random.Random(window)
    documents = [
        (doc_id, "".join(rng.choices(letters, k=rng.randint(0, 6 * window))))
        for doc_id in range(5 * window)
    ]
    assert_matches_brute_force(spark, documents, window, bucket_suffixes=100)


def test_frequent_passages_near_minimum_repeat_length(spark):
    rng, documents = random.Random(1), []
    passages = [
        generate_prose(size, 200).replace("é", "e")[:size]
        for size in (40, 98, 99, 100, 101, 150, 600)
    ]
    for doc_id in range(600):
        shared = rng.sample(passages, 2)
        filler = [
            "".join(rng.choices("0123456789é漢", k=rng.randint(0, 80)))
            for _ in range(3)
        ]
        documents.append(
            (
                doc_id,
                filler[0]
                + shared[0]
                + filler[1]
                + shared[1][rng.choice([0, 0, 7]) :]
                + filler[2],
            )
        )
    assert_matches_brute_force(spark, documents, window=100, bucket_suffixes=200)


def test_periodic_runs_of_varying_length(spark):
    rng = random.Random(4)

    def generate_periodic_run() -> str:
        return rng.choice(
            ["a", "ab", "aab", "abcde ", "-" * 9 + "+", generate_prose(2, 3)]
        ) * rng.randint(1, 30)

    documents = [
        (doc_id, str(doc_id).join(generate_periodic_run() for _ in range(3)))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, documents, window=48, bucket_suffixes=150)


def test_edge_case_documents_match_brute_force(spark):
    assert_matches_brute_force(
        spark, build_edge_case_documents(), window=400, bucket_suffixes=50_000
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_prose(1, 20)
    documents = [
        (1, f"oneé{passage}étwo"),
        (2, f"threeũ{passage}èfour"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "é"),
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, documents), min_bytes=50
    )
    expected = [(1, "onetwo"), (2, "threefour"), (4, None), (5, ""), (None, "é")]
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == expected
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(no_documents):
    assert find_repeats(no_documents).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, sample):
    documents = read_stored_documents(sample)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            documents, brute_force.repeats([text for _, text in documents], 400)
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, sample)) == sort_rows(expected)
