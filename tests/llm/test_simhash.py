import random
from itertools import combinations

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
from touchline.llm.components import component_roots
from touchline.llm.popcount_grid import (
    build_covering_grids,
    embed_fingerprints,
    link_fingerprints,
)
from touchline.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_near_duplicates,
)


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with partition coalescing disabled, so that even a small graph spans multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_fingerprints_match_reference_simhash(shingle_words):
    texts = [text or "" for _, text in build_edge_case_documents()] + [
        "a b c",
        "a b c d",
        "A  b\nC d e",
    ]
    fingerprints = (
        compute_fingerprints(pa.array(texts), shingle_words).view(np.uint64).tolist()
    )
    assert fingerprints == [brute_force.simhash(text, shingle_words) for text in texts]
    assert compute_fingerprints(pa.array(["", " \n"])).tolist() == [0, 0]


def test_embedding_distance_is_lower_bound_on_hamming_distance():
    pairs = np.random.default_rng(1).integers(0, 2**64, (2, 500), dtype=np.uint64)
    counts = (
        np.unpackbits(pairs.view(np.uint8))
        .reshape(2, 500, 32, 2)
        .sum(axis=3, dtype=int)
    )
    manhattan = np.bitwise_count(
        embed_fingerprints(pairs[0]) ^ embed_fingerprints(pairs[1])
    )
    assert manhattan.tolist() == np.abs(counts[0] - counts[1]).sum(axis=1).tolist()
    assert (manhattan <= np.bitwise_count(pairs[0] ^ pairs[1])).all()


@pytest.mark.parametrize("max_distance", range(7))
def test_points_within_max_distance_share_a_grid_cell(max_distance):
    coordinate_masks = [0b11 << shift for shift in range(0, 64, 2)]
    differences = np.fromiter(
        map(sum, combinations(coordinate_masks, max_distance)), np.uint64
    )
    for grid in build_covering_grids(max_distance):
        differences = differences[differences & grid != 0]
    assert len(differences) == 0


def test_random_points_rarely_share_a_grid_cell():
    points = embed_fingerprints(
        np.random.default_rng(2).integers(0, 2**64, 100_000, dtype=np.uint64)
    )
    cell_sizes = np.concatenate(
        [
            np.unique(points & grid, return_counts=True)[1]
            for grid in build_covering_grids(4)
        ]
    )
    assert (
        cell_sizes.sum() == 31 * len(points)
        and (cell_sizes * (cell_sizes - 1)).sum() < len(points) ** 2 / 250_000
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(4, 40), (4, 8192), (2, 100), (7, 8192)]
)
def test_grid_join_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(max_distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    neighbors = [
        flip_random_bits(seed, rng.randint(max_distance - 1, max_distance + 1))
        for seed in seeds
    ]
    dense_cluster = [flip_random_bits(seeds[2], rng.randint(1, 5)) for _ in range(800)]
    fingerprints = np.array(list({*seeds, *neighbors, *dense_cluster}), np.uint64)
    signed_fingerprints = fingerprints.view(np.int64).tolist()

    edges_df = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        max_distance,
        block_size,
    )
    expected = brute_force.find_connected_components(
        signed_fingerprints, fingerprints, max_distance
    )
    assert dict(component_roots(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_component_roots_resolves_long_paths_and_large_star_across_partitions(
    scattered,
):
    nodes = random.Random(3).sample(range(-(10**6), 10**6), 900)
    paths = [nodes[:200], nodes[200:300]]
    star = nodes[300:]
    edges = [
        *(pair for path in paths for pair in zip(path, path[1:])),
        *((max(star), node) for node in star),
    ]
    roots_df = component_roots(
        scattered.createDataFrame(edges, "node bigint, parent bigint").repartition(
            8, "parent"
        )
    )
    groups = [*paths, star]
    assert dict(roots_df.collect()) == {
        node: min(group) for group in groups for node in group if node != min(group)
    }


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    original = generate_prose(50, 3000)
    documents = [
        *build_edge_case_documents(),
        (71, original),
        (70, f"Read this: {original}"),
        (None, original.replace("\n", " ")),
    ]
    sorted_documents = sorted(
        documents, key=lambda document: (document[0] is None, document[0] or 0)
    )
    fingerprints = [brute_force.simhash(text) for _, text in sorted_documents]
    roots = brute_force.find_connected_components(
        range(len(sorted_documents)), fingerprints, 4
    )

    groups = group_near_duplicates(create_documents_df(spark, documents)).collect()
    expected = [
        (doc_id, fingerprints[i], sorted_documents[roots[i]][0])
        for i, (doc_id, _) in enumerate(sorted_documents)
    ]
    assert sort_rows(
        (doc_id, bits % 2**64, group) for doc_id, bits, group in groups
    ) == sort_rows(expected)
    assert sum(row.component_id == 70 for row in groups) == 3

    deduplicated_df = drop_near_duplicates(create_documents_df(spark, documents))
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        sorted_documents[i] for i in set(roots.values())
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(no_documents):
    assert group_near_duplicates(no_documents).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample):
    doc_ids, texts = zip(*read_stored_documents(sample))
    fingerprints = list(map(brute_force.simhash, texts))
    roots = brute_force.find_connected_components(doc_ids, fingerprints, 4)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id])
        for doc_id, bits in zip(doc_ids, fingerprints)
    ]
    assert sort_rows(queries.simhash_groups(spark, sample)) == sort_rows(expected)
