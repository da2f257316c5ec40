import io
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
    read_stored_documents,
)
from touchline.llm import queries
from touchline.llm.elias_fano import EliasFano
from touchline.llm.token_files import TokenShard, read_token_files, write_token_files
from touchline.llm.tokenization import get_vocabulary_path

TOKENIZER = "word_bpe_49k.json"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**64 - 1) | st.integers(0, 50) | st.integers(0, 10**6),
        max_size=700,
    ).map(sorted)
)
def test_elias_fano_round_trip(values):
    stream = io.BytesIO(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"rest"
    )
    assert (
        EliasFano.read(stream).take(np.arange(len(values))[::-1]).tolist()
        == values[::-1]
    )
    assert stream.read() == b"rest"


def test_elias_fano_size_is_near_optimal():
    gaps = np.random.default_rng(1).geometric(1 / 1000, 100_000)
    gaps[5000] = 10**7
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.2
    )
    assert np.array_equal(encoded.take(np.arange(len(values))), values)
    with pytest.raises(IndexError):
        encoded.take([len(values)])
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_doc_id_order(spark, odd, tmp_path, end_id):
    path, (doc_ids, texts) = str(tmp_path / "100% of a set"), zip(
        *build_edge_case_documents()
    )
    write_token_files(
        odd, path, get_vocabulary_path(TOKENIZER), end_id, shard_tokens=500
    )
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)

    expected = [
        brute_force.serialize_token_ids([*ids, end_id])
        for ids in brute_force.encode_with_reference_tokenizer(TOKENIZER, texts)
    ]
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(
        zip(doc_ids, expected)
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) // 4 for row in rows[:-1]), initial=0)
    )
    assert len(list(tmp_path.rglob("*.idx"))) > 3
    with pytest.raises(FileExistsError):
        write_token_files(odd, path, get_vocabulary_path(TOKENIZER), end_id)


def test_shard_is_flat_array_with_compact_index(spark, tmp_path):
    documents = [(10 * i, generate_prose(i, 40)) for i in range(600)]
    expected = [
        [*ids, 2]
        for ids in brute_force.encode_with_reference_tokenizer(
            TOKENIZER, [text for _, text in documents]
        )
    ]
    write_token_files(
        create_documents_df(spark, documents),
        str(tmp_path),
        get_vocabulary_path(TOKENIZER),
        end_id=2,
    )
    (shard_path,) = tmp_path.glob("*.ids")
    assert np.memmap(shard_path, "<u2", "r").tolist() == sum(expected, [])
    assert shard_path.with_suffix(".idx").stat().st_size < 2 * len(documents)

    shard = TokenShard(str(tmp_path), shard_path.stem)
    assert shard.ids(417, 418).tolist() == expected[417] and shard.doc_ids(
        417, 418
    ).to_pylist() == [4170]

    # Simulate corruption: an orphan file from a failed task is ignored, and a truncated file raises an error.
    (tmp_path / "00000000-000000-lost.ids").write_bytes(b"\x01\x00")
    assert read_token_files(spark, str(tmp_path)).count() == len(documents)
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(ValueError):
        shard.ids(599, 600)


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    write_token_files(
        no_documents, str(tmp_path), get_vocabulary_path(TOKENIZER), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_contents_query_matches_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(*read_stored_documents(sample))
    token_ids = [
        [*ids, 2]
        for ids in brute_force.encode_with_reference_tokenizer(TOKENIZER, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(brute_force.ids_crc32, token_ids),
    )
    assert sort_rows(queries.token_file_contents(spark, sample)) == sort_rows(expected)
