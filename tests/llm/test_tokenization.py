import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    build_edge_case_documents,
    generate_prose,
    read_stored_documents,
)
from touchline.llm import byte_bpe, queries, tokenization
from touchline.llm.arrays import rebatch_by_size, get_bytes_and_offsets
from touchline.llm.token_counts import count_tokens
from touchline.llm.tokenization import (
    TextEncoder,
    load_encoder,
    find_safe_split_points,
    get_vocabulary_path,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def generate_fuzzed_texts() -> list[str]:
    rng = random.Random(5)
    parts = [
        *"  \n\n\t\r\v\x1c \u0085 　'sdaAé1.!🙂",
        "'re",
        "́",
        "”",
        "<|endoftext|>",
        "the",
    ]
    return [
        "".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert (
        encoder.count(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 2000)
    monkeypatch.setattr(tokenization, "BATCH_BYTES", 3000)
    encoder = load_encoder(get_vocabulary_path(name))
    texts = [*generate_fuzzed_texts(), generate_prose(1, 5000)]
    assert encoder.separators == b" \n"
    assert encode_texts(encoder, texts) == brute_force.encode_with_reference_tokenizer(
        name, texts
    )


def test_no_split_point_follows_whitespace():
    whitespace_chars = regex.findall(
        r"\s", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    data, offsets = get_bytes_and_offsets(
        pa.array([f"{char} \n" for char in whitespace_chars])
    )
    assert find_safe_split_points(data, offsets, b" \n").tolist() == offsets.tolist()


@pytest.mark.parametrize(
    "pattern, separators", [(r" ?[^\s\w]+\n*| ?\w+|\s+", b" "), (r"[^.]+|\.", b"")]
)
def test_encoder_splits_only_at_custom_pre_tokenizer_boundaries(
    tmp_path, pattern, separators
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    texts = generate_fuzzed_texts()
    split = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [split, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = load_encoder(str(tmp_path / "other.json"))
    assert encoder.separators == separators and encode_texts(encoder, texts) == expected


def test_encoder_matches_sentencepiece():
    path = get_vocabulary_path("piece_bpe_32k.model")
    texts = generate_fuzzed_texts()
    assert encode_texts(load_encoder(path), texts) == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_sentencepiece_encodes_long_texts_in_chunks(monkeypatch):
    path = get_vocabulary_path("piece_bpe_32k.model")
    texts = [generate_prose(2, 5000), *generate_fuzzed_texts()]
    chunk_sizes = []
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    original_encode = SentencePieceProcessor.encode

    def encode_spy(processor: SentencePieceProcessor, text: str) -> list[int]:
        chunk_sizes.append(len(text))
        return original_encode(processor, text)

    monkeypatch.setattr(SentencePieceProcessor, "encode", encode_spy)
    monkeypatch.setattr(tokenization, "_CALL_BYTES", 3)
    load_encoder.cache_clear()
    assert (
        encode_texts(load_encoder(path), texts[:1]) == expected[:1]
        and max(chunk_sizes) < 100
    )
    assert encode_texts(load_encoder(path), texts) == expected


def test_batches_are_balanced_by_bytes():
    texts = ["x" * 36] * 25 + ["y" * 5000] + [""] * 40
    input_batches = [
        pa.record_batch({"text": texts[start : start + 7]})
        for start in range(0, len(texts), 7)
    ]
    batches = [
        batch["text"].to_pylist() for batch in rebatch_by_size(input_batches, 1000)
    ]
    assert sum(batches, []) == texts and list(map(len, batches)) == [
        10,
        10,
        6,
        16,
        16,
        8,
    ]


def test_count_tokens_handles_edge_case_documents(odd, no_documents):
    doc_ids, texts = zip(*build_edge_case_documents())
    byte_sizes = [len((text or "").encode()) for text in texts]
    expected = zip(
        doc_ids,
        byte_sizes,
        map(
            len, brute_force.encode_with_reference_tokenizer("byte_bpe_50k.json", texts)
        ),
    )
    assert sort_rows(
        count_tokens(odd, get_vocabulary_path("byte_bpe_50k.json"), batch_bytes=2000)
    ) == sort_rows(expected)
    assert (
        count_tokens(no_documents, get_vocabulary_path("byte_bpe_50k.json")).collect()
        == []
    )


def test_token_count_query(spark, sample):
    doc_ids, texts = zip(*read_stored_documents(sample))
    counts = list(
        map(
            len, brute_force.encode_with_reference_tokenizer("byte_bpe_50k.json", texts)
        )
    )
    expected = zip(
        doc_ids,
        (len(text.encode()) for text in texts),
        counts,
        (count > 512 for count in counts),
    )
    assert sort_rows(queries.token_counts(spark, sample)) == sort_rows(expected)


@pytest.mark.parametrize(
    "name, pattern",
    [(RANKS_FILE, byte_bpe.SPLIT_PATTERN), ("byte_bpe_50k.tiktoken", r"[^.]+|\.")],
)
def test_vectorized_bpe_merges_match_tiktoken(name, pattern):
    rng = random.Random(2)
    long_pieces = [
        "".join(rng.choices("aaabé", k=size))
        for size in (*range(1, 70), 700, 900, 1500, 5000)
    ]
    texts = [*generate_fuzzed_texts(), *long_pieces]
    expected = brute_force.tiktoken_encoding(name, pattern).encode_ordinary_batch(texts)
    assert (
        encode_texts(
            byte_bpe.load_text_encoder(get_vocabulary_path(name), pattern), texts
        )
        == expected
    )


def test_bpe_merges_leftmost_pair_on_rank_ties():
    codec = byte_bpe.BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    ids, offsets = codec.encode([b"aaaaa", b"", b"xyz", b"xyzz"])
    assert ids.tolist() == [256, 256, 97, 257, *b"xyzz"] and offsets.tolist() == [
        0,
        3,
        3,
        4,
        8,
    ]
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(np.array([258]), np.array([0, 1]))


def test_edge_case_documents_round_trip(spark, odd, no_documents):
    ranks_file, (doc_ids, texts) = get_vocabulary_path(RANKS_FILE), zip(
        *build_edge_case_documents()
    )
    token_ids = brute_force.tiktoken_encoding(RANKS_FILE).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert sort_rows(byte_bpe.encode(odd, ranks_file)) == sort_rows(
        zip(doc_ids, token_ids)
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(odd, ranks_file), ranks_file)
    assert sort_rows(decoded_df) == sort_rows(
        zip(doc_ids, ((text or "").encode() for text in texts))
    )

    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None, *token_ids[0]])], "doc_id bigint, ids array<int>"
    )
    assert sort_rows(byte_bpe.decode(null_tokens_df, ranks_file)) == [
        (1, b""),
        (2, texts[0].encode()),
    ]
    assert byte_bpe.encode(no_documents, ranks_file, decode_back=True).collect() == []


def test_round_trip_query(spark, sample):
    encode = brute_force.tiktoken_encoding(RANKS_FILE).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids),
            brute_force.sha256(",".join(map(str, ids)).encode()),
            brute_force.sha256(text.encode()),
        )
        for doc_id, text in read_stored_documents(sample)
        for ids in [encode(text)]
    ]
    assert sort_rows(queries.byte_bpe_round_trip(spark, sample)) == sort_rows(expected)
