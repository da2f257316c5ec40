"""Queries that run each operator with production settings on the ``documents`` table of a corpus directory.

To keep the results compact, the texts and token ids that the operators return are replaced by digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe
from touchline.llm.documents import read_documents
from touchline.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from touchline.llm.packing import chunk_documents, assign_chunks_to_sequences
from touchline.llm.quality import fit_references, score_quality
from touchline.llm.simhash import group_near_duplicates
from touchline.llm.suffix_dedup import find_repeats
from touchline.llm.token_counts import count_tokens
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokenization import get_vocabulary_path
from touchline.llm.toxicity import fit_toxicity, score_toxicity
from touchline.storage.scratch import new_scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the retained document."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return mark_exact_duplicates(read_documents(spark, corpus_dir), index).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_file_contents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, corpus_dir),
        path,
        get_vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_documents(spark, corpus_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flag, using references fitted on the same corpus."""
    docs = read_documents(spark, corpus_dir)
    return score_quality(docs, fit_references(docs))


def byte_bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual BPE ranks, and return digests of both results."""
    ranks_file = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(
        read_documents(spark, corpus_dir), ranks_file, decode_back=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        read_documents(spark, corpus_dir), get_vocabulary_path(TRAINING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and its position in a packed training sequence."""
    docs = read_documents(spark, corpus_dir)
    tokenizer_file = get_vocabulary_path(TRAINING_TOKENIZER)
    chunks = chunk_documents(docs, tokenizer_file, TRAINING_END_ID, SEQUENCE_TOKENS)
    return assign_chunks_to_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        ),
        SEQUENCE_TOKENS,
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the remaining bytes."""
    return find_repeats(read_documents(spark, corpus_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a toxicity model with 20% of the labels held out, then score every document."""
    is_held_out = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
    docs = read_documents(spark, corpus_dir)
    model = fit_toxicity(
        docs,
        spark.read.parquet(f"{corpus_dir}/labels.parquet").where(
            f"NOT ({is_held_out})"
        ),
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "CAST(score >= 0.5 AS INT) AS predicted",
    )
