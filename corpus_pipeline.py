"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage but the
last preserves its input columns. Null texts are treated as empty, rows with a null or duplicate id are processed
like any other document, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.documents import read_documents
from touchline.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from touchline.llm.packing import pack_documents
from touchline.llm.quality import drop_low_quality, fit_references
from touchline.llm.queries import SEQUENCE_TOKENS, TRAINING_END_ID, TRAINING_TOKENIZER
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.suffix_dedup import remove_repeats
from touchline.llm.tokenization import get_vocabulary_path
from touchline.storage.scratch import materialize, new_scratch_path

# About 50 words at 5 bytes each. Shorter than the operator's default, but boilerplate of this size is worth removing.
PASSAGE_BYTES = 250


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike every language in the corpus."""
    return drop_low_quality(docs, fit_references(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated passages, drop documents left empty, and recompute ``n_chars`` if present."""
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    chunks_df = pack_documents(
        docs, get_vocabulary_path(TRAINING_TOKENIZER), TRAINING_END_ID, SEQUENCE_TOKENS
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
