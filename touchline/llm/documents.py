"""Reader for the documents table and column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return the ``document`` join key, which distinguishes different texts with a null or duplicate id.

    The key is cast to the nullable type it has when read back, so joins can reuse an existing partitioning.
    """
    return (
        F.struct(doc_id(), F.xxhash64(text()).alias("text_hash"))
        .cast(DOCUMENT_KEY_TYPE)
        .alias("document")
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, which reduces hot-key skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by, key))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
