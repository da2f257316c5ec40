"""Exact deduplication against a persistent index of SHA-256 digests, using only built-in Spark functions.

Texts are compared byte for byte, with null treated as empty. Among duplicates within a batch, the row with
the largest ``doc_id`` is kept. Null ids rank last, and exactly one row is kept when ids are tied.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.documents import doc_id, deduplicate_by_key, text, row_struct
from touchline.llm.skew import salted_lookup_join
from touchline.storage.folder import Folder
from touchline.storage.scratch import materialize

_LAYOUT_FILE = "layout.json"


class DigestIndex:
    """Persistent index of the digests of all texts seen so far, stored as Parquet bucketed and sorted by digest.

    Bucketed joins shuffle only the incoming batch, never the index. The index is created on first use, with
    ``buckets`` defaulting to the number of shuffle partitions; set it according to the eventual corpus size.
    Later sessions can reopen the index by path. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            folder.create_text(_LAYOUT_FILE, json.dumps(layout))
        self.buckets = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {path} has {self.buckets} buckets, not {buckets}"
            )
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
        )
        location = json.dumps(f"{folder.uri}/digests", ensure_ascii=False)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, batch BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {location}"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return one row per ``digest``, with the retained id (``keep_id``) and the ``batch`` that added it."""
        return self._spark.table(self._table).hint("merge")

    def admit(self, candidates_df: DataFrame, batch: int) -> DataFrame:
        """Index and return the candidates not seen in an earlier batch.

        Each candidate must have a unique ``digest`` and a ``keep_id``. Batch numbers must be non-decreasing.
        Rerunning a completed or failed batch is idempotent: it returns the same rows and appends only missing entries.
        """
        is_prior_batch = F.col("batch") < batch
        new_df = materialize(
            candidates_df.join(
                self.entries().where(is_prior_batch), "digest", "left_anti"
            )
        )
        unindexed_df = new_df.join(
            self.entries().where(~is_prior_batch), "digest", "left_anti"
        )
        entries_df = unindexed_df.select("digest", "keep_id", F.lit(batch))
        entries_df.repartition(self.buckets, "digest").write.insertInto(self._table)
        return new_df


def mark_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex, batch: int = 0
) -> DataFrame:
    """Flag duplicates within a batch and against the index, and add new digests to the index.

    Returns one row per document: ``doc_id``; ``keep_id``, the canonical document for its text, possibly from an
    earlier batch; ``group_size``, the number of rows in this batch with that text; ``kept``; and ``digest``.
    """
    digests_df = materialize(
        docs_df.select(
            doc_id(), _text_digest(), F.monotonically_increasing_id().alias("serial")
        )
    )
    groups_df = materialize(
        digests_df.groupBy("digest")
        .agg(
            F.expr("max(struct(doc_id, serial)) AS winner"),
            F.expr("count(*) AS group_size"),
        )
        .selectExpr(
            "digest",
            "winner.doc_id AS keep_id",
            "winner.serial AS keep_serial",
            "group_size",
        )
    )
    seen_df = groups_df.select("digest", "group_size").join(
        index.entries().where(F.col("batch") < batch), "digest"
    )
    canonical_df = index.admit(groups_df, batch).unionByName(
        seen_df.drop("batch"), allowMissingColumns=True
    )
    return salted_lookup_join(
        digests_df, canonical_df, "digest", spread_by="serial"
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "serial <=> keep_serial AS kept", "digest"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex, batch: int = 0
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` would keep, with all columns, and index their digests."""
    hashed_df = docs_df.select(row_struct(), _text_digest(), doc_id().alias("keep_id"))
    return index.admit(
        deduplicate_by_key(hashed_df, "digest", F.desc_nulls_last("keep_id")), batch
    ).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(text(), 256)).alias("digest")
