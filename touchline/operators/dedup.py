"""Deduplicate by key, keeping the highest version. Versions must be non-null and unique within a key.

Both implementations reduce a hot key to at most one row per input partition before the shuffle,
and both support column pruning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import exprs
from touchline.operators.broadcasts import BYTES_PER_ID, can_broadcast

# At this size, about 3% of buckets contain a 32-bit hash collision.
_KEYS_PER_BUCKET = 16_384


def keep_latest(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the latest row per key using an aggregation.

    Best for keys with many rows and for lookup tables: the optimizer knows that the result is
    unique by key, so it can eliminate a lookup join whose columns are unused.
    """
    agg_exprs = [
        f"max_by({column}, {version}) AS {column}"
        for column in rows.columns
        if column not in key
    ]
    return rows.groupBy(*key).agg(*exprs(*agg_exprs))


def drop_superseded(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the latest row per key using a top-1 window, which Spark applies before and after the shuffle.

    Up to twice as fast as :func:`keep_latest` on wide rows whose keys are mostly unique.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {version} DESC) AS _recency"
    return rows.selectExpr("*", row_number).where("_recency = 1").drop("_recency")


def find_duplicate_candidates(keys: DataFrame, expected_rows: int) -> DataFrame:
    """Return every occurrence of each duplicated row, plus possible false positives. ``keys`` is read twice.

    Rows are hashed into buckets, and only a 32-bit hash of each is shuffled. A bucket whose hashes are all
    distinct has no duplicates and is filtered out. ``expected_rows`` only determines the number of buckets.
    """
    columns = ", ".join(keys.columns)
    num_buckets = expected_rows // _KEYS_PER_BUCKET + 1
    if not can_broadcast(keys.sparkSession, num_buckets * BYTES_PER_ID):
        return keys
    bucket = f"pmod(xxhash64({columns}), {num_buckets}) AS _bucket"
    hashes = keys.selectExpr(bucket, f"hash({columns}) AS _hash").groupBy("_bucket")
    candidate_buckets = hashes.agg(
        F.expr("count(*) > size(collect_set(_hash)) AS _suspect")
    ).where("_suspect")
    return (
        keys.selectExpr("*", bucket)
        .join(F.broadcast(candidate_buckets), "_bucket", "left_semi")
        .drop("_bucket")
    )
