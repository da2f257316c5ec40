"""Surrogate keys for new dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 4096


def assign_surrogate_keys(
    members: DataFrame, business_key: str, surrogate_key: str, above: int = 0
) -> DataFrame:
    """Assign each member a unique integer greater than ``above``. Members must be unique by ``business_key``.

    Members are hashed into buckets, and bucket ``b`` uses the offsets ``b``, ``b + NUM_BUCKETS`` and so on.
    Buckets need no shared counter, so this takes one evenly distributed shuffle, is deterministic
    across task retries, and leaves few gaps once a dimension is large.
    """
    bucket = f"pmod(xxhash64({business_key}), {NUM_BUCKETS})"
    row_index = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY {business_key}) - 1L"
    )
    return members.withColumn(
        surrogate_key, F.expr(f"{above + 1} + {bucket} + ({row_index}) * {NUM_BUCKETS}")
    )
