"""Size checks for broadcasting a small summary to avoid shuffling a large table."""

import re

from pyspark.sql import SparkSession

FEW_ROWS = 20_000
BYTES_PER_ID = 64
"""Memory used by one id in a broadcast join's hash table."""

_HEAP_SHARE = 1 / 20


def is_worth_summarizing(rows: int) -> bool:
    """Return whether a table is large enough to justify the extra jobs needed to summarize it."""
    return rows > FEW_ROWS


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether broadcasts are enabled and ``size`` bytes is a small fraction of the driver and executor heaps."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    is_local = re.fullmatch(r"local(\[.*])?", spark.sparkContext.master)
    roles = ["driver"] if is_local else ["driver", "executor"]
    return size <= _HEAP_SHARE * min(
        _parse_heap_bytes(spark.conf.get(f"spark.{role}.memory", "1g"))
        for role in roles
    )


def _parse_heap_bytes(setting: str) -> int:
    amount, unit = re.match(r"(\d+)([bkmgtp]?)", setting.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "m")
