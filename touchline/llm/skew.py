"""Salted lookup join for skewed data, where one hot key may account for a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 256


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, spreading each key's rows across up to ``NUM_SALTS`` tasks.

    A lookup row is replicated only for the salts its key actually uses, so a rare key needs just one copy.
    ``df`` is read twice and should be materialized. The salt is a deterministic hash of ``spread_by``, so
    a retried task sends every row to the same partition.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
