"""A landing folder: ``raw_<entity>.parquet`` for rows landed as text, ``csv_files.parquet`` for unread files.

Each of them may be a single file or a directory. They are read with declared schemas, as a batch or
as a stream.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import ColumnTypes, TableProvider, to_ddl
from touchline.sources.schemas import CSV_FEED_COLUMNS, raw_columns

BASELINE_DELIVERY = 4
"""Jobs that compare two states of a landing folder take the deliveries up to this ``cutoff`` as their baseline."""

BYTES_PER_TRIGGER = 64 * 2**30


def read_raw_tables(spark: SparkSession, folder: str) -> TableProvider:
    """Return a provider that reads a landing folder's raw tables by entity name."""
    return cache(
        lambda entity: _read_parquet(
            spark, folder, f"raw_{entity}", raw_columns(entity)
        )
    )


def read_csv_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder's delivered CSV files, one file per row."""
    return _read_parquet(spark, folder, "csv_files", CSV_FEED_COLUMNS)


def filter_delivered_until(raw: TableProvider, load_no: int) -> TableProvider:
    """Filter the raw tables to deliveries up to and including ``load_no``."""
    return lambda entity: raw(entity).where(f"load_no <= {load_no}")


def filter_delivered_after(raw: TableProvider, load_no: int) -> TableProvider:
    """Filter the raw tables to deliveries after ``load_no``."""
    return lambda entity: raw(entity).where(f"load_no > {load_no}")


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    entity: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read an entity's raw rows as a stream of incoming Parquet files."""
    return _read_parquet_stream(
        spark, folder, f"raw_{entity}", raw_columns(entity), bytes_per_trigger
    )


def read_csv_feed_stream(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Read the delivered CSV files as a stream."""
    return _read_parquet_stream(
        spark, folder, "csv_files", CSV_FEED_COLUMNS, bytes_per_trigger
    )


def _read_parquet(
    spark: SparkSession, folder: str, name: str, columns: ColumnTypes
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(f"{folder}/{name}.parquet")


def _read_parquet_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: ColumnTypes,
    bytes_per_trigger: int,
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # The streaming file source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")
