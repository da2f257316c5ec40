"""Data quality jobs over a landing directory. Jobs that check stored tables load a new scratch warehouse first."""

from pyspark.sql import DataFrame, SparkSession
from touchline.gold.derived import DerivedStar
from touchline.gold.load import load_gold
from touchline.gold.refresh import refresh_aggregates
from touchline.gold.star import StoredStar
from touchline.quality import baseline, profiling, reconciliation
from touchline.quality.latency import time_reports
from touchline.silver.cleaning import clean_tables
from touchline.silver.load import load_silver
from touchline.sources.landing import (
    BASELINE_DELIVERY,
    filter_delivered_until,
    read_raw_tables,
)
from touchline.storage.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, max length and most frequent value for each source column."""
    return profiling.column_profile(read_raw_tables(spark, data_dir))


def raw_orphan_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and orphaned IDs for each of the twelve foreign keys between the source tables."""
    return profiling.orphan_checks(read_raw_tables(spark, data_dir))


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys, with the number of rows and distinct versions of each."""
    return profiling.duplicate_keys(read_raw_tables(spark, data_dir))


def raw_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, unparseable, out-of-range and valid dates, seasons and minutes in each delivery."""
    return profiling.range_checks(read_raw_tables(spark, data_dir))


def parse_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in four numeric source columns."""
    return profiling.number_spellings(read_raw_tables(spark, data_dir))


def parse_date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in the date columns."""
    return profiling.date_spellings(read_raw_tables(spark, data_dir))


def match_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home and away scores that differ from the goal event count or the sum of player goals."""
    return reconciliation.find_goal_mismatches(
        clean_tables(read_raw_tables(spark, data_dir))
    )


def checksum_baseline_compare(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Record fingerprints for the baseline deliveries, then report which tables and years have changed since."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    baseline.record_silver(warehouse, clean_tables(filter_delivered_until(raw, cutoff)))
    return baseline.compare_silver(warehouse, clean_tables(raw))
