"""Expansion jobs that run against a landing folder with the default targets."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from touchline.expansion.validation import validate_expansion
from touchline.frames import TableProvider, create_report_df, union_all
from touchline.quality.baseline import record_silver
from touchline.silver.cleaning import clean_tables, build_parent_lookups
from touchline.silver.entities import ENTITIES
from touchline.silver.load import read_silver_tables
from touchline.sources.landing import read_raw_tables
from touchline.threads import run_concurrently
