"""Bronze jobs that read a landing directory's file feed. Jobs that write data use a new scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from touchline.frames import create_report_df
from touchline.sources.csv_feed import (
    REPORT_COLUMNS,
    extract_entity_records,
    parse_files,
)
from touchline.sources.landing import read_csv_feed
from touchline.sources.schemas import SOURCE_COLUMNS
from touchline.storage.audit import OK
from touchline.storage.warehouse import Warehouse
from touchline.threads import map_concurrently


def bronze_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loaded match event records unmodified, with their source file and record number."""
    records_df = extract_entity_records(
        parse_files(read_csv_feed(spark, data_dir)), "game_events"
    )
    return records_df.selectExpr(
        "file_id", "record_no", "source_file", *SOURCE_COLUMNS["game_events"]
    )
