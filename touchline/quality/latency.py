"""Latency checks for the standard reports."""

import time

from pyspark.sql import DataFrame

from touchline.analytics.standard import STANDARD_REPORTS
from touchline.frames import create_report_df
from touchline.gold.star import StoredStar
from touchline.storage.warehouse import Warehouse

LIMIT_SECONDS = 3.0


def time_reports(
    warehouse: Warehouse, limit_seconds: float = LIMIT_SECONDS
) -> DataFrame:
    """Time each standard report in turn, from opening its tables to collecting its small result, and flag slow ones."""
    rows = []
    for name, report_fn in STANDARD_REPORTS.items():
        start_time = time.perf_counter()
        row_count = len(report_fn(StoredStar(warehouse)).collect())
        elapsed_seconds = time.perf_counter() - start_time
        rows.append(
            (name, row_count, elapsed_seconds, elapsed_seconds >= limit_seconds)
        )
    columns = {
        "report": "string",
        "rows_returned": "bigint",
        "seconds": "double",
        "too_slow": "boolean",
    }
    return create_report_df(warehouse.spark, columns, rows)
