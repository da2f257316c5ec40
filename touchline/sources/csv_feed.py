"""Parse a feed of delivered CSV files, one file per row, entirely in the JVM.

Every file has its own encoding and header, which Spark's CSV reader cannot vary within one scan.
Files are independent, so parsing is parallelized by file; rows for unknown entities are ignored.
"""

from pyspark.sql import DataFrame

from touchline.functions import array_of, literal
from touchline.sources import csv_text
from touchline.sources.schemas import SOURCE_COLUMNS

UTF_8, LATIN_1 = "utf-8", "latin-1"

_KNOWN_ENTITY = f"entity IN ({', '.join(map(literal, SOURCE_COLUMNS))})"

REPORT_COLUMNS = (
    "encoding",
    "rows_read",
    "rows_loaded",
    "rows_skipped",
    "missing_columns",
    "extra_columns",
)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per loaded record, with its ``record_no``, its ``cells`` in schema order and its file's report.

    A file without loaded records keeps one row with a null ``record_no``. Empty lines and records
    longer than the header are skipped; shorter ones are padded with nulls.
    """
    lineage_columns = [column for column in files_df.columns if column != "content"]
    schema_cases = " ".join(
        f"WHEN '{entity}' THEN {array_of(columns)}"
        for entity, columns in SOURCE_COLUMNS.items()
    )
    strip_bom_expr = (
        "IF(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content)"
    )
    decode_expr = f"IF(encoding = '{UTF_8}', CAST({strip_bom_expr} AS STRING), decode(content, 'ISO-8859-1'))"
    data_rows_expr = (
        f"transform(slice(filled, 2, size(filled)), line -> {csv_text.fields('line')})"
    )
    per_file_df = (
        files_df.where(_KNOWN_ENTITY)
        .selectExpr(
            "*",
            f"CASE entity {schema_cases} END AS expected",
            f"IF(is_valid_utf8(CAST(content AS STRING)), '{UTF_8}', '{LATIN_1}') AS encoding",
        )
        .selectExpr("*", f"{csv_text.records(decode_expr)} AS lines")
        .selectExpr("*", "array_remove(lines, '') AS filled")
        .selectExpr(
            "*",
            f"coalesce({csv_text.header_names('get(filled, 0)')}, array()) AS header",
        )
        .selectExpr(
            "*",
            f"filter({data_rows_expr}, record -> size(record) <= size(header)) AS loaded",
            "size(lines) - least(size(filled), 1L) AS rows_read",
        )
        .selectExpr(
            "*",
            "CAST(size(loaded) AS BIGINT) AS rows_loaded",
            "rows_read - size(loaded) AS rows_skipped",
            "array_join(array_except(expected, header), ',') AS missing_columns",
            "concat_ws(',', filter(header, name -> NOT array_contains(expected, name))) AS extra_columns",
            "transform(expected, name -> INT(array_position(header, name)) - 1) AS places",
        )
    )
    records_df = per_file_df.selectExpr(
        *lineage_columns,
        *REPORT_COLUMNS,
        "places",
        "posexplode_outer(loaded) AS (offset, record)",
    )
    return records_df.selectExpr(
        *lineage_columns,
        *REPORT_COLUMNS,
        "offset + 1L AS record_no",
        "transform(places, place -> get(record, place)) AS cells",
    )


def extract_file_reports(parsed_df: DataFrame) -> DataFrame:
    """Return one report row per file from the output of :func:`parse_files`."""
    return parsed_df.where("record_no IS NULL OR record_no = 1").drop(
        "record_no", "cells"
    )


def extract_entity_records(parsed_df: DataFrame, entity: str) -> DataFrame:
    """Expand one entity's records from :func:`parse_files` into its source columns; empty fields become null."""
    column_exprs = [
        f"IF(cells[{index}] = '', NULL, cells[{index}]) AS {name}"
        for index, name in enumerate(SOURCE_COLUMNS[entity])
    ]
    records_df = parsed_df.where(
        f"entity = {literal(entity)} AND record_no IS NOT NULL"
    )
    return records_df.selectExpr("*", "file_name AS source_file", *column_exprs)
