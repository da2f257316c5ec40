"""Row-level lineage: the source of each silver row and the version history of its key."""

from pyspark.sql import DataFrame

from touchline.frames import TableProvider, union_all
from touchline.functions import exprs
from touchline.operators.lookup import look_up
from touchline.silver import cleaning
from touchline.silver.cleaning import REJECTED, VALID
from touchline.silver.entities import ENTITIES, Entity


def build_row_lineage(raw: TableProvider, silver: TableProvider) -> DataFrame:
    """Return one row per real silver row, with its source delivery, file and raw row id.

    ``first_load_no`` is the first delivery with a valid version of its key, ``superseded_versions`` counts the
    other valid versions, and ``rejected_later`` counts rejected corrections newer than the stored row. ``raw``
    must be the rows that silver was loaded from; they are validated against the parent tables in ``silver``.
    """
    return union_all(
        _build_table_lineage(entity, raw(entity.name), silver)
        for entity in ENTITIES.values()
    )


def _build_table_lineage(
    entity: Entity, raw_df: DataFrame, silver: TableProvider
) -> DataFrame:
    versions_df = cleaning.validate_rows(
        entity,
        cleaning.parse_raw_rows(entity, raw_df, carry=["load_no", "source_file"]),
        silver,
    )
    # Force a sort-merge join: even if its files are small, silver has about as many rows as raw, too many to broadcast.
    stored_df = (
        silver(entity.name)
        .selectExpr(*entity.key, "row_id AS held_row_id")
        .hint("merge")
    )
    aggregations = {
        "row_id": "max(held_row_id)",
        "load_no": "max(load_no) FILTER (WHERE row_id = held_row_id)",
        "source_file": "max(source_file) FILTER (WHERE row_id = held_row_id)",
        "first_load_no": f"min(load_no) FILTER (WHERE {VALID})",
        "superseded_versions": f"count_if({VALID} AND row_id <> held_row_id)",
        "rejected_later": f"count_if({REJECTED} AND row_id > held_row_id)",
    }
    business_key = (
        f"concat_ws('|', {', '.join(f'STRING({column})' for column in entity.key)})"
    )
    return (
        look_up(versions_df, stored_df, entity.key, "inner")
        .groupBy(*entity.key)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in aggregations.items())))
        .selectExpr(
            f"'{entity.name}' AS table_name",
            f"{business_key} AS business_key",
            *aggregations,
        )
    )
