"""Validate an expanded warehouse. The checks are read-only, and all of them run even if one fails."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from touchline.frames import union_all
from touchline.functions import exprs, sum_exprs
from touchline.functions.cells import is_out_of_range
from touchline.functions.measures import LAST_SLOT
from touchline.gold import model
from touchline.quality import baseline
from touchline.quality.integrity import (
    BAD_ORIGIN,
    NO_BATCH,
    Lookup,
    RowCheck,
    failing_rows,
    orphan_checks,
)
from touchline.quality.volumes import origin_counts, synthetic_mark
from touchline.silver.entities import DATED_ENTITIES, ENTITIES, GAMES, SYNTHETIC
from touchline.silver.load import read_silver_tables
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse


def validate_expansion(warehouse: Warehouse, target_total: int) -> DataFrame:
    """Return the ``failures`` count per check kind and table. Record the silver baseline before expanding.

    * ``marks``: rows with an unknown origin, and synthetic rows without a batch id.
    * ``orphans``: rows that reference a missing parent row or dimension member.
    * ``isolation``: synthetic rows in real matches, and real rows in synthetic matches.
    * ``slot``: events outside the valid 15-minute slots.
    * ``real_rows``: 1 if a silver table's real rows differ from the stored baseline.
    * ``volume``: the number of rows by which silver falls short of ``target_total``.
    """
    counts_df = origin_counts(warehouse).selectExpr(
        "table_name", "total_rows AS rows_checked", "synthetic_rows"
    )
    silver_counts_df = counts_df.where(counts_df.table_name.isin(*ENTITIES))
    changed_df = baseline.compare_silver(
        warehouse, read_silver_tables(warehouse)
    ).where("NOT unchanged")
    row_failures_df = union_all(
        _count_failures(warehouse, spec, checks) for spec, checks in _build_row_checks()
    )
    results = [
        row_failures_df.where("check_name IS NULL").join(
            counts_df.drop("rows_checked"), "table_name"
        ),
        silver_counts_df.join(
            changed_df.selectExpr("table_name", "1L AS changed").distinct(),
            "table_name",
            "left",
        ).selectExpr(
            "*", "'real_rows' AS check_kind", "coalesce(changed, 0) AS failures"
        ),
        silver_counts_df.agg(
            *exprs(*sum_exprs("rows_checked", "synthetic_rows"))
        ).selectExpr(
            "*",
            "'silver' AS table_name",
            "'volume' AS check_kind",
            f"greatest({target_total:d}L - rows_checked, 0) AS failures",
        ),
    ]
    return union_all(results).selectExpr(
        "check_kind", *counts_df.columns, "failures", "failures = 0 AS passed"
    )


def _count_failures(
    warehouse: Warehouse, spec: TableSpec, checks: list[RowCheck]
) -> DataFrame:
    """Count failing rows. Match checks run on distinct keys first, and need a row-level join only if one fails."""
    for column in [check.subject for check in checks if check.kind == "isolation"]:
        match_checks = [
            check for check in checks if check.lookup and check.lookup.column == column
        ]
        results = failing_rows(
            warehouse, spec, match_checks, distinct_by=[column, *synthetic_mark(spec)]
        ).collect()
        if not any(row.failures for row in results):
            checks = [
                (
                    RowCheck(check.kind, check.subject, "false")
                    if check in match_checks
                    else check
                )
                for check in checks
            ]
    return failing_rows(warehouse, spec, checks)


def _build_row_checks() -> Iterator[tuple[TableSpec, list[RowCheck]]]:
    for entity in DATED_ENTITIES:
        checks = [
            RowCheck("marks", "origin", f"{BAD_ORIGIN} OR {NO_BATCH}"),
            *orphan_checks(entity),
        ]
        if entity.dated_by_game:
            checks.append(
                _build_isolation_check(
                    f"origin <=> '{SYNTHETIC}'", "game_id", GAMES.spec
                )
            )
        yield entity.spec, checks
    for table in (model.DIM_MATCH, *model.FACTS.values()):
        checks = orphan_checks(table)
        if table in (model.FACT_MATCH_EVENTS, model.FACT_PLAYER_PERFORMANCE):
            checks.append(
                _build_isolation_check(
                    "is_synthetic", "match_key", model.DIM_MATCH.spec
                )
            )
        if table is model.FACT_MATCH_EVENTS:
            checks.append(
                RowCheck("slot", "slot", is_out_of_range("slot", 0, LAST_SLOT))
            )
        yield table.spec, checks


def _build_isolation_check(
    is_synthetic_expr: str, column: str, match_spec: TableSpec
) -> RowCheck:
    """Build a check that a row and its match are both real or both synthetic. Orphans are counted separately."""
    match_lookup = Lookup(
        column, match_spec, column, "of_cloned_match", [synthetic_mark(match_spec)]
    )
    return RowCheck(
        "isolation",
        column,
        f"{column}_found AND ({is_synthetic_expr}) <> (of_cloned_match IS NOT NULL)",
        match_lookup,
    )
