"""Warehouse health report: row volumes, baselines, integrity, audit reconciliation and report latency."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from touchline.expansion.validation import validate_expansion
from touchline.gold.star import StoredStar
from touchline.quality import baseline, integrity
from touchline.quality.latency import LIMIT_SECONDS, time_reports
from touchline.quality.reconciliation import reconcile_audit_counts
from touchline.quality.volumes import origin_counts, silver_total
from touchline.silver.load import read_silver_tables
from touchline.storage.warehouse import Warehouse


class Section(NamedTuple):
    """A section of the health report. It has one row per table, check or year, so it is small enough to collect."""

    title: str
    lines: list[Row]
    passed: bool


def build_health_report(
    warehouse: Warehouse,
    target_total: int | None = None,
    thorough: bool = False,
    latency_limit: float | None = LIMIT_SECONDS,
    baseline_name: str = baseline.DEFAULT_NAME,
) -> Iterator[Section]:
    """Run read-only health checks on a warehouse and yield the report sections.

    Row volume is checked only if ``target_total`` is set, baselines only if they have been recorded,
    and report latency only if ``latency_limit`` is set.
    """
    yield _build_section("Real and synthetic rows", origin_counts(warehouse), "true")
    if target_total is not None:
        total = silver_total(warehouse)
        yield Section(
            "Volume target",
            [Row(silver_rows=total, target=target_total)],
            total >= target_total,
        )
    if warehouse.table(baseline.SILVER_BASELINE).row_count():
        comparison_df = baseline.compare_silver(
            warehouse, read_silver_tables(warehouse)
        )
        yield _build_section(
            "Real rows against their baseline", comparison_df, "unchanged"
        )
    if warehouse.table(baseline.AGGREGATE_BASELINE).row_count(baseline=baseline_name):
        yield build_aggregate_section(warehouse, baseline_name)
    yield _build_section(
        "Integrity checks", integrity.single_checks(warehouse, thorough), "passed"
    )
    if thorough:
        yield _build_section(
            "Audit balance", reconcile_audit_counts(warehouse), "balanced"
        )
    if latency_limit is not None:
        yield _build_section(
            "Report speed", time_reports(warehouse, latency_limit), "NOT too_slow"
        )


def build_aggregate_section(warehouse: Warehouse, baseline_name: str) -> Section:
    """Build the section that compares the stored aggregates' control totals with the named baseline."""
    if not warehouse.table(baseline.AGGREGATE_BASELINE).row_count(
        baseline=baseline_name
    ):
        raise ValueError(f"No baseline is stored under the name {baseline_name!r}")
    comparison_df = baseline.compare_aggregates(warehouse, StoredStar(warehouse))
    return _build_section(
        "Aggregates against their baseline",
        comparison_df[comparison_df.baseline == baseline_name],
        "unchanged",
    )


def build_expansion_section(warehouse: Warehouse, target_total: int) -> Section:
    """Build the section with the acceptance checks for a data expansion."""
    return _build_section(
        "Expansion", validate_expansion(warehouse, target_total), "passed"
    )


def _build_section(title: str, report_df: DataFrame, pass_condition: str) -> Section:
    results = (
        report_df.selectExpr("struct(*) AS line", f"{pass_condition} AS passes")
        .orderBy("line")
        .collect()
    )
    return Section(
        title, [row.line for row in results], all(row.passes for row in results)
    )
