"""Record baselines of the real data and compare against them to detect changes."""

from pyspark.sql import DataFrame

from touchline.frames import TableProvider, union_all
from touchline.functions import exprs, literal
from touchline.functions.hashing import checksum
from touchline.gold.refresh import compute_control_totals
from touchline.gold.star import Star
from touchline.silver.entities import ENTITIES, Entity
from touchline.silver.load import exclude_synthetic_rows
from touchline.storage.table import TableSpec
from touchline.storage.warehouse import Warehouse, validate_partition_value

SILVER_BASELINE = TableSpec(
    "meta",
    "silver_baseline",
    {"table_name": "string", "year": "int", "rows": "bigint", "checksum": "string"},
    key=("table_name", "year"),
)
AGGREGATE_BASELINE = TableSpec(
    "meta",
    "aggregate_baseline",
    {
        "aggregate_name": "string",
        "measure": "string",
        "total": "decimal(28,2)",
        "baseline": "string",
    },
    key=("aggregate_name", "measure"),
    partition_by=("baseline",),
)

EMPTY_CHECKSUM = "0"
DEFAULT_NAME = "default"


def compute_fingerprints(silver: TableProvider) -> DataFrame:
    """Compute the count and checksum of non-synthetic rows per silver table and year; undated tables use year 0."""

    def compute_fingerprint(entity: Entity) -> DataFrame:
        year_expr = f"year({entity.date_column})" if entity.date_column else "0"
        grouped = exclude_synthetic_rows(silver)(entity.name).groupBy(
            *exprs(f"'{entity.name}' AS table_name", f"{year_expr} AS year")
        )
        return grouped.agg(
            *exprs(
                "count(*) AS rows", f"{checksum(entity.business_columns)} AS checksum"
            )
        )

    return union_all(map(compute_fingerprint, ENTITIES.values()))


def record_silver(warehouse: Warehouse, silver: TableProvider) -> None:
    """Overwrite the silver baseline with the current fingerprints."""
    warehouse.table(SILVER_BASELINE).overwrite(compute_fingerprints(silver))


def compare_silver(warehouse: Warehouse, silver: TableProvider) -> DataFrame:
    """Compare the current silver fingerprints with the stored baseline, for every table and year in either."""
    join_keys = list(SILVER_BASELINE.key)
    baseline_df = (
        warehouse.table(SILVER_BASELINE)
        .read()
        .toDF(*join_keys, "baseline_rows", "baseline_checksum")
    )
    return (
        baseline_df.join(
            compute_fingerprints(silver).toDF(
                *join_keys, "current_rows", "current_checksum"
            ),
            join_keys,
            "full",
        )
        .fillna(0)
        .fillna(EMPTY_CHECKSUM)
        .selectExpr(
            *join_keys,
            "baseline_rows",
            "current_rows",
            "baseline_checksum",
            "current_checksum",
            "baseline_rows = current_rows AND baseline_checksum = current_checksum AS unchanged",
        )
    )


def record_aggregates(
    warehouse: Warehouse, star: Star, name: str = DEFAULT_NAME
) -> None:
    """Store the aggregates' control totals as the named baseline."""
    totals_df = compute_control_totals(star).selectExpr(
        "*", f"{literal(validate_partition_value(name, 'baseline name'))} AS baseline"
    )
    warehouse.table(AGGREGATE_BASELINE).write(totals_df, replacing=[{"baseline": name}])


def compare_aggregates(warehouse: Warehouse, star: Star) -> DataFrame:
    """Compare the aggregates' control totals with every stored baseline. Even a 0.01 difference is a change."""
    join_keys = list(AGGREGATE_BASELINE.key)
    baselines_df = (
        warehouse.table(AGGREGATE_BASELINE)
        .read()
        .withColumnRenamed("total", "baseline_total")
    )
    return baselines_df.join(
        compute_control_totals(star).toDF(*join_keys, "current_total"),
        join_keys,
        "left",
    ).selectExpr(
        "baseline",
        *join_keys,
        "baseline_total",
        "current_total",
        "CAST(current_total - baseline_total AS DECIMAL(28, 2)) AS difference",
        "baseline_total <=> current_total AS unchanged",
    )
