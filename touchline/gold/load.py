"""Merge silver into the stored gold layer.

Each gold table stores a watermark for its silver source in its manifest, and each fact also stores watermarks
for its dimension dependencies. A load transforms only the silver parts published after the watermark, plus
older rows affected by a corrected match or a late-arriving player or club.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from touchline.frames import TableProvider
from touchline.functions import exprs
from touchline.gold.calendar import generate_calendar_rows
from touchline.gold.model import (
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    LOAD_STAGES,
    REVISION,
    Dimension,
    Fact,
)
from touchline.gold.rows import TRANSFORMS
from touchline.gold.star import BulkLoadStar, CloneLoadStar, StoredStar
from touchline.operators.broadcasts import is_worth_summarizing
from touchline.operators.keys import assign_surrogate_keys
from touchline.operators.lookup import look_up
from touchline.operators.merge import NEVER, MergeResult, if_changed, insert, upsert
from touchline.silver.entities import DATED_ENTITIES, ENTITIES, SYNTHETIC
from touchline.storage.audit import RowCounts
from touchline.storage.table import Table
from touchline.storage.warehouse import Run, Warehouse
from touchline.threads import map_concurrently, run_concurrently


def load_gold(run: Run, rebuild: bool = False) -> dict[str, MergeResult]:
    """Incrementally load all ten gold tables from stored silver. Does nothing if silver has no dated rows.

    ``rebuild`` ignores the watermarks and compares every row again, which repairs a corrupted table.
    """
    if not (years := get_silver_years(run.warehouse)):
        return {}
    tables = [*DIMENSIONS.values(), *FACTS.values()]
    calendar_result, table_results = run_concurrently(
        run.spark,
        lambda: load_calendar(run, years, rebuild),
        lambda: _load_in_dependency_order(
            run, tables, lambda table: _load_table_incremental(run, table, rebuild)
        ),
    )
    return {DIM_DATE.name: calendar_result, **table_results}


def load_incremental(
    run: Run, tables: Collection[Dimension | Fact]
) -> dict[str, MergeResult]:
    """Load a subset of tables like :func:`load_gold`. Their upstream dimensions must be included or up to date."""
    return (
        _load_in_dependency_order(
            run, tables, lambda table: _load_table_incremental(run, table, False)
        )
        if get_silver_years(run.warehouse)
        else {}
    )


def load_tables(
    run: Run, silver: TableProvider, tables: Collection[Dimension | Fact]
) -> dict[str, MergeResult]:
    """Load the given dimensions and facts from their full source tables, which should be materialized."""
    return _load_in_dependency_order(
        run, tables, lambda table: _load_table(run, table, silver(table.source))
    )


def get_silver_years(warehouse: Warehouse) -> range:
    """Return the range of years covered by stored silver, based on partition metadata."""
    parts = [
        part
        for entity in DATED_ENTITIES
        for part in warehouse.table(entity.spec).manifest().parts
    ]
    years = {part.partition["year"] for part in parts} - {None}
    return range(min(years), max(years) + 1) if years else range(0)


def _load_in_dependency_order(
    run: Run,
    tables: Collection[Dimension | Fact],
    load_fn: Callable[[Dimension | Fact], MergeResult],
) -> dict[str, MergeResult]:
    """Load each table after the dimensions that its foreign keys reference."""
    pending = [
        table for table in tables if not run.has_finished("gold", table.spec.name)
    ]
    stages = [[table for table in stage if table in pending] for stage in LOAD_STAGES]
    results = (
        zip(stage, map_concurrently(run.spark, load_fn, stage)) for stage in stages
    )
    return {table.spec.name: result for stage in results for table, result in stage}


def _load_table(run: Run, table: Dimension | Fact, source: DataFrame) -> MergeResult:
    return (load_dimension if isinstance(table, Dimension) else load_fact)(
        run, table, source
    )


def _load_table_incremental(
    run: Run, table: Dimension | Fact, rebuild: bool
) -> MergeResult:
    """Merge changes since the last load. Watermarks are committed last, so a retry after a crash merges the same rows."""
    target = run.table(table.spec)
    silver = run.table(ENTITIES[table.source].spec)
    manifest = silver.manifest()
    old_watermarks = {} if rebuild else target.manifest().notes
    last_loaded_version = old_watermarks.get("silver", -1)
    source = silver.read_parts(
        [part for part in manifest.parts if part.since > last_loaded_version]
    )
    new_watermarks = {"silver": manifest.version}

    if isinstance(table, Fact):
        for _, dimension, watermark_column in table.dependencies:
            new_watermarks[dimension.spec.name] = _get_max_value(
                run.table(dimension.spec), watermark_column
            )
        processed_df = silver.read_parts(
            [part for part in manifest.parts if part.since <= last_loaded_version]
        )
        source = source.unionByName(
            _get_rows_affected_by_dimension_changes(
                run, table, processed_df, old_watermarks, new_watermarks
            )
        )
        result = load_fact(run, table, source, arranged=True)
    else:
        result = load_dimension(run, table, source)
    _update_table_metadata(target, new_watermarks)
    return result


def _get_rows_affected_by_dimension_changes(
    run: Run,
    fact: Fact,
    df: DataFrame,
    old_watermarks: Mapping[str, int],
    new_watermarks: Mapping[str, int],
) -> DataFrame:
    """Return silver rows that reference a dimension member added or revised since the fact's watermark."""
    flagged_df, flags = df, ["false"]
    for column, dimension, watermark_column in fact.dependencies:
        name = dimension.spec.name
        if new_watermarks[name] > old_watermarks.get(name, 0):
            changed_members_df = (
                run.table(dimension.spec)
                .read()
                .where(f"{watermark_column} > {old_watermarks.get(name, 0)}")
            )
            changed_keys_df = changed_members_df.selectExpr(
                f"{dimension.business_key} AS {column}", f"true AS {name}_moved"
            )
            flagged_df = look_up(flagged_df, changed_keys_df, [column])
            flags.append(f"{name}_moved")
    return flagged_df.where(" OR ".join(flags)).select(*df.columns)


def load_calendar(run: Run, years: range, rebuild: bool = False) -> MergeResult:
    """Insert missing dates for the given years into the date dimension. Existing rows are never updated."""
    table = run.table(DIM_DATE)
    first_year, last_year = table.manifest().notes.get("years", (1, 0))
    with run.step("gold", DIM_DATE.name) as counts:
        if (
            not years
            or first_year <= years[0]
            and years[-1] <= last_year
            and not rebuild
        ):
            return _record_merge_metrics(MergeResult(), counts, read=0)
        year_range_df = run.spark.sql(
            f"SELECT {years[0]} AS first_year, {years[-1]} AS last_year"
        )
        result = upsert(table, generate_calendar_rows(year_range_df), update_when=NEVER)
        _update_table_metadata(table, {"years": [years[0], years[-1]]})
        return _record_merge_metrics(
            result,
            counts,
            read=(date(years[-1], 12, 31) - date(years[0], 1, 1)).days + 1,
        )


def load_dimension(run: Run, dimension: Dimension, source: DataFrame) -> MergeResult:
    """Upsert a dimension as SCD Type 1. Existing members keep their surrogate keys; new members get higher ones.

    On the first load of synthetic rows, all of them are known to be new and are appended without a comparison.
    """
    name = dimension.spec.name
    surrogate_key = dimension.surrogate_key
    table = run.table(dimension.spec)

    def prepare_inserts(df: DataFrame) -> DataFrame:
        new_members_df = df.drop(REVISION).selectExpr("*", f"0L AS {REVISION}")
        return assign_surrogate_keys(
            new_members_df,
            dimension.business_key,
            surrogate_key,
            above=_get_max_value(table, surrogate_key),
        )

    with run.step("gold", name) as counts:
        member_count_expr = (
            f"count(DISTINCT {dimension.distinct_of})"
            if dimension.distinct_of
            else "count(*)"
        )
        synthetic_count_expr = (
            f"count_if(origin = '{SYNTHETIC}')"
            if "is_synthetic" in dimension.spec.columns
            else "0"
        )
        source_count, member_count, synthetic_count = source.selectExpr(
            "count(*)", member_count_expr, synthetic_count_expr
        ).first()
        if not source_count:
            return _record_merge_metrics(MergeResult(), counts, source_count)
        staged_df = TRANSFORMS[name](source, StoredStar(run.warehouse)).selectExpr(
            "*",
            f"CAST(NULL AS BIGINT) AS {surrogate_key}",
            f"{table.manifest().version + 1}L AS {REVISION}",
        )
        if synthetic_count == source_count and not table.row_count(is_synthetic=True):
            return _record_merge_metrics(
                insert(table, prepare_inserts(staged_df), table.manifest()),
                counts,
                source_count,
            )
        update_condition = if_changed(
            [column for column in dimension.spec.columns if column != REVISION]
        )
        result = upsert(
            table,
            staged_df,
            keep=[surrogate_key],
            update_when=update_condition,
            on_insert=prepare_inserts,
            expected_rows=member_count,
        )
        return _record_merge_metrics(
            result, counts, source_count, repeats=source_count - member_count
        )


def load_fact(
    run: Run, fact: Fact, source: DataFrame, arranged: bool = False
) -> MergeResult:
    """Transform the given silver rows and upsert them into a fact table.

    Rows are matched by business key across all years, so a row with a corrected date moves to its new
    partition instead of being duplicated. Unchanged files are not rewritten. A key's origin never changes,
    so real and synthetic rows are merged separately, and the first synthetic load skips comparison and sorting.
    Set ``arranged`` if the source is range-partitioned by key, as stored silver is, to skip repartitioning
    on the initial load.
    """
    name = fact.spec.name
    table = run.table(fact.spec)
    is_synthetic_expr = f"(origin = '{SYNTHETIC}')"
    with run.step("gold", name) as counts:
        source_counts, merge_counts = (
            dict(source.groupBy(*exprs(is_synthetic_expr)).count().collect()),
            [],
        )
        for is_synthetic in sorted(source_counts.keys() - {None}):
            real_star_cls = (
                BulkLoadStar
                if is_worth_summarizing(source_counts[is_synthetic])
                else StoredStar
            )
            star = (CloneLoadStar if is_synthetic else real_star_cls)(run.warehouse)
            fact_df = TRANSFORMS[name](
                source.where(f"{is_synthetic_expr} = {is_synthetic}"), star
            )
            if is_synthetic and not table.row_count(is_synthetic=True):
                merge_counts += insert(table, fact_df, table.manifest()).tallies
            else:
                partition_filters = [{"is_synthetic": is_synthetic}]
                merge_counts += upsert(
                    table,
                    fact_df,
                    within=partition_filters,
                    expected_rows=source_counts[is_synthetic],
                    arranged=arranged,
                ).tallies
        return _record_merge_metrics(
            MergeResult(merge_counts), counts, sum(source_counts.values())
        )


def load_fact_year(run: Run, fact: Fact, source: DataFrame, year: int) -> MergeResult:
    """Upsert the rows of one calendar year. Other year partitions change only if a row moves out of them."""
    return load_fact(run, fact, source.where(f"year = {year:d}"))


def _get_max_value(table: Table, column: str) -> int:
    return (
        table.row_count() and table.read().selectExpr(f"max({column})").first()[0]
    ) or 0


def _update_table_metadata(table: Table, metadata: Mapping) -> None:
    manifest = table.manifest()
    if any(manifest.notes.get(key) != value for key, value in metadata.items()):
        table.publish(manifest, notes=metadata)


def _record_merge_metrics(
    result: MergeResult, counts: RowCounts, read: int, repeats: int = 0
) -> MergeResult:
    """Record the audit row counts for a merge.

    ``read`` and ``repeats`` (duplicates) are counted on the source, independently of the merge, to expose row loss.
    """
    counts.rows_read, counts.rows_discarded, counts.rows_transformed = (
        read,
        repeats,
        result.count(),
    )
    result.report_to(counts)
    return result
