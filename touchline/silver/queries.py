"""Silver jobs that read a landing folder and write to a new scratch warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import create_report_df
from touchline.silver import cleaning, entities, ledger
from touchline.silver.cleaning import build_parent_lookups
from touchline.silver.entities import ENTITIES, Entity
from touchline.silver.lineage import build_row_lineage
from touchline.silver.load import load_silver, load_table, read_silver_tables
from touchline.silver.replay import replay_orphans
from touchline.sources.landing import (
    BASELINE_DELIVERY,
    filter_delivered_after,
    filter_delivered_until,
    read_raw_tables,
)
from touchline.storage.warehouse import Warehouse
from touchline.threads import map_concurrently


def _load_single_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Load one table and its rejected rows, cleaning its parent tables on the fly, and read it back."""
    raw = read_raw_tables(spark, data_dir)
    run = Warehouse.scratch(spark).start_run()
    load_table(run, entity, raw(entity.name), build_parent_lookups(raw))
    return run.table(entity.spec).read().selectExpr(*entity.published_columns)


def silver_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each competition, with blank labels filled."""
    return _load_single_table(spark, data_dir, entities.COMPETITIONS)


def silver_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each club, with out-of-range numbers and unknown leagues set to null."""
    return _load_single_table(spark, data_dir, entities.CLUBS)


def silver_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each player, with out-of-range numbers and unknown clubs set to null."""
    return _load_single_table(spark, data_dir, entities.PLAYERS)


def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each match that has a date, a season, a known competition and known clubs."""
    return _load_single_table(spark, data_dir, entities.GAMES)


def silver_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each appearance that has a known game, player and club and valid metrics."""
    return _load_single_table(spark, data_dir, entities.APPEARANCES)


def silver_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each match event; a missing id is filled with a content hash."""
    return _load_single_table(spark, data_dir, entities.GAME_EVENTS)


def silver_player_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one market value per known player and day; a missing or out-of-range value is null."""
    return _load_single_table(spark, data_dir, entities.PLAYER_VALUATIONS)


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven tables and report the read, discarded and inserted row counts for each."""
    results = load_silver(
        Warehouse.scratch(spark).start_run(), read_raw_tables(spark, data_dir)
    )
    count_columns = dict.fromkeys(
        ("rows_read", "rows_rejected", "rows_duplicate", "rows_inserted"), "bigint"
    )
    report_rows = [
        (
            result.table_name,
            result.status,
            result.rows_read,
            result.rows_rejected,
            result.rows_duplicate,
            result.rows_new,
        )
        for result in results
    ]
    return create_report_df(
        spark,
        {"table_name": "string", "status": "string", **count_columns},
        report_rows,
    ).selectExpr(
        "table_name",
        "status",
        "rows_read",
        "rows_rejected",
        "rows_read - rows_rejected AS rows_transformed",
        "rows_duplicate",
        "rows_rejected + rows_duplicate AS rows_discarded",
        "rows_inserted",
    )


def silver_incremental_run(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Load the baseline deliveries, merge the later ones into the result, and report both runs per table."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report_rows = []
    for run_no, batch in enumerate(
        (filter_delivered_until(raw, cutoff), filter_delivered_after(raw, cutoff)),
        start=1,
    ):
        for result in load_silver(warehouse.start_run(), batch):
            rows_stored = warehouse.table(ENTITIES[result.table_name].spec).row_count()
            outcome_counts = (
                result.rows_rejected,
                result.rows_duplicate,
                result.rows_new,
                result.rows_matched,
            )
            report_rows.append(
                (
                    run_no,
                    result.table_name,
                    result.rows_read,
                    *outcome_counts,
                    rows_stored,
                )
            )
    count_columns = (
        "rows_read",
        "rows_rejected",
        "rows_duplicate",
        "rows_inserted",
        "rows_updated",
        "rows_stored",
    )
    return create_report_df(
        spark,
        {
            "run_no": "int",
            "table_name": "string",
            **dict.fromkeys(count_columns, "bigint"),
        },
        report_rows,
    )


def silver_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and trace each row to its source delivery, file and raw row."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse.start_run(), raw)
    return build_row_lineage(raw, read_silver_tables(warehouse))


def _populate_ledger(
    spark: SparkSession,
    data_dir: str,
    build_entries: Callable[[Entity, DataFrame], DataFrame],
) -> Warehouse:
    """Validate all raw tables concurrently and write only the ledger, not the silver tables."""
    raw = read_raw_tables(spark, data_dir)
    run = Warehouse.scratch(spark).start_run()
    parents = build_parent_lookups(raw)

    def record_entries(entity: Entity) -> None:
        ledger.record(
            run,
            entity.name,
            build_entries(
                entity, cleaning.parse_and_validate(entity, raw(entity.name), parents)
            ),
        )

    map_concurrently(spark, record_entries, ENTITIES.values())
    return run.warehouse


def reject_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected raw row and return it with the first rule it fails."""
    warehouse = _populate_ledger(spark, data_dir, cleaning.rejected)
    return ledger.read_rejected_rows(warehouse).select(
        "table_name", "row_id", "rule_id", "failed_column", "reason"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped duplicates, unparseable numbers and nulled optional foreign keys per table."""
    warehouse = _populate_ledger(
        spark,
        data_dir,
        lambda entity, validated_df: ledger.build_summary_entries(
            cleaning.count_repairs(entity, validated_df)
        ),
    )
    return ledger.read_repair_summaries(warehouse).select(
        "table_name", "rule_id", "affected"
    )


def orphan_replay(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Load the baseline's appearances, then replay its orphans against the parents of all deliveries."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    entity = entities.APPEARANCES
    baseline = filter_delivered_until(raw, cutoff)
    first_run = warehouse.start_run()
    load_table(first_run, entity, baseline(entity.name), build_parent_lookups(baseline))
    return replay_orphans(
        warehouse.start_run(),
        entity,
        first_run.run_id,
        raw(entity.name),
        build_parent_lookups(raw),
    )
