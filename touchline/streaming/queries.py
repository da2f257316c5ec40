"""Queries that stream all available landing data into a new scratch warehouse and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from touchline.frames import TableProvider, create_report_df
from touchline.functions import exprs, sum_exprs
from touchline.silver.cleaning import build_parent_lookups
from touchline.silver.entities import APPEARANCES
from touchline.sources.csv_feed import LATIN_1
from touchline.sources.landing import (
    read_csv_feed_stream,
    read_raw_stream,
    read_raw_tables,
)
from touchline.storage.scratch import materialize
from touchline.storage.warehouse import Warehouse
from touchline.streaming.ingest import ingest_files, maintain_silver
from touchline.streaming.monitor import EVENT_QUALITY, monitor_event_quality
from touchline.streaming.totals import (
    CLUB_POINTS,
    SLOT_COUNTS,
    LiveTotals,
    maintain_totals,
)
from touchline.streaming.valuations import CURRENT_VALUES, maintain_current_values
from touchline.threads import map_concurrently


def _materialize_parents(
    spark: SparkSession, data_dir: str, *table_names: str
) -> TableProvider:
    """Clean and materialize the parent tables once to avoid recomputing them in every micro-batch."""
    parents = build_parent_lookups(read_raw_tables(spark, data_dir))
    return dict(
        zip(
            table_names, map_concurrently(spark, materialize, map(parents, table_names))
        )
    ).__getitem__


def stream_silver_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver appearances table from a stream. The result matches a batch load."""
    warehouse = Warehouse.scratch(spark)
    parents = _materialize_parents(spark, data_dir, "games", "players", "clubs")
    maintain_silver(
        warehouse,
        APPEARANCES,
        read_raw_stream(spark, data_dir, APPEARANCES.name),
        parents,
    ).awaitTermination()
    return (
        warehouse.table(APPEARANCES.spec)
        .read()
        .selectExpr(*APPEARANCES.published_columns)
    )


def _run_totals_stream(
    spark: SparkSession, data_dir: str, aggregation: LiveTotals
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    parents = _materialize_parents(
        spark,
        data_dir,
        *{foreign_key.parent for foreign_key in aggregation.entity.links}
    )
    maintain_totals(
        warehouse,
        aggregation,
        read_raw_stream(spark, data_dir, aggregation.entity.name),
        parents,
    ).awaitTermination()
    return warehouse.table(aggregation.totals).read()


def stream_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per competition, type and 15-minute slot, counting each corrected event once."""
    return _run_totals_stream(spark, data_dir, SLOT_COUNTS)


def stream_club_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, goals and points per club and season, retracting superseded results."""
    return _run_totals_stream(spark, data_dir, CLUB_POINTS)


def stream_latest_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current and previous market value, regardless of arrival order."""
    warehouse = Warehouse.scratch(spark)
    parents = _materialize_parents(spark, data_dir, "players")
    maintain_current_values(
        warehouse, read_raw_stream(spark, data_dir, "player_valuations"), parents
    ).awaitTermination()
    return warehouse.table(CURRENT_VALUES).read().drop("row_id", "previous_row_id")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected match events per 15-minute ingestion time window."""
    warehouse = Warehouse.scratch(spark)
    parents = _materialize_parents(spark, data_dir, "games", "clubs")
    monitor_event_quality(
        warehouse, read_raw_stream(spark, data_dir, "game_events"), parents
    ).awaitTermination()
    return warehouse.table(EVENT_QUALITY).read()
