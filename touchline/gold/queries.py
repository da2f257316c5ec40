"""Gold jobs that run from a landing directory. Jobs that write tables use a new scratch warehouse."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import TableProvider, create_report_df, union_all
from touchline.functions import exprs, struct_of
from touchline.gold import model
from touchline.gold.calendar import get_year_range
from touchline.gold.derived import DerivedStar
from touchline.gold.load import (
    load_calendar,
    load_dimension,
    load_fact,
    load_fact_year,
    load_tables,
)
from touchline.gold.model import Dimension, Fact, get_upstream_dimensions
from touchline.gold.refresh import (
    compute_control_totals,
    refresh_aggregate,
    refresh_aggregates,
    refresh_with_changes,
)
from touchline.gold.star import StoredStar
from touchline.operators.lookup import look_up
from touchline.operators.merge import INSERTED, UNCHANGED, UPDATED
from touchline.silver.cleaning import clean_tables
from touchline.silver.entities import ENTITIES
from touchline.sources.landing import (
    BASELINE_DELIVERY,
    filter_delivered_until,
    read_raw_tables,
)
from touchline.storage.warehouse import Run, Warehouse
from touchline.threads import run_concurrently

BACKFILL_YEAR = 2023


def _prepare_silver_sources(
    raw: TableProvider, table: Dimension | Fact
) -> TableProvider:
    """Return a lazy silver provider. Sources of the table and its dimensions are pinned, as loads also count them."""
    return clean_tables(
        raw,
        pinned={
            required.source for required in (*get_upstream_dimensions(table), table)
        },
    )


def _load_with_dimensions(
    run: Run, raw: TableProvider, table: Dimension | Fact
) -> None:
    load_tables(
        run,
        _prepare_silver_sources(raw, table),
        [*get_upstream_dimensions(table), table],
    )


def _build_stored_star(
    spark: SparkSession, data_dir: str, table: Dimension | Fact
) -> StoredStar:
    """Load one gold table and its upstream dimensions into a new scratch warehouse."""
    run = Warehouse.scratch(spark).start_run()
    _load_with_dimensions(run, read_raw_tables(spark, data_dir), table)
    return StoredStar(run.warehouse)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, with one row per day of every year the cleaned data spans."""
    run = Warehouse.scratch(spark).start_run()
    min_year, max_year = get_year_range(
        clean_tables(read_raw_tables(spark, data_dir))
    ).first()
    load_calendar(run, range(min_year, max_year + 1) if min_year else range(0))
    return run.table(model.DIM_DATE).read()


def _build_dimension_report(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    surrogate_key, business_key, *attributes = dimension.spec.columns
    dimension_df = _build_stored_star(spark, data_dir, dimension).table(
        dimension.spec.name
    )
    return dimension_df.selectExpr(business_key, surrogate_key, *attributes)


def dim_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the competition dimension."""
    return _build_dimension_report(spark, data_dir, model.DIM_COMPETITION)


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the player dimension."""
    return _build_dimension_report(spark, data_dir, model.DIM_PLAYER)


def dim_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the referee dimension, with one row per distinct referee name in the cleaned matches."""
    return _build_dimension_report(spark, data_dir, model.DIM_REFEREE)


def dim_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the event type dimension, with one row per distinct type in the cleaned events."""
    return _build_dimension_report(spark, data_dir, model.DIM_EVENT_TYPE)


def dim_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the club dimension, joined to each club's league on the competition key."""
    star = _build_stored_star(spark, data_dir, model.DIM_CLUB)
    leagues = star.table("dim_competition").selectExpr(
        "competition_key", "competition_id", "name AS competition_name"
    )
    clubs = star.table("dim_club").join(leagues, "competition_key", "left")
    return clubs.selectExpr(
        "club_id",
        "club_key",
        "name",
        *leagues.columns,
        "stadium_name",
        "squad_size",
        "average_age",
    )


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the match dimension, with its competition, referee and club foreign keys resolved."""
    star = _build_stored_star(spark, data_dir, model.DIM_MATCH)
    matches = star.with_ids(
        star.table("dim_match").drop(model.REVISION), "competition_key", "referee_key"
    )
    leading_columns = ["game_id", "match_key", "competition_id", "referee"]
    clubs = star.table("dim_club").select("club_key", "club_id", "name")
    for role in ("home_club", "away_club"):
        club_lookup_df = clubs.toDF(f"{role}_key", f"{role}_id", f"{role}_name")
        matches = look_up(
            matches, club_lookup_df, [f"{role}_key"], drop=[f"{role}_key"]
        )
        leading_columns += [f"{role}_id", f"{role}_name"]
    return _move_columns_to_front(matches, *leading_columns)


def _move_columns_to_front(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        *columns, *(column for column in df.columns if column not in columns)
    )


def _build_fact_with_business_ids(
    spark: SparkSession, data_dir: str, fact: Fact
) -> DataFrame:
    star = _build_stored_star(spark, data_dir, fact)
    return star.with_ids(
        star.real(fact.spec.name), *model.get_foreign_key_columns(fact)
    )


def fact_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the event fact table, with its surrogate keys resolved to business ids."""
    return _move_columns_to_front(
        _build_fact_with_business_ids(spark, data_dir, model.FACT_MATCH_EVENTS),
        "game_event_id",
        "date_key",
        "event_year",
    )


def fact_player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the performance fact table, with its surrogate keys resolved to business ids."""
    return _build_fact_with_business_ids(
        spark, data_dir, model.FACT_PLAYER_PERFORMANCE
    ).drop("year")


def fact_market_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the valuation fact table, with its surrogate keys resolved to business ids."""
    return _build_fact_with_business_ids(
        spark, data_dir, model.FACT_MARKET_VALUATIONS
    ).drop("year")


def agg_player_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's matches, goals, assists, minutes, cards and age per competition and season."""
    return DerivedStar.from_landing(spark, data_dir).table("agg_player_season")


def agg_club_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's results and closing squad value per season."""
    return DerivedStar.from_landing(spark, data_dir).table("agg_club_season")


def agg_events_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per type, 15-minute slot and calendar season."""
    return DerivedStar.from_landing(spark, data_dir).table("agg_events_15min")


def agg_referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards per match and per 90 player minutes for each referee and season."""
    return DerivedStar.from_landing(spark, data_dir).table("agg_referee_discipline")


def agg_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home wins, draws, away wins and mean goals per competition and season."""
    return DerivedStar.from_landing(spark, data_dir).table("agg_home_away")


def aggregate_change_feed(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Load the baseline player-season aggregate, refresh it from all deliveries and return the change feed."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    name = "agg_player_season"
    refresh_aggregate(
        warehouse.start_run(),
        name,
        DerivedStar(clean_tables(filter_delivered_until(raw, cutoff))),
    )
    return refresh_with_changes(
        warehouse.start_run(), name, DerivedStar(clean_tables(raw))
    )


def player_dimension_upsert(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Load the baseline players, upsert all deliveries and report each row's merge action and old and new keys."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimension = model.DIM_PLAYER
    snapshots = []
    for deliveries in (filter_delivered_until(raw, cutoff), raw):
        load_dimension(
            warehouse.start_run(),
            dimension,
            _prepare_silver_sources(deliveries, dimension)(dimension.source),
        )
        snapshots.append(warehouse.table(dimension.spec).read())
    _, _, *attributes = dimension.spec.columns
    old_df = snapshots[0].selectExpr(
        "player_id", "player_key AS old_player_key", f"{struct_of(attributes)} AS old"
    )
    action = f"""CASE
        WHEN old_player_key IS NULL THEN '{INSERTED}'
        WHEN old <=> {struct_of(attributes)} THEN '{UNCHANGED}'
        ELSE '{UPDATED}'
    END"""
    joined_df = snapshots[1].join(old_df, "player_id", "left")
    return joined_df.selectExpr(
        "player_id", f"{action} AS action", "old_player_key", "player_key", *attributes
    )


def _prepare_baseline_fact(
    spark: SparkSession, data_dir: str, fact: Fact, cutoff: int
) -> tuple[Run, DataFrame]:
    """Load a fact table as of the baseline, then update only its dimensions from all deliveries.

    Returns the second run and the fact table's complete silver source.
    """
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver = _prepare_silver_sources(raw, fact)
    _, source_df = run_concurrently(
        spark,
        lambda: _load_with_dimensions(
            warehouse.start_run(), filter_delivered_until(raw, cutoff), fact
        ),
        lambda: silver(fact.source),
    )
    run = warehouse.start_run()
    load_tables(run, silver, get_upstream_dimensions(fact))
    return run, source_df


def event_fact_change_merge(
    spark: SparkSession, data_dir: str, cutoff: int = BASELINE_DELIVERY
) -> DataFrame:
    """Merge all deliveries into the baseline event fact table and return a row count reconciliation per year."""
    fact = model.FACT_MATCH_EVENTS
    run, events = _prepare_baseline_fact(spark, data_dir, fact, cutoff)
    table = run.table(fact.spec)
    entries = [
        (part.partition, "rows_before", part.rows) for part in table.manifest().parts
    ]
    for stats in load_fact(run, fact, events).tallies:
        entries.append((stats.after, f"rows_{stats.action}", stats.rows))
        if (
            stats.action == UPDATED
            and stats.before["event_year"] != stats.after["event_year"]
        ):
            entries.append((stats.before, "moved_out", stats.rows))
    entries += [
        (part.partition, "rows_after", part.rows) for part in table.manifest().parts
    ]

    counts_by_year = defaultdict(Counter)
    for partition, measure, row_count in entries:
        counts_by_year[partition["event_year"]][measure] += row_count
    measures = (
        "rows_before",
        "rows_inserted",
        "rows_updated",
        "rows_unchanged",
        "moved_out",
        "rows_after",
    )
    rows = [
        (year, *(counts[measure] for measure in measures))
        for year, counts in sorted(counts_by_year.items())
    ]
    return create_report_df(
        spark, {"event_year": "int", **dict.fromkeys(measures, "bigint")}, rows
    )


def performance_year_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = BACKFILL_YEAR,
    cutoff: int = BASELINE_DELIVERY,
) -> DataFrame:
    """Backfill one year of the baseline performance fact table from all deliveries and return totals per year."""
    fact = model.FACT_PLAYER_PERFORMANCE
    run, appearances = _prepare_baseline_fact(spark, data_dir, fact, cutoff)
    load_fact_year(run, fact, appearances, year)
    agg_exprs = exprs(
        "count(*) AS row_count", "sum(goals) AS goals", "sum(minutes_played) AS minutes"
    )
    return run.table(fact.spec).read().groupBy("year").agg(*agg_exprs)
