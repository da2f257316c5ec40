"""Profile the raw tables before cleaning. All rows are included, even duplicate and invalid ones."""

from pyspark.sql import DataFrame

from touchline.frames import TableProvider, create_report_df, union_all
from touchline.functions import array_of, cells, exprs
from touchline.functions.dates import to_date_key, date_key_to_season
from touchline.silver.entities import ENTITIES, MINUTE_RANGE, SEASON_RANGE, Entity
from touchline.sources.schemas import SOURCE_COLUMNS

# Columns covered by the range checks. Integer columns map to their bounds, date columns to None.
RANGE_CHECKS = {
    "games": {"date": None, "season": SEASON_RANGE},
    "appearances": {"date": None, "minutes_played": MINUTE_RANGE},
    "game_events": {"date": None, "minute": MINUTE_RANGE},
    "player_valuations": {"date": None},
}


def column_profile(raw: TableProvider) -> DataFrame:
    """Compute exact null, blank and distinct counts, max length and most frequent value for each source column.

    Each table is scanned once. Grouping by value first lets partial aggregation reduce a heavily skewed
    value to one row per task before the shuffle.
    """
    table_columns = [
        (table, column)
        for table, columns in SOURCE_COLUMNS.items()
        for column in columns
    ]
    unpivoted_df = union_all(
        raw(table)
        .selectExpr(f"posexplode(array({', '.join(columns)})) AS (place, cell)")
        .selectExpr(
            f"place + {table_columns.index((table, columns[0]))} AS column_no", "cell"
        )
        for table, columns in SOURCE_COLUMNS.items()
    )
    agg_exprs = exprs(
        "sum(count) AS row_count",
        "sum(IF(cell IS NULL, count, 0)) AS null_cells",
        "sum(IF(trim(cell) = '', count, 0)) AS blank_cells",
        "count(cell) AS distinct_values",
        "max(length(cell)) AS max_length",
        "min(IF(cell IS NULL, NULL, struct(-count AS rarity, cell))) AS top",
    )
    tables, columns = zip(*table_columns)
    return (
        unpivoted_df.groupBy("column_no", "cell")
        .count()
        .groupBy("column_no")
        .agg(*agg_exprs)
        .selectExpr(
            f"{array_of(tables)}[column_no] AS table_name",
            f"{array_of(columns)}[column_no] AS column_name",
            "* EXCEPT (column_no, top)",
            "top.cell AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )


def _normalize_raw_key(entity: Entity, column: str) -> str:
    """Return SQL that normalizes a raw key to a string, or null if blank or unparseable. Keys are never derived."""
    field = next(field for field in entity.fields if field.name == column)
    return (
        cells.text(column)
        if field.kind == "string"
        else f"CAST({field.read} AS STRING)"
    )


def orphan_checks(raw: TableProvider) -> DataFrame:
    """For each foreign key, count the rows where it is missing or has no match in the raw parent table."""
    child_entities = [entity for entity in ENTITIES.values() if entity.links]
    foreign_keys = [
        (entity.name, fk.column, fk.parent)
        for entity in child_entities
        for fk in entity.links
    ]

    def unpivot_foreign_keys(entity: Entity) -> DataFrame:
        ids_df = raw(entity.name).selectExpr(
            *(
                f"{_normalize_raw_key(entity, fk.column)} AS {fk.column}"
                for fk in entity.links
            )
        )
        stack_args = ", ".join(
            f"'{fk.column}', '{fk.parent}', {fk.column}" for fk in entity.links
        )
        stack_expr = (
            f"stack({len(entity.links)}, {stack_args}) AS (column_name, parent, id)"
        )
        return ids_df.selectExpr(f"'{entity.name}' AS table_name", stack_expr)

    def select_parent_keys(entity: Entity) -> DataFrame:
        return raw(entity.name).selectExpr(
            f"'{entity.name}' AS parent",
            f"{_normalize_raw_key(entity, entity.key[0])} AS id",
        )

    fk_counts_df = (
        union_all(map(unpivot_foreign_keys, child_entities))
        .groupBy("table_name", "column_name", "parent", "id")
        .count()
    )
    parent_keys_df = union_all(
        select_parent_keys(ENTITIES[parent])
        for parent in sorted({parent for *_, parent in foreign_keys})
    ).distinct()
    joined_df = fk_counts_df.join(
        parent_keys_df.selectExpr("*", "true AS delivered"), ["parent", "id"], "left"
    )
    # Add a placeholder row per foreign key so that empty tables still appear in the report.
    placeholder_df = create_report_df(
        joined_df.sparkSession,
        dict.fromkeys(("table_name", "column_name", "parent"), "string"),
        foreign_keys,
    )
    orphan_condition = "id IS NOT NULL AND delivered IS NULL"
    agg_exprs = exprs(
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count) FILTER (WHERE id IS NULL), 0) AS missing_rows",
        f"coalesce(sum(count) FILTER (WHERE {orphan_condition}), 0) AS orphan_rows",
        f"count_if({orphan_condition}) AS orphan_keys",
    )
    return (
        union_all([joined_df, placeholder_df])
        .groupBy("table_name", "column_name")
        .agg(*agg_exprs)
    )


def duplicate_keys(raw: TableProvider) -> DataFrame:
    """Find duplicate business keys. One version indicates exact duplicates; multiple versions indicate corrections."""

    def find_duplicates(entity: Entity) -> DataFrame:
        key_expr = (
            "concat("
            + ", '|', ".join(
                _normalize_raw_key(entity, column) for column in entity.key
            )
            + ")"
        )
        row_id_bounds = exprs(
            "min(first_row_id) AS first_row_id", "max(last_row_id) AS last_row_id"
        )
        return (
            raw(entity.name)
            .selectExpr(
                "*",
                f"{key_expr} AS business_key",
                "row_id AS first_row_id",
                "row_id AS last_row_id",
            )
            .where("business_key IS NOT NULL")
            .groupBy("business_key", *SOURCE_COLUMNS[entity.name])
            .agg(*exprs("count(*) AS copies"), *row_id_bounds)
            .groupBy("business_key")
            .agg(
                *exprs("sum(copies) AS copies", "count(*) AS versions"), *row_id_bounds
            )
            .where("copies > 1")
            .selectExpr(f"'{entity.name}' AS table_name", "*")
        )

    return union_all(map(find_duplicates, ENTITIES.values()))


def range_checks(raw: TableProvider) -> DataFrame:
    """Count the blank, unparseable, out-of-range and valid dates, seasons and minutes in each delivery."""
    status_columns = ("blank_rows", "unreadable_rows", "out_of_range_rows", "good_rows")

    def count_by_status(
        table: str, column_bounds: dict[str, tuple[int, int] | None]
    ) -> DataFrame:
        parse_exprs, status_exprs, stack_args = [], [], []
        for column, bounds in column_bounds.items():
            parse_exprs.append(
                f"{cells.parse_integer(column) if bounds else cells.parse_date(column)} AS {column}_value"
            )
            out_of_range = (
                cells.is_out_of_range(f"{column}_value", *bounds) if bounds else "false"
            )
            status_exprs.append(
                f"CASE WHEN NOT {cells.is_not_blank(column)} THEN 0 WHEN {column}_value IS NULL THEN 1"
                f" WHEN {out_of_range} THEN 2 ELSE 3 END AS {column}"
            )
            stack_args.append(f"'{column}', {column}")
        return (
            raw(table)
            .selectExpr("*", *parse_exprs)
            .groupBy(*exprs("load_no", *status_exprs))
            .count()
            .selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, verdict)",
                "load_no",
                "count",
            )
        )

    agg_exprs = exprs(
        *(
            f"sum(IF(verdict = {code}, count, 0)) AS {name}"
            for code, name in enumerate(status_columns)
        )
    )
    counts_df = union_all(
        count_by_status(table, column_bounds)
        for table, column_bounds in RANGE_CHECKS.items()
    )
    return counts_df.groupBy("table_name", "column_name", "load_no").agg(*agg_exprs)


def _count_raw_values(raw: TableProvider, **column_by_table: str) -> DataFrame:
    values_df = union_all(
        raw(table).selectExpr(f"{column} AS cell")
        for table, column in column_by_table.items()
    )
    return (
        values_df.where("cell IS NOT NULL")
        .groupBy("cell")
        .agg(*exprs("count(*) AS occurrences"))
    )


def number_spellings(raw: TableProvider) -> DataFrame:
    """Return each distinct raw value in four numeric columns with its parsed result. Each is parsed only once."""
    value_counts_df = _count_raw_values(
        raw,
        clubs="average_age",
        games="attendance",
        appearances="minutes_played",
        player_valuations="market_value_in_eur",
    )
    return value_counts_df.selectExpr(
        "*",
        f"{cells.parse_integer('cell')} AS as_integer",
        f"CAST({cells.number('cell')} AS DECIMAL(18, 2)) AS as_number",
    )


def date_spellings(raw: TableProvider) -> DataFrame:
    """Return each distinct raw value in the date columns with its parsed date, date key and calendar season."""
    value_counts_df = _count_raw_values(
        raw,
        players="date_of_birth",
        games="date",
        appearances="date",
        game_events="date",
        player_valuations="date",
    )
    return (
        value_counts_df.selectExpr("*", f"{cells.parse_date('cell')} AS as_date")
        .selectExpr("*", f"{to_date_key('as_date')} AS date_key")
        .selectExpr("*", f"{date_key_to_season('date_key')} AS season")
    )
