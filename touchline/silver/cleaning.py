"""Apply the cleaning rules: parse and validate raw rows, repair the valid ones and keep the latest per key.

These are plain DataFrame transformations, shared by the batch load, the streaming jobs and the orphan replay.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.frames import TableProvider
from touchline.functions import cells, exprs, struct_of
from touchline.operators.dedup import drop_superseded, keep_latest
from touchline.operators.lookup import (
    validate_ids,
    nullify_missing_ids,
    look_up,
    find_missing_ids,
)
from touchline.operators.rules import describe_failed_rule, first_failed_rule
from touchline.silver.entities import (
    BAD_NUMBER,
    ENTITIES,
    ORPHAN,
    PARENT_NAMES,
    REAL,
    REPEAT,
    Entity,
    ForeignKey,
)
from touchline.storage.scratch import materialize
from touchline.threads import once_per_name

VALID = "broken_rule IS NULL"
REJECTED = "broken_rule IS NOT NULL"

UnknownIds = Mapping[ForeignKey, DataFrame] | None
"""Complete :func:`find_unknown_ids` results for some foreign keys, used in place of the parent table.

Each DataFrame must be small enough to broadcast.
"""


def parse_raw_rows(
    entity: Entity, raw_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse raw rows into typed columns, once and before any shuffle, and count failures in ``unreadable_cells``."""
    monitored_fields = [field for field in entity.fields if field.watched]
    parse_error_exprs = {
        field.name: f"({field.name}_filled AND {field.name} IS NULL)"
        for field in monitored_fields
    }
    error_count_exprs = [
        f"INT({parse_error_exprs[field.name]})"
        for field in monitored_fields
        if field.counted
    ]
    parsed_df = raw_df.selectExpr(
        "row_id",
        *carry,
        *(f"{field.read} AS {field.name}" for field in entity.fields),
        *(
            f"{cells.is_not_blank(field.watched)} AS {field.name}_filled"
            for field in monitored_fields
        ),
    )
    return parsed_df.selectExpr(
        "row_id",
        *carry,
        *entity.business_columns,
        *(
            f"{parse_error_exprs[field.name]} AS {field.name}_unreadable"
            for field in monitored_fields
            if not field.counted
        ),
        f"{' + '.join(error_count_exprs) or 0} AS unreadable_cells",
    )


def validate_rows(
    entity: Entity,
    parsed_df: DataFrame,
    parents: TableProvider,
    unknown_ids: UnknownIds = None,
) -> DataFrame:
    """Look up the required foreign keys and add ``broken_rule``, which is null for valid rows."""
    for fk in entity.links:
        if fk.required:
            parsed_df = _look_up(parsed_df, fk, parents, unknown_ids)
    return parsed_df.selectExpr(
        "*", f"{first_failed_rule(entity.rules)} AS broken_rule"
    )


def check_optional_links(
    entity: Entity,
    validated_df: DataFrame,
    parents: TableProvider,
    unknown_ids: UnknownIds = None,
) -> DataFrame:
    """Look up the optional foreign keys and add ``link_cleared`` to flag rows that reference a missing parent."""
    optional_fks = [fk for fk in entity.links if not fk.required]
    for fk in optional_fks:
        validated_df = _look_up(validated_df, fk, parents, unknown_ids)
    orphan_condition = " OR ".join(
        f"({fk.column} IS NOT NULL AND known_{fk.column} IS NULL)"
        for fk in optional_fks
    )
    return validated_df.selectExpr(
        "*", f"{orphan_condition or 'false'} AS link_cleared"
    )


def parse_and_validate(
    entity: Entity,
    raw_df: DataFrame,
    parents: TableProvider,
    unknown_ids: UnknownIds = None,
) -> DataFrame:
    """Return every raw row, parsed and annotated with its validation results."""
    return check_optional_links(
        entity,
        validate_rows(entity, parse_raw_rows(entity, raw_df), parents, unknown_ids),
        parents,
        unknown_ids,
    )


def find_unknown_ids(
    parsed_df: DataFrame, fk: ForeignKey, parents: TableProvider
) -> DataFrame:
    """Return the values of an integer foreign key that are missing from the parent table, as an ``id`` column."""
    (parent_key,) = ENTITIES[fk.parent].key
    return find_missing_ids(
        parsed_df,
        fk.column,
        parents(fk.parent).where(f"{parent_key} BETWEEN 0 AND {cells.INT32_MAX}"),
        parent_key,
    )


def _look_up(
    df: DataFrame, fk: ForeignKey, parents: TableProvider, unknown_ids: UnknownIds
) -> DataFrame:
    """Add the foreign key's ``known_`` column. Integer IDs, the only kind large tables use, are checked via a bitmap."""
    parent_df = parents(fk.parent)
    key_field = ENTITIES[fk.parent].fields[0]
    known_column = f"known_{fk.column}"
    if unknown_ids and fk in unknown_ids:
        return nullify_missing_ids(df, fk.column, unknown_ids[fk], known_column)
    if key_field.kind == "bigint":
        return validate_ids(df, fk.column, parent_df, key_field.name, known_column)
    return look_up(
        df,
        parent_df.selectExpr(
            f"{key_field.name} AS {fk.column}", f"{key_field.name} AS {known_column}"
        ),
        [fk.column],
    )


def _repair_valid_rows(entity: Entity, validated_df: DataFrame) -> DataFrame:
    repair_exprs = [
        f"CAST({field.repair or field.name} AS {field.kind}) AS {field.name}"
        for field in entity.fields
    ]
    return validated_df.where(VALID).selectExpr(*repair_exprs, "row_id")


def _with_game_dates(df: DataFrame, parents: TableProvider) -> DataFrame:
    joined_df = look_up(
        df,
        parents("games").selectExpr("game_id", "game_date AS date_of_game"),
        ["game_id"],
    )
    fill_exprs = {"game_date": "coalesce(game_date, date_of_game) AS game_date"}
    return joined_df.selectExpr(
        *(fill_exprs.get(column, column) for column in df.columns)
    )


def get_latest_valid_rows(
    entity: Entity,
    validated_df: DataFrame,
    parents: TableProvider,
    is_staged: bool = False,
    by_range: bool = False,
) -> DataFrame:
    """Return the repaired, valid row with the highest ``row_id`` for each key, in the stored table's schema.

    Staged data is cheap to scan twice, so only the few rows without a date are joined to ``games``, leaving
    deduplication as the only full-table shuffle. Otherwise ``games`` is joined last, so the optimizer can
    eliminate the join when a job does not use the date. ``by_range`` range-partitions that shuffle by key
    to match the storage layout, at the cost of not pre-aggregating hot keys before the shuffle.
    """
    df = _repair_valid_rows(entity, validated_df)
    if entity.dated_by_game and is_staged:
        backfilled_df = _with_game_dates(df.where("game_date IS NULL"), parents)
        df = df.where("game_date IS NOT NULL").unionByName(backfilled_df)
    if by_range:
        df = df.repartitionByRange(*entity.key)
    df = (keep_latest if entity.name in PARENT_NAMES else drop_superseded)(
        df, entity.key, "row_id"
    )
    if entity.dated_by_game and not is_staged:
        df = _with_game_dates(df, parents)
    if not entity.date_column:
        return df
    return df.selectExpr(
        "*",
        "CAST(NULL AS STRING) AS synthetic_batch",
        f"'{REAL}' AS origin",
        f"year({entity.date_column}) AS year",
    )


def clean(entity: Entity, raw_df: DataFrame, parents: TableProvider) -> DataFrame:
    """Transform raw rows into silver rows, for jobs that do not need the rejected rows."""
    return get_latest_valid_rows(
        entity, parse_and_validate(entity, raw_df, parents), parents
    )


def rejected(entity: Entity, validated_df: DataFrame) -> DataFrame:
    """Return each rejected row with its first failed rule and its parsed but unrepaired values as JSON."""
    record_expr = f"to_json({struct_of(entity.business_columns)}, map('ignoreNullFields', 'false'))"
    return validated_df.where(REJECTED).selectExpr(
        "row_id",
        *describe_failed_rule(entity.rules, "broken_rule"),
        f"{record_expr} AS record",
    )


def totals(entity: Entity, validated_df: DataFrame) -> DataFrame:
    """Compute a one-row summary in a single pass: rows ``read`` and ``rejected``, and a count of each silent repair.

    ``most_repeats`` is the highest duplicate count of any single key.
    """
    per_key_exprs = {
        "read": "count(*)",
        "rejected": "count(broken_rule)",
        "repeats": f"greatest(count_if({VALID}) - 1, 0)",
        "unreadable": "sum(unreadable_cells)",
        "cleared": "count_if(link_cleared)",
    }
    per_key_df = validated_df.groupBy(*entity.key).agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in per_key_exprs.items()))
    )
    total_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in per_key_exprs]
    return per_key_df.selectExpr(
        *total_exprs, "coalesce(max(repeats), 0) AS most_repeats"
    )


def count_repairs(entity: Entity, validated_df: DataFrame) -> DataFrame:
    """Count how often each silent repair was applied, returning ``rule_id`` and ``affected`` columns."""
    return totals(entity, validated_df).selectExpr(
        f"stack(3, '{REPEAT}', repeats, '{BAD_NUMBER}', unreadable, '{ORPHAN}', cleared) AS (rule_id, affected)"
    )


def build_parent_lookups(raw: TableProvider) -> TableProvider:
    """Return a provider of cleaned parent tables, pruned to the keys and columns needed to validate child rows."""

    @once_per_name
    def get_parent_lookup(name: str) -> DataFrame:
        entity = ENTITIES[name].essentials()
        valid_df = _repair_valid_rows(
            entity,
            validate_rows(entity, parse_raw_rows(entity, raw(name)), get_parent_lookup),
        )
        return keep_latest(
            materialize(valid_df) if name in PARENT_NAMES else valid_df,
            entity.key,
            "row_id",
        )

    return get_parent_lookup


def clean_tables(raw: TableProvider, pinned: Collection[str] = ()) -> TableProvider:
    """Return a provider that computes silver tables on demand from raw tables, without writing to a warehouse.

    Each parent table is parsed and validated once, on first access, and reused across lookups. For the
    large tables, a job parses only the columns it uses. List in ``pinned`` any tables that several jobs
    will read, so that their cleaned rows are materialized.
    """

    @once_per_name
    def get_silver_table(name: str) -> DataFrame:
        entity = ENTITIES[name]
        validated_df = parse_and_validate(entity, raw(name), get_silver_table)
        if name in pinned:
            return materialize(
                get_latest_valid_rows(entity, validated_df, get_silver_table)
            )
        return get_latest_valid_rows(
            entity,
            materialize(validated_df) if name in PARENT_NAMES else validated_df,
            get_silver_table,
        )

    return get_silver_table
