"""Upsert raw rows into the silver layer and report row counts for reconciliation."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from touchline.frames import TableProvider, create_report_df, union_all
from touchline.operators.broadcasts import (
    BYTES_PER_ID,
    can_broadcast,
    is_worth_summarizing,
)
from touchline.operators.merge import IF_DIFFERENT, INSERTED, UNCHANGED, UPDATED, upsert
from touchline.silver import cleaning, ledger
from touchline.silver.entities import (
    BAD_NUMBER,
    ENTITIES,
    LOAD_STAGES,
    ORPHAN,
    REAL,
    REPEAT,
    Entity,
)
from touchline.storage.audit import OK
from touchline.storage.scratch import staged
from touchline.storage.table import Part
from touchline.storage.warehouse import Run, Warehouse
from touchline.threads import map_concurrently, run_concurrently

EMPTY_SOURCE = "BRONCE_VACIO"

ORIGIN_COLUMNS = ("origin", "synthetic_batch")
HOT_KEY_DUPLICATES = 1000
SEQUENTIAL_STAGES = tuple((entity,) for entity in ENTITIES.values())


@dataclass(frozen=True)
class TableLoadResult:
    """Row counts for one table load. Rejected, duplicate, new and matched rows add up to the rows read."""

    table_name: str
    status: str
    rows_read: int = 0
    rows_rejected: int = 0
    rows_duplicate: int = 0
    rows_new: int = 0
    rows_matched: int = 0


def read_silver_tables(warehouse: Warehouse) -> TableProvider:
    """Return a provider that reads the current state of a silver table on each call."""
    return lambda name: warehouse.table(ENTITIES[name].spec).read()


def exclude_synthetic_rows(silver: TableProvider) -> TableProvider:
    """Return a provider of the silver tables with synthetic rows filtered out."""
    return lambda name: (
        silver(name).where(f"origin = '{REAL}'")
        if ENTITIES[name].date_column
        else silver(name)
    )


def load_silver(
    run: Run, raw: TableProvider, stages: Sequence[Sequence[Entity]] = LOAD_STAGES
) -> list[TableLoadResult]:
    """Load the tables stage by stage, validating foreign keys against all real parent rows stored so far.

    An error ends the run after its stage. Each table write is atomic and the merge is
    idempotent, so an interrupted load can be rerun, or resumed by skipping the finished tables.
    """
    parents = exclude_synthetic_rows(read_silver_tables(run.warehouse))

    def load_entity(entity: Entity) -> TableLoadResult:
        return load_table(run, entity, raw(entity.name), parents)

    pending = [
        [entity for entity in stage if not run.has_finished("silver", entity.name)]
        for stage in stages
    ]
    return [
        result
        for stage in pending
        for result in map_concurrently(run.spark, load_entity, stage)
    ]


def load_table(
    run: Run,
    entity: Entity,
    raw_df: DataFrame,
    parents: TableProvider,
    update_when: str = IF_DIFFERENT,
) -> TableLoadResult:
    """Upsert one table's valid rows and quarantine the others. An empty source is skipped.

    Parsing and parent lookups run once; the counts, the merge and the ledger reuse the staged result.
    A redelivered row replaces the stored one even if only its ``row_id`` changed, since ``row_id`` determines
    whether a late-arriving version may overwrite it.
    """
    with (
        run.step("silver", entity.name) as counts,
        _stage_unknown_ids(run, entity, raw_df, parents) as unknown_ids,
        staged(
            cleaning.parse_and_validate(entity, raw_df, parents, unknown_ids),
            dense=True,
        ) as validated_df,
    ):
        # Count the rows independently of the merge, so that data loss is detectable.
        totals = cleaning.totals(entity, validated_df).first()
        if not totals.read:
            counts.status, counts.rows_read, counts.rows_transformed = (
                EMPTY_SOURCE,
                0,
                0,
            )
            return TableLoadResult(entity.name, EMPTY_SOURCE)

        table = run.table(entity.spec)
        by_range = not table.row_count() and totals.most_repeats < HOT_KEY_DUPLICATES
        latest_df = cleaning.get_latest_valid_rows(
            entity, validated_df, parents, is_staged=True, by_range=by_range
        )
        merge_result, ledger_parts = run_concurrently(
            run.spark,
            lambda: upsert(
                table,
                latest_df,
                keep=ORIGIN_COLUMNS,
                update_when=update_when,
                expected_rows=totals.read,
                arranged=by_range,
            ),
            lambda: _prepare_ledger_entries(run, entity, validated_df, totals),
        )
        ledger.publish(run, entity.name, ledger_parts)

        counts.rows_read, counts.rows_transformed = (
            totals.read,
            totals.read - totals.rejected,
        )
        counts.rows_discarded = totals.rejected + totals.repeats
        merge_result.report_to(counts)
        rows_new = merge_result.count(INSERTED)
        rows_matched = merge_result.count(UPDATED, UNCHANGED)
        return TableLoadResult(
            entity.name,
            OK,
            totals.read,
            totals.rejected,
            totals.repeats,
            rows_new,
            rows_matched,
        )


@contextmanager
def _stage_unknown_ids(
    run: Run, entity: Entity, raw_df: DataFrame, parents: TableProvider
) -> Iterator[cleaning.UnknownIds]:
    """Stage the foreign key values missing from large parent tables, reading only the id columns.

    Broadcasting these ids avoids shuffling the full rows for each parent join. Yields None if no parent
    is large or there are too many ids to broadcast.
    """

    def is_large(parent: Entity) -> bool:
        return parent.fields[0].kind == "bigint" and is_worth_summarizing(
            run.table(parent.spec).row_count()
        )

    if not (
        foreign_keys := [fk for fk in entity.links if is_large(ENTITIES[fk.parent])]
    ):
        yield None
        return
    parsed_df = cleaning.parse_raw_rows(entity, raw_df)
    per_fk_dfs = (
        cleaning.find_unknown_ids(parsed_df, fk, parents).selectExpr(
            "id", f"'{fk.column}' AS link"
        )
        for fk in foreign_keys
    )
    with staged(union_all(per_fk_dfs)) as unknown_ids_df:
        is_broadcastable = can_broadcast(
            run.spark, unknown_ids_df.count() * BYTES_PER_ID
        )
        yield (
            {fk: unknown_ids_df.where(f"link = '{fk.column}'") for fk in foreign_keys}
            if is_broadcastable
            else None
        )


def _prepare_ledger_entries(
    run: Run, entity: Entity, validated_df: DataFrame, totals: Row
) -> list[Part]:
    """Prepare the ledger entries for the rejected rows and the silent repairs."""
    repairs_df = create_report_df(
        run.spark,
        {"rule_id": "string", "affected": "bigint"},
        [
            (REPEAT, totals.repeats),
            (BAD_NUMBER, totals.unreadable),
            (ORPHAN, totals.cleared),
        ],
    )
    entries_df = union_all(
        [
            cleaning.rejected(entity, validated_df),
            ledger.build_summary_entries(repairs_df),
        ]
    )
    return ledger.prepare(run, entity.name, entries_df)
