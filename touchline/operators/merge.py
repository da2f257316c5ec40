"""Copy-on-write merges (upserts) into stored tables.

A merge has two phases. :func:`found_changes` compares source rows with the target files that contain their
keys, and :func:`apply_changes` commits the difference. New keys are appended, only files containing an updated
or deleted row are rewritten, and a no-op merge writes nothing. Files are range-partitioned by key, so adjacent
keys share a file and the search skips files outside the incoming batch's key range.
Unchanged rows in a rewritten file are copied as is, without a shuffle as long as few keys are replaced.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.frames import cast_to_schema, union_all
from touchline.functions import exprs, struct_of
from touchline.storage.audit import RowCounts
from touchline.storage.scratch import staged
from touchline.storage.table import (
    WHOLE_TABLE,
    Manifest,
    Part,
    Partition,
    Table,
    TableSpec,
)
from touchline.threads import run_concurrently

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"

IF_DIFFERENT = "NOT (after <=> before)"
NEVER = "false"
SMALL_PART_ROWS = 1_000_000
SMALL_TABLE_ROWS = 200_000
"""Up to this row count, shuffling a table is cheaper than the extra jobs needed to avoid the shuffle."""


def if_changed(columns: Sequence[str]) -> str:
    """Build an update condition that is true when any of these columns differs, using null-safe equality."""
    return " OR ".join(
        f"NOT (after.{column} <=> before.{column})" for column in columns
    )


def if_newer(version: str) -> str:
    """Build an update condition that requires a higher ``version``, so arrival order does not matter."""
    return f"after.{version} > before.{version}"


class ActionCount(NamedTuple):
    """Row count and outdated files for one combination of merge action, old partition and new partition."""

    action: str
    before: Partition
    after: Partition
    rows: int
    outdated_files: Sequence[str] = ()


@dataclass(frozen=True)
class MergeResult:
    """Row counts of a merge, by action."""

    tallies: Sequence[ActionCount] = ()

    def count(self, *actions: str) -> int:
        """Return the number of rows with any of these actions, or the total if none are given."""
        return sum(
            entry.rows
            for entry in self.tallies
            if not actions or entry.action in actions
        )

    def report_to(self, counts: RowCounts) -> None:
        """Populate the row counts of an audit step."""
        counts.rows_inserted = self.count(INSERTED)
        counts.rows_updated = self.count(UPDATED)
        counts.rows_unchanged = self.count(UNCHANGED)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def upsert(
    table: Table,
    rows: DataFrame,
    *,
    keep: Sequence[str] = (),
    update_when: str = IF_DIFFERENT,
    delete_when: str = NEVER,
    on_insert: Callable[[DataFrame], DataFrame] = _identity,
    within: Sequence[Partition] = WHOLE_TABLE,
    notes: Mapping[str, Any] | None = None,
    expected_rows: int = 0,
    arranged: bool = False,
) -> MergeResult:
    """Atomically upsert ``rows``, which must be unique by the table's key. Unmatched target rows are retained.

    Updates preserve the existing values of the ``keep`` columns. ``on_insert`` transforms new rows, for example
    to add surrogate keys. If the keys can only exist ``within`` certain partitions, the other partitions are
    pruned. ``notes`` are committed together with any change. ``expected_rows`` estimates the source row count
    and only determines whether file pruning is worth its cost. Set ``arranged`` if the rows are already
    range-partitioned by key, to load an empty table without another shuffle.
    """
    base = table.manifest()
    if not any(part.lies_in(within) for part in base.parts):
        apply_layout = _cast_and_sort if arranged else _repartition_by_key_range
        return insert(table, apply_layout(on_insert(rows), table.spec), base, notes)
    with found_changes(
        table, rows, base, keep, update_when, delete_when, within, expected_rows
    ) as changes:
        return apply_changes(table, changes, base, on_insert, notes)


def insert(
    table: Table,
    rows: DataFrame,
    base: Manifest,
    notes: Mapping[str, Any] | None = None,
) -> MergeResult:
    """Append rows whose keys are known to be new, without repartitioning or comparing them with the target."""
    parts = table.prepare(rows)
    table.publish(base, parts, notes=notes)
    return MergeResult(
        [ActionCount(INSERTED, {}, part.partition, part.rows) for part in parts]
    )


@contextmanager
def found_changes(
    table: Table,
    rows: DataFrame,
    base: Manifest,
    keep: Sequence[str] = (),
    update_when: str = IF_DIFFERENT,
    delete_when: str = NEVER,
    within: Sequence[Partition] = WHOLE_TABLE,
    expected_rows: int = 0,
) -> Iterator[DataFrame]:
    """Yield a staged change set with each source row's ``action``, partition, and ``before`` and ``after`` images.

    The images are structs of the full row. Both are null for unchanged rows, which can be counted but take no space.
    """
    columns = table.spec.columns
    key = list(table.spec.key)
    values = {
        name: f"IF(before IS NULL, {name}, before.{name})" if name in keep else name
        for name in columns
    }
    action = f"""CASE
        WHEN before IS NULL THEN '{INSERTED}'
        WHEN {delete_when} THEN '{DELETED}'
        WHEN {update_when} THEN '{UPDATED}'
        ELSE '{UNCHANGED}'
    END"""
    with _prepare_merge_inputs(
        table, cast_to_schema(rows, columns), base, within, expected_rows
    ) as (source, target):
        compared = (
            source.join(
                target.selectExpr(*key, f"{struct_of(columns)} AS before", "_file"),
                key,
                "left",
            )
            .selectExpr(
                "before",
                f"{struct_of(f'{values[name]} AS {name}' for name in columns)} AS after",
                "_file",
            )
            .selectExpr("*", f"{action} AS action")
            .selectExpr(
                "action",
                *(f"after.{column}" for column in table.spec.partition_by),
                *(
                    f"IF(action = '{UNCHANGED}', NULL, {name}) AS {name}"
                    for name in ("before", "after", "_file")
                ),
            )
        )
        with staged(compared, dense=True) as changes:
            yield changes


@contextmanager
def _prepare_merge_inputs(
    table: Table,
    rows: DataFrame,
    base: Manifest,
    within: Sequence[Partition],
    expected_rows: int,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the source rows and a superset of the matching target rows, with their ``_file`` column.

    A target that is small, or at most twice the size of the source, is compared in full. In that case nothing
    is staged, so source rows already partitioned by key are not shuffled again.
    """
    key = list(table.spec.key)
    parts = [part for part in base.parts if part.lies_in(within)]
    target_count = sum(part.rows for part in parts)
    if target_count <= max(SMALL_TABLE_ROWS, 2 * expected_rows):
        yield rows, _avoid_large_broadcast(
            table.read_parts(parts, with_file=True), target_count
        )
        return
    with staged(rows) as source, staged(
        _find_stored_keys(table, source, base, within)
    ) as matches:
        yield source, table.scan(_collect_file_paths(matches), with_file=True).join(
            matches.select(*key), key, "left_semi"
        )


def find_files_with_keys(
    table: Table,
    keys: DataFrame,
    base: Manifest,
    within: Sequence[Partition] = WHOLE_TABLE,
) -> list[str]:
    """Return the files containing any of these keys, scanning only the key columns within the keys' range.

    If ``keys`` is materialized and small, Spark broadcasts it and the table's existing rows are not shuffled.
    """
    return _collect_file_paths(_find_stored_keys(table, keys, base, within))


def _find_stored_keys(
    table: Table, keys: DataFrame, base: Manifest, within: Sequence[Partition]
) -> DataFrame:
    key = list(table.spec.key)
    min_key, max_key = keys.selectExpr(f"min({key[0]})", f"max({key[0]})").first()
    target = table.read_parts(
        [part for part in base.parts if part.lies_in(within)], with_file=True
    )
    matches = target.where(F.col(key[0]).between(min_key, max_key)).join(
        keys.select(*key), key, "left_semi"
    )
    return matches.select(*key, "_file")


def _collect_file_paths(matches: DataFrame) -> list[str]:
    return [file for (file,) in matches.select("_file").distinct().collect()]


def apply_changes(
    table: Table,
    changes: DataFrame,
    base: Manifest,
    on_insert: Callable[[DataFrame], DataFrame] = _identity,
    notes: Mapping[str, Any] | None = None,
) -> MergeResult:
    """Commit a change set computed against the ``base`` manifest."""
    result = _summarize_changes(changes, table.spec.partition_by)
    key = list(table.spec.key)
    stale_files = sorted(
        {file for entry in result.tallies for file in entry.outdated_files}
    )
    stale_keys = changes.where("_file IS NOT NULL").selectExpr(
        *(f"after.{column}" for column in key)
    )
    target_count = sum(part.rows for part in base.parts)
    copy_separately = bool(stale_files) and target_count > max(
        SMALL_TABLE_ROWS, 2 * result.count(UPDATED, DELETED)
    )
    to_write = []
    if result.count(INSERTED):
        to_write.append(
            on_insert(changes.where(f"action = '{INSERTED}'").selectExpr("after.*"))
        )
    if stale_files:
        to_write.append(changes.where(f"action = '{UPDATED}'").selectExpr("after.*"))
    if stale_files and not copy_separately:
        to_write.append(
            table.scan(stale_files).join(
                _avoid_large_broadcast(stale_keys, target_count), key, "left_anti"
            )
        )
    if to_write:
        pruned_manifest, new_parts, copied_parts = run_concurrently(
            table.spark,
            lambda: table.without_files(base, stale_files) if stale_files else base,
            lambda: table.prepare(
                _repartition_by_key_range(union_all(to_write), table.spec)
            ),
            lambda: (
                _rewrite_unchanged_rows(table, base, stale_files, stale_keys)
                if copy_separately
                else []
            ),
        )
        table.publish(pruned_manifest, [*new_parts, *copied_parts], notes=notes)
    return result


def _rewrite_unchanged_rows(
    table: Table, base: Manifest, files: Sequence[str], stale_keys: DataFrame
) -> list[Part]:
    """Rewrite ``files`` without ``stale_keys``. Each new part inherits the latest ``since`` of its original parts.

    The keys are staged separately so that Spark knows their size before deciding whether to shuffle the files.
    """
    with staged(stale_keys) as keys:
        parts = table.prepare(
            _cast_and_sort(
                table.scan(files).join(keys, list(table.spec.key), "left_anti"),
                table.spec,
            )
        )
    folders = {file.rpartition("/")[0] for file in files}
    old_parts = [part for part in base.parts if part.folder in folders]
    return [
        replace(
            part,
            since=max(
                old.since for old in old_parts if old.partition == part.partition
            ),
        )
        for part in parts
    ]


def _avoid_large_broadcast(rows: DataFrame, num_rows: int) -> DataFrame:
    """Hint a sort-merge join for large inputs, which Spark might otherwise broadcast because they compress well."""
    return rows if num_rows <= SMALL_TABLE_ROWS else rows.hint("merge")


def compact(table: Table, small_below: int = SMALL_PART_ROWS) -> int:
    """Compact the small parts that repeated merges leave in each partition. Return the number of parts rewritten."""
    base = table.manifest()
    small_parts = [part for part in base.parts if part.rows < small_below]
    part_counts = Counter(tuple(part.partition.values()) for part in small_parts)
    to_compact = {
        part.folder: part
        for part in small_parts
        if part_counts[tuple(part.partition.values())] > 1
    }
    if to_compact:
        retained = replace(
            base, parts=[part for part in base.parts if part.folder not in to_compact]
        )
        table.write(
            _repartition_by_key_range(
                table.read_parts(list(to_compact.values())), table.spec
            ),
            base=retained,
        )
    return len(to_compact)


def _repartition_by_key_range(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition rows so that each task writes a key range of one or two table partitions, avoiding small files."""
    return _cast_and_sort(
        cast_to_schema(rows, spec.columns).repartitionByRange(
            *spec.partition_by, *spec.key
        ),
        spec,
    )


def _cast_and_sort(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return cast_to_schema(rows, spec.columns).sortWithinPartitions(
        *spec.partition_by, *spec.key
    )


def _summarize_changes(changes: DataFrame, partition_by: Sequence[str]) -> MergeResult:
    old_partition_cols = [
        f"before.{column} AS before_{column}" for column in partition_by
    ]
    groups = changes.groupBy(*exprs("action", *partition_by, *old_partition_cols))
    return MergeResult(
        [
            ActionCount(
                row["action"],
                {column: row[f"before_{column}"] for column in partition_by},
                {column: row[column] for column in partition_by},
                row["rows"],
                row["files"],
            )
            for row in groups.agg(
                *exprs("count(*) AS rows", "collect_set(_file) AS files")
            ).collect()
        ]
    )


def build_change_feed(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. Deleted rows retain only their key."""
    values = struct_of(column for column in new.columns if column not in key)
    action = f"CASE WHEN before IS NULL THEN '{INSERTED}' WHEN after IS NULL THEN '{DELETED}' ELSE '{UPDATED}' END"
    return (
        old.selectExpr(*key, f"{values} AS before")
        .join(new.selectExpr(*key, f"{values} AS after"), list(key), "full")
        .where(IF_DIFFERENT)
        .selectExpr(*key, f"{action} AS action", "after.*")
    )
