"""Skew-resistant row numbers, ranks, running sums and medians.

A SQL window processes each partition key in a single task, which does not scale when there is no key or one
key holds a third of the rows. These operators range-partition on the group key and sort order together,
so a large group is spread across as many tasks as it needs. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import exprs
from touchline.operators.lookup import look_up
from touchline.storage.scratch import materialize

Order = Sequence[str | Column]


def _add_position_and_count(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Add a zero-based ``_position`` in the given order, and return the result with its row count.

    Range boundaries are sampled, so the sorted partitions are materialized before they are counted.
    Only one row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(*exprs("min(_serial)", "count(*)")).collect()
    )
    offsets = [0] * (1 + max((stats[0] for stats in partition_stats), default=0))
    num_rows = 0
    for partition_id, first_row_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = num_rows - first_row_id
        num_rows += partition_size
    offset_expr = f"array({', '.join(f'{value}L' for value in offsets)})[_slice]"
    return (
        sorted_df.selectExpr(*df.columns, f"_serial + {offset_expr} AS _position"),
        num_rows,
    )


def with_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global row number starting at 1. ``order`` must be a total order."""
    numbered, _ = _add_position_and_count(df, order)
    return numbered.selectExpr(*df.columns, f"_position + 1 AS {name}")


def take_first(df: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows in a total order. Unlike ``limit``, the result stays distributed."""
    numbered, _ = _add_position_and_count(df, order)
    return numbered.where(f"_position < {count}").drop("_position")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows within each group starting at 1. ``order`` must be a total order.

    Rows with equal values in the ``ties`` columns share their minimum rank. These columns must be
    a prefix of ``order``.
    """
    numbered, _ = _add_position_and_count(df, [*keys, *order])
    ranked = look_up(
        numbered,
        numbered.groupBy(*keys).agg(F.expr("min(_position) AS _group_start")),
        keys,
    )
    if ties:
        tie_starts = numbered.groupBy(*keys, *ties).agg(
            F.expr("min(_position) AS _position")
        )
        ranked = look_up(ranked.drop("_position"), tie_starts, [*keys, *ties])
    return ranked.selectExpr(*df.columns, f"_position - _group_start + 1 AS {name}")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Rank the distinct values of ``column`` within each group in descending order, with gaps after ties.

    Intended for low-cardinality columns such as goal counts: even a large group has few distinct values,
    so the window runs only over their histogram and no global sort is needed.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {column} DESC ROWS UNBOUNDED PRECEDING"
    histogram = df.groupBy(*keys, column).agg(F.expr("count(*) AS _holders"))
    return histogram.selectExpr(
        *keys, column, f"sum(_holders) OVER ({window}) - _holders + 1 AS {name}"
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    totals: Mapping[str, str],
    recent: Mapping[str, str] | None = None,
    recent_rows: int = 1,
) -> DataFrame:
    """Add cumulative and rolling sums over a total order within each group. Without keys, all rows form one group.

    Both mappings map an output column to the expression to sum: ``totals`` for cumulative sums, ``recent``
    for rolling sums over the last ``recent_rows`` rows. The sorted rows are split into about sqrt(n) blocks
    of sqrt(n) rows. Each block is summed independently, with a copy of the rows just before it for the
    rolling sums. The totals of the group's preceding blocks are then added to its cumulative sums.
    """
    numbered, num_rows = _add_position_and_count(df, [*keys, *order])
    block_size = max(isqrt(num_rows), recent_rows)
    block_id = f"_position DIV {block_size}"
    last_block_id = f"(_position + {recent_rows - 1}) DIV {block_size}"
    block_keys = [*keys, "_block"]

    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY _position ROWS"
    local_sums = (
        numbered.selectExpr(
            "*", f"explode(sequence({block_id}, {last_block_id})) AS _block"
        )
        .selectExpr(
            "*",
            *(
                f"sum(IF(_block = {block_id}, {value}, 0)) OVER ({block_window} UNBOUNDED PRECEDING) AS {name}"
                for name, value in totals.items()
            ),
            *(
                f"sum({value}) OVER ({block_window} {recent_rows - 1} PRECEDING) AS {name}"
                for name, value in (recent or {}).items()
            ),
        )
        .where(f"_block = {block_id}")
    )

    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_offsets = (
        numbered.groupBy(*exprs(*keys, f"{block_id} AS _block"))
        .agg(*exprs(*(f"sum({value}) AS {name}" for name, value in totals.items())))
        .selectExpr(
            *block_keys,
            *(
                f"sum({name}) OVER ({preceding_window}) AS _earlier_{name}"
                for name in totals
            ),
        )
        .where(" OR ".join(f"_earlier_{name} IS NOT NULL" for name in totals))
    )
    return local_sums.join(block_offsets, block_keys, "left").selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_earlier_{name}, 0) AS {name}" for name in totals),
        *(recent or ()),
    )


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the exact median of ``value``, which must be non-null.

    Spark's ``median`` collects a group's values in one buffer; this looks up the middle of the sorted rows
    instead. The remaining columns of ``df`` act as tiebreakers to spread a frequent value across tasks.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, value)]
    numbered, _ = _add_position_and_count(df, [*keys, value, *tiebreakers])
    summary = numbered.groupBy(*keys).agg(
        *exprs(
            "min(_position) + max(_position) AS _ends",
            *(f"{expr} AS {alias}" for alias, expr in aggregates.items()),
        )
    )
    median_positions = summary.selectExpr(
        "*", "explode(array(_ends DIV 2, (_ends + 1) DIV 2)) AS _position"
    )
    return (
        median_positions.join(numbered.select("_position", value), "_position")
        .groupBy(*keys, *aggregates)
        .agg(F.expr(f"CAST(sum({value}) AS DOUBLE) / 2 AS {name}"))
    )
