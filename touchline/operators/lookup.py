"""Many-to-one lookup joins for large tables whose join keys may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import exprs, struct_of
from touchline.functions.cells import INT32_MAX, INT32_MIN, is_out_of_range
from touchline.operators.broadcasts import BYTES_PER_ID, can_broadcast

_STRIDES_PER_BUNDLE = 16
_ROWS_PER_PACK = 32
_BYTES_PER_ARRAY = 28
_BITS_PER_WORD_LOG = 6
_WORDS_PER_PAGE_LOG = 3
_IDS_PER_PAGE_LOG = _BITS_PER_WORD_LOG + _WORDS_PER_PAGE_LOG


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of ``table``, which must be unique by ``on``. By default, unmatched rows get nulls.

    No join hint is used because ``table`` may grow with the data: Spark broadcasts it below the size threshold
    and otherwise splits the skewed partition of a hot or null key across tasks. Skew join optimization needs
    a fresh shuffle on both sides, but ``table`` is often an aggregate that is already partitioned by the
    join key. Adding the key's hash to the join condition forces a new shuffle, so the optimization still applies.
    """
    if dict(rows.dtypes)[on[0]] != dict(table.dtypes)[on[0]]:
        raise TypeError(
            f"{on[0]} must have the same type on both sides, or equal values would hash apart"
        )
    aliases = {column: f"_their_{column}" for column in on}
    conditions = [
        *(f"{left} = {right}" for left, right in aliases.items()),
        f"hash({on[0]}) = hash({aliases[on[0]]})",
    ]
    joined = rows.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values(), *drop)


def look_up_sparse(
    rows: DataFrame, table: DataFrame, on: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`look_up`, for a mostly null join key. Rows with a null key bypass the join and its shuffle.

    ``rows`` is read twice, so call this directly after its scan.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in on)
    joined = look_up(rows.where(has_key), table, on, drop=drop)
    return joined.unionByName(
        rows.where(f"NOT ({has_key})").drop(*drop), allowMissingColumns=True
    )


def look_up_packed(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    drop: Sequence[str] = (),
    otherwise: Callable[..., DataFrame] = look_up,
) -> DataFrame:
    """Like :func:`look_up`, for a long, narrow table of integers or dates with one key. Avoids shuffling ``rows``.

    The table is hashed into buckets (packs) with one array per column, using four-byte values where possible.
    This takes a fraction of the memory of a row-level hash table. The table is profiled first, and the lookup
    falls back to ``otherwise`` if it is too large to broadcast, has duplicate keys or has unsupported types.
    """
    (key,), dtypes = on, dict(table.dtypes)
    if dict(rows.dtypes)[key] != dtypes[key] or not set(dtypes.values()) <= {
        "bigint",
        "int",
        "date",
    }:
        return otherwise(rows, table, on, drop=drop)
    bigint_cols = [column for column, dtype in dtypes.items() if dtype == "bigint"]
    overflow_checks = [
        f"any({is_out_of_range(column, INT32_MIN, INT32_MAX)})"
        for column in bigint_cols
    ]
    num_rows, num_keys, *overflows = table.selectExpr(
        "count(*)", f"count(DISTINCT {key})", *overflow_checks
    ).first()
    downcast_cols = {
        column
        for column, has_overflow in zip(bigint_cols, overflows)
        if not has_overflow
    }
    num_packs = num_rows // _ROWS_PER_PACK + 1
    row_bytes = 4 * (len(dtypes) + len(bigint_cols) - len(downcast_cols))
    total_bytes = num_rows * row_bytes + num_packs * (
        BYTES_PER_ID + len(dtypes) * _BYTES_PER_ARRAY
    )
    if num_keys < num_rows or not can_broadcast(rows.sparkSession, total_bytes):
        return otherwise(rows, table, on, drop=drop)

    pack_id = f"pmod(xxhash64({key}), {num_packs})"
    row_struct = struct_of(
        f"INT({column}) AS {column}" if column in downcast_cols else column
        for column in dtypes
    )
    grouped = table.groupBy(F.expr(f"{pack_id} AS _pack")).agg(
        F.expr(f"collect_list({row_struct}) AS _members")
    )
    packed = grouped.selectExpr(
        "_pack", *(f"_members.{column} AS _all_{column}" for column in dtypes)
    )
    joined = rows.join(F.broadcast(packed), F.expr(f"{pack_id} = _pack"), "left")
    search_key = f"try_cast({key} AS INT)" if key in downcast_cols else key
    indexed = joined.selectExpr(
        "*", f"INT(array_position(_all_{key}, {search_key})) - 1 AS _place"
    )
    values = [
        f"CAST(get(_all_{name}, _place) AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
        if name != key
    ]
    return indexed.selectExpr(*rows.columns, *values).drop(*drop)


def look_up_strided(
    rows: DataFrame, table: DataFrame, on: str, first: int, stride: int
) -> DataFrame:
    """Like :func:`look_up`, for runs of near-identical rows with integer ids ``stride`` apart, starting at ``first``.

    Shuffling by id would scatter each run. Here such ids share one bucket of ``table``, so a run stays co-located
    and compresses to little more than one row in the shuffle and output files. The stride does not affect the result.
    """
    span = stride * _STRIDES_PER_BUNDLE
    bucket = f"({on} - {first}) DIV {span} * {span} + pmod({on} - {first}, {stride}) AS _bundle"
    buckets = table.groupBy(*exprs(bucket)).agg(
        *exprs(f"collect_list({struct_of(table.columns)}) AS _members")
    )
    joined = look_up(
        rows.selectExpr("*", bucket), buckets.hint("shuffle_hash"), ["_bundle"]
    )
    enriched = joined.selectExpr(
        "*", f"get(_members, INT(array_position(_members.{on}, {on})) - 1) AS _member"
    )
    return enriched.selectExpr(
        *rows.columns,
        *(f"_member.{column}" for column in table.columns if column != on),
    )


def validate_ids(
    rows: DataFrame, column: str, table: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the value of ``column`` if it is a non-negative 32-bit id in ``table``, else null.

    Ids are checked against a paged bitmap, which for dense ids is about 60 times smaller than an id list.
    Spark broadcasts the pages if they are below its size threshold. Otherwise it joins them like any other
    table and splits the skewed partition of a hot id's page.
    """
    words = ", ".join(
        f"bit_or(IF({_word_index(id_col)} = {word}, {_bit_mask(id_col)}, 0L))"
        for word in range(2**_WORDS_PER_PAGE_LOG)
    )
    page = f"IF({id_col} >= 0 AND {id_col} <= {INT32_MAX}, {_page_index(id_col)}, NULL) AS _page"
    pages = table.groupBy(F.expr(page)).agg(F.expr(f"array({words}) AS _words"))
    # Join on the page's first id instead of the grouping key to force a new shuffle, as in look_up.
    pages = pages.selectExpr(
        f"shiftleft(_page, {_IDS_PER_PAGE_LOG}) AS _first_id", "_words"
    )
    joined = rows.join(
        pages, F.expr(f"{column} & {-(2**_IDS_PER_PAGE_LOG)} = _first_id"), "left"
    )
    is_set = f"get(_words, {_word_index(column)}) & {_bit_mask(column)} <> 0"
    return joined.selectExpr(
        "* EXCEPT (_first_id, _words)", f"IF({is_set}, {column}, NULL) AS {output_col}"
    )


def find_missing_ids(
    rows: DataFrame, column: str, table: DataFrame, id_col: str
) -> DataFrame:
    """Return the distinct bigints in ``column`` missing from ``table``, as ``id``. Only bitmaps are shuffled."""

    def build_bitmap(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        grouped = df.selectExpr(input_col).groupBy(
            F.expr(f"shiftright({input_col}, {_BITS_PER_WORD_LOG}) AS _word")
        )
        return grouped.agg(F.expr(f"bit_or({_bit_mask(input_col)}) AS {output_col}"))

    return (
        build_bitmap(rows, column, "_named")
        .join(build_bitmap(table, id_col, "_known"), "_word", "left")
        .selectExpr("_word", "_named & ~coalesce(_known, 0) AS _lacking")
        .where("_lacking <> 0")
        .selectExpr("*", f"explode(sequence(0, {2**_BITS_PER_WORD_LOG - 1})) AS _bit")
        .where("getbit(_lacking, _bit) = 1")
        .selectExpr(f"shiftleft(_word, {_BITS_PER_WORD_LOG}) + _bit AS id")
    )


def nullify_missing_ids(
    rows: DataFrame, column: str, missing_ids: DataFrame, output_col: str
) -> DataFrame:
    """Like :func:`validate_ids`, given a :func:`find_missing_ids` result small enough to broadcast. Needs no shuffle."""
    joined = rows.join(
        F.broadcast(missing_ids.selectExpr("id AS _missing")),
        F.expr(f"{column} = _missing"),
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (_missing)", f"IF(_missing IS NULL, {column}, NULL) AS {output_col}"
    )


def _page_index(value: str) -> str:
    return f"shiftright({value}, {_IDS_PER_PAGE_LOG})"


def _word_index(value: str) -> str:
    return (
        f"INT(shiftright({value}, {_BITS_PER_WORD_LOG}) & {2**_WORDS_PER_PAGE_LOG - 1})"
    )


def _bit_mask(value: str) -> str:
    return f"shiftleft(1L, INT({value} & {2**_BITS_PER_WORD_LOG - 1}))"
