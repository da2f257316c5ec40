"""As-of join: look up the latest known state on a given date."""

from pyspark.sql import DataFrame

from touchline.frames import union_all
from touchline.functions import struct_of
from touchline.operators.lookup import look_up


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest ``history`` row on or before ``date_col``, or null.

    ``history`` must have one row per key and date. Only the distinct keys and dates in ``df`` are
    unioned with it, so even a hot key has at most two rows per calendar day in its window,
    and no row is joined to a key's full history. ``df`` is read twice.
    """
    state = struct_of(column for column in history.columns if column != key)
    timeline = union_all(
        [
            history.selectExpr(key, date_col, "false AS _asked", f"{state} AS _state"),
            df.select(key, date_col).distinct().selectExpr("*", "true AS _asked"),
        ]
    )
    window = f"PARTITION BY {key} ORDER BY {date_col}, _asked ROWS UNBOUNDED PRECEDING"
    filled = timeline.selectExpr(
        key, date_col, "_asked", f"last(_state, true) OVER ({window}) AS {output_col}"
    )
    return look_up(df, filled.where("_asked"), [key, date_col], drop=["_asked"])
