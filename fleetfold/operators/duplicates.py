"""Operators for finding and removing duplicate keys. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetfold.functions.sql import quoted, make_struct
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import select_columns
from fleetfold.operators.windows import OrderedGroups, first, row_number


def drop_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop all rows with a duplicate key, including the first occurrence.

    Uses an aggregation, so a hot key contributes only one row per task to the shuffle.
    """
    agg_exprs = {
        name: f"first({quoted(name)})" for name in df.columns if name not in keys
    }
    with_counts = aggregate(df, keys, _copies="count(*)", **agg_exprs)
    return select_columns(with_counts.filter("_copies = 1"), df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    last_rows = aggregate(
        df, keys, _row=f"max_by(struct({value_cols}), {make_struct(order_by)})"
    )
    return last_rows.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all but the first row of each key, as ordered by the unique column ``order_by``.

    Adds a 1-based ``occurrence`` and ``first_row``, the ``order_by`` value of the key's first row.
    """
    groups = OrderedGroups(df, keys, [quoted(order_by)])
    numbered = groups.scan(
        df, occurrence=row_number(), first_row=first(quoted(order_by))
    )
    return groups.finish(numbered).filter("occurrence > 1")
