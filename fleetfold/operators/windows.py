"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in one task. Here a hot group is range-partitioned into slices
at sampled boundaries. Each function runs within a slice, and one summary row per slice carries its
result across the boundaries. Without hot groups, these are standard windows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetfold.functions.sql import literal, is_in, quoted, make_struct
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.skew import estimate_heavy_keys, max_salt_buckets

SAMPLED_PER_SLICE = 20
MAX_SLICES = 20_000
# Slice boundaries are serialized as JSON, which defaults to millisecond timestamp precision.
_MICROSECOND_FORMAT_OPTIONS = """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
                        'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"""


class WindowFunction(NamedTuple):
    """A window function over a non-null ``value``, with a SQL template for each evaluation step."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    combined: str


def running_total(value: str) -> WindowFunction:
    """Sum ``value`` over the group's rows up to and including the current row."""
    return WindowFunction(
        value,
        "sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        "sum({value})",
        "sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "{own} + coalesce({carried}, 0)",
    )


def row_number() -> WindowFunction:
    """Number the rows of each group, starting at 1."""
    return running_total("1L")


def first(value: str) -> WindowFunction:
    """Get ``value`` from the group's first row."""
    first_template = "first({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
    summary = "min_by({value}, struct({order}))"
    return WindowFunction(
        value, first_template, summary, first_template, "coalesce({carried}, {own})"
    )


def lag(value: str) -> WindowFunction:
    """Get ``value`` from the group's previous row, or null for the first row."""
    lag_template = "lag({value}) OVER ({window})"
    summary = "max_by({value}, struct({order}))"
    return WindowFunction(
        value, lag_template, summary, lag_template, "coalesce({own}, {carried})"
    )


def lead(value: str) -> WindowFunction:
    """Get ``value`` from the group's next row, or null for the last row."""
    lead_template = "lead({value}) OVER ({window})"
    summary = "min_by({value}, struct({order}))"
    return WindowFunction(
        value, lead_template, summary, lead_template, "coalesce({own}, {carried})"
    )


class OrderedGroups:
    """Ordered groups of rows, over which any number of scans share one shuffle.

    ``order_by`` expressions sort ascending with nulls first, and together must uniquely identify
    each row within its group::

        records = OrderedGroups(edits, ["record"], ["made_at"])
        resized = records.scan(edits, old_size=lag("size")).where("size != old_size")
        numbered = records.finish(records.scan(resized, change_no=row_number()))
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        """Sample slice boundaries from ``df``: the rows to scan, or a cheaper, similar table."""
        self._keys = list(keys)
        self._order = ", ".join(order_by)
        self._slicing = {}
        group_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        if heavy_keys := estimate_heavy_keys(df.selectExpr(group_hash)):
            is_hot = is_in(group_hash, (f"{row.key}L" for row in heavy_keys))
            hot_row_count = sum(row.left_rows for row in heavy_keys)
            sort_key = make_struct([group_hash, *order_by])
            slice_count = max_salt_buckets(df.sparkSession)
            slice_expr = slice_number(
                df.filter(is_hot), sort_key, hot_row_count, slice_count
            )
            self._slicing = {"_hot": is_hot, "_slice": f"if({is_hot}, {slice_expr}, 0)"}

    def scan(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function."""
        if "_slice" not in rows.columns:
            rows = derive_columns(rows, **self._slicing)
        window = _window([*self._keys, *self._slicing], self._order)
        partial_exprs = {
            output_col: function.within_slice.format(
                value=function.value, window=window
            )
            for output_col, function in functions.items()
        }
        scanned = derive_columns(rows, **partial_exprs)
        if not self._slicing:
            return scanned

        summary_exprs = {}
        carry_exprs = {}
        result_exprs = {}
        cross_slice_window = _window(self._keys, "_slice")
        for index, (
            output_col,
            (value, _, summary, across_slices, combined),
        ) in enumerate(functions.items()):
            carry_col = f"_carried{index}"
            summary_exprs[carry_col] = summary.format(value=value, order=self._order)
            carry_exprs[carry_col] = across_slices.format(
                value=carry_col, window=cross_slice_window
            )
            result_exprs[output_col] = combined.format(
                own=quoted(output_col), carried=carry_col
            )
        slice_keys = [*self._keys, "_slice"]
        per_slice = derive_columns(
            aggregate(rows.filter("_hot"), slice_keys, **summary_exprs), **carry_exprs
        )
        # Safe to broadcast: at most one row per boundary and one per hot group, for any table size.
        joined = join_key_attributes(
            scanned, broadcast(per_slice), slice_keys, null_safe=True
        )
        return derive_columns(joined, **result_exprs).drop(*carry_exprs)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Drop the internal slicing columns."""
        return rows.drop(*self._slicing)


def _window(keys: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order}"


def slice_number(df: DataFrame, sort_key: str, rows: float, slice_count: int) -> str:
    """Build a SQL binary search that counts the sampled boundaries at or before ``sort_key``."""
    sample_size = SAMPLED_PER_SLICE * min(slice_count, MAX_SLICES)
    positions = df.selectExpr(f"{sort_key} AS position")
    sample = positions.sample(fraction=min(1.0, sample_size / max(rows, 1)), seed=1)
    ordered = sample.orderBy("position").limit(2 * sample_size)
    sampled_rows = ordered.selectExpr(
        f"to_json(position, {_MICROSECOND_FORMAT_OPTIONS})"
    ).collect()
    json_boundaries = [
        row[0]
        for row in sampled_rows[
            :: max(1, len(sampled_rows) * SAMPLED_PER_SLICE // sample_size)
        ]
    ]
    array_type = f"array<{positions.dtypes[0][1]}>"
    boundaries = f"from_json({literal('[' + ','.join(json_boundaries) + ']')}, {literal(array_type)})"
    steps = ", ".join(
        str(2**bit) for bit in range(len(json_boundaries).bit_length(), -1, -1)
    )
    return (
        f"aggregate(array({steps}), 0, (_passed, _step) -> "
        f"if(get({boundaries}, _passed + _step - 1) <= {sort_key}, _passed + _step, _passed))"
    )
