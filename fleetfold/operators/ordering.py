"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from fleetfold.functions.sql import quoted, make_struct
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.operators.windows import slice_number
from fleetfold.workspace import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_BITS = 33
MIN_ROWS_PER_RANGE = 5_000


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last, comparing strings by code point."""
    return df.orderBy(*(asc_nulls_last(quoted(key)) for key in keys))


def sort_key(keys: Sequence[str]) -> str:
    """Combine SQL expressions into a struct that sorts in the same order as ``sort_rows``."""
    return make_struct(field for key in keys for field in (f"{key} IS NULL", key))


def add_ordinal(
    df: DataFrame, keys: Sequence[str], output_col: str = "ordinal"
) -> DataFrame:
    """Add a consecutive, 0-based row number in ``sort_rows`` order.

    Range partitions are sorted and numbered in parallel. They are materialized, because range
    bounds are resampled on every run, and then offset by the row count of preceding partitions.
    """
    numbered = materialize(
        derive_columns(sort_rows(df, keys), _id="monotonically_increasing_id()")
    )
    partition_expr = f"int(shiftright(_id, {ROW_BITS}))"
    ordinal = f"{_partition_offset(numbered, partition_expr)} + _id % {2**ROW_BITS}"
    return derive_columns(numbered, **{output_col: ordinal}).drop("_id")


def add_ordinal_to_stored(
    df: DataFrame, keys: Sequence[str], output_col: str = "ordinal"
) -> DataFrame:
    """Like ``add_ordinal``, but avoids a second copy of a materialized table with unique keys.

    Range bounds are computed once, from the keys alone, so the sort can be evaluated lazily.
    """
    sort_expr = sort_key([*map(quoted, keys)])
    row_count = df.count()
    num_ranges = min(
        shuffle_partitions(df.sparkSession), row_count // MIN_ROWS_PER_RANGE + 1
    )
    with_ranges = derive_columns(
        df, _range=slice_number(df, sort_expr, row_count, num_ranges)
    )
    order_by = ", ".join(f"{quoted(key)} NULLS LAST" for key in keys)
    local_ordinal = f"row_number() OVER (PARTITION BY _range ORDER BY {order_by}) - 1"
    ordinal = f"{_partition_offset(with_ranges, '_range')} + {local_ordinal}"
    return derive_columns(
        with_ranges.repartitionById(2 * num_ranges + 1, "_range"),
        **{output_col: ordinal},
    ).drop("_range")


def _partition_offset(df: DataFrame, partition_expr: str) -> str:
    """Build SQL for the row count of all preceding partitions, assuming one partition per task."""
    sizes = dict(
        aggregate(
            derive_columns(df, _part=partition_expr), ["_part"], size="count(*)"
        ).collect()
    )
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
