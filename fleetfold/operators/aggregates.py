"""Grouped aggregations: sums, counts, totals and crosstabs.

All of them use partial aggregation before the shuffle, so a skewed key costs no more than any other.
``weight`` is the number of rows that an input row represents. When ``scopes`` is given, a report
is produced for each of its rows, from the input rows with matching values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetfold.functions.numbers import plain_length, sum_or_zero
from fleetfold.functions.sql import Scalar, literal, quoted, make_struct
from fleetfold.operators.columns import derive_columns, select_columns, union_by_name

TOTAL_LABEL = "Total"
TIMESTAMP_WIDTH = len("2024-03-09 07:05:00")


def _aliased_measures(measures: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]


def _key_columns(keys: Sequence[str]) -> list[Column]:
    return [expr(quoted(key)) for key in keys]


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the keys and compute named aggregate expressions."""
    return df.groupBy(*_key_columns(keys)).agg(*_aliased_measures(measures))


def group_sum(
    df: DataFrame, keys: Sequence[str], col: str, weight: str = "1"
) -> DataFrame:
    """Sum a column per group; an all-null group sums to 0."""
    return aggregate(df, keys, **{col: sum_or_zero(f"{quoted(col)} * ({weight})")})


def total_sum(df: DataFrame, col: str, weight: str = "1") -> DataFrame:
    """Sum a column over the whole DataFrame, returning one row."""
    return group_sum(df, [], col, weight)


def group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return the maximum value of a column per group."""
    return aggregate(df, keys, **{col: f"max({quoted(col)})"})


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns, treating nulls as equal."""
    return select_columns(df, cols).distinct()


def distinct_values(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """Return the distinct values of a column, ordered by first occurrence (``first_seen``)."""
    return aggregate(df, [col], first_seen=f"min({quoted(order_by)})").orderBy(
        "first_seen"
    )


def first_value(
    df: DataFrame, col: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return a column's value in the first row by ``order_by``, overall or per group."""
    return aggregate(
        df, keys, **{col: f"min_by({quoted(col)}, {make_struct(order_by)})"}
    )


def summarize_with_total(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per group and over all rows in one pass, without subtotals.

    The grand total has ``is_total`` set and 'Total' in its first string key. Empty input has no
    total row. With ``scope_keys``, there is a total for each combination of their values.
    """
    columns = _key_columns([*scope_keys, *keys])
    summary = df.groupingSets([columns, columns[: len(scope_keys)]], *columns).agg(
        *_aliased_measures({**measures, "is_total": "grouping_id() != 0"})
    )
    string_keys = [key for key in keys if (key, "string") in df.dtypes]
    labels = dict.fromkeys(string_keys, "") | dict.fromkeys(
        string_keys[:1], TOTAL_LABEL
    )
    label_exprs = {
        key: f"if(is_total, {literal(text)}, {quoted(key)})"
        for key, text in labels.items()
    }
    return derive_columns(summary, **label_exprs)


def _count_by_conditions(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    out: str,
    conditions: Mapping[str, str],
    scopes: DataFrame | None,
) -> DataFrame:
    """Count all rows and those matching each condition, with a total row even for empty input."""
    scopes = df.sparkSession.sql("SELECT 1").select() if scopes is None else scopes
    placeholder_rows = derive_columns(scopes, _weight="bigint(NULL)")
    rows = union_by_name(
        derive_columns(df, _weight=f"bigint({weight})"), placeholder_rows
    )
    measures = {
        name: f"sum(if({condition}, _weight, NULL))"
        for name, condition in conditions.items()
    }
    counts = summarize_with_total(
        rows, keys, {**measures, out: "sum(_weight)"}, scopes.columns
    )
    counts = counts.filter(f"is_total OR {quoted(out)} IS NOT NULL")
    return derive_columns(counts, **{out: f"coalesce({quoted(out)}, 0)"})


def count_with_total(
    df: DataFrame,
    key: str,
    out: str = "row_count",
    weight: str = "1",
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Count the rows per key, with a total row."""
    return _count_by_conditions(df, [key], weight, out, {}, scopes)


def count_values_with_total(
    df: DataFrame, key: str, col: str, out: str = "value_count", weight: str = "1"
) -> DataFrame:
    """Count a column's non-null values per key, with a total row."""
    return count_with_total(df, key, out, f"if({quoted(col)} IS NULL, 0, {weight})")


def _observed_values(df: DataFrame, col: str) -> dict[Scalar, str]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = sorted(row[0] for row in distinct_rows(df, [col]).take(max_values + 1))
    if len(values) > max_values:
        raise ValueError(
            f"{col} has over {max_values} values, too many to become columns"
        )
    return {value: str(value) or "blank" for value in values}


def crosstab(
    df: DataFrame,
    row_keys: Sequence[str],
    col: str,
    values: Mapping[Scalar, str] | None = None,
    weight: str = "1",
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Count rows by ``row_keys``, pivoted on ``col``, with row and column totals.

    ``values`` maps each pivot value to its column name; if omitted, an extra pass collects them.
    Rows with a null key or pivot value are excluded, and empty cells are null.
    """
    non_null_df = df.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in (*row_keys, col))
    )
    if values is None:
        values = _observed_values(non_null_df, col)
    conditions = {
        name: f"{quoted(col)} = {literal(value)}" for value, name in values.items()
    }
    names = [
        name.lower() for name in (*row_keys, *values.values(), "total", "is_total")
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            f"The crosstab's columns need distinct names: {', '.join(names)}"
        )
    return _count_by_conditions(
        non_null_df, row_keys, weight, "total", conditions, scopes
    )


def _max_display_length(name: str, data_type: str) -> str:
    """Build an aggregate expression for a column's maximum display length."""
    col_expr = quoted(name)
    if data_type == "double":
        # Formatting numbers is slow, and among integers only the min or max can be the longest.
        fractional = (
            f"max(if({col_expr} = rint({col_expr}), NULL, {plain_length(col_expr)}))"
        )
        extremes = f"transform(array(min({col_expr}), max({col_expr})), _x -> {plain_length('_x')})"
        return f"greatest({fractional}, array_max({extremes}))"
    if data_type.startswith("timestamp"):
        return f"if(count({col_expr}) > 0, {TIMESTAMP_WIDTH}, NULL)"
    return f"max(length(string({col_expr})))"


def profile_widths(df: DataFrame) -> DataFrame:
    """Compute each column's ``width`` in one pass: the maximum length of its values and name."""
    width_entries = ", ".join(
        f"{literal(name)}, greatest({_max_display_length(name, data_type)}, {len(name)})"
        for name, data_type in df.dtypes
    )
    max_widths = aggregate(df, [], widths=f"map({width_entries})")
    return max_widths.selectExpr("explode(widths) AS (column_name, width)")
