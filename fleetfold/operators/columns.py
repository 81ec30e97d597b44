"""Operators for validating, adding, renaming, reordering and dropping columns."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetfold.functions.sql import Scalar, literal, quoted


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return the DataFrame, or raise ValueError listing all missing required columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"Required columns are missing from {table_name}: {', '.join(missing)}"
        )
    return df


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their exact names, which may contain dots and spaces."""
    return df.selectExpr(*map(quoted, names))


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection. Each expression reads the input's columns."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def map_columns(
    df: DataFrame, types: Sequence[str], transform: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL transform to every column of the given types, leaving the others unchanged."""
    return df.selectExpr(
        *(
            (
                f"{transform(quoted(name))} AS {quoted(name)}"
                if data_type in types
                else quoted(name)
            )
            for name, data_type in df.dtypes
        )
    )


def add_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown so that expensive columns are evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per
    reference. It cannot do so for a generator's output, so the columns pass through a generator.
    """
    aliases = {name: f"_settled{index}" for index, name in enumerate(names)}
    fields = ", ".join(f"{quoted(name)} AS {alias}" for name, alias in aliases.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))").selectExpr(
        *(f"{aliases.get(name, quoted(name))} AS {quoted(name)}" for name in df.columns)
    )


def add_constants(df: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Add columns with literal values."""
    return derive_columns(
        df, **{name: literal(value) for name, value in values.items()}
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name, raising ValueError on duplicate names."""
    old_names = df.columns
    names = [mapping.get(name, name) for name in old_names]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Renaming would repeat columns: {', '.join(duplicates)}")
    return df if names == old_names else df.toDF(*names)


def rewrite_headers(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace a substring in every column name."""
    return rename_columns(df, {name: name.replace(old, new) for name in df.columns})


def order_columns(
    df: DataFrame, leading_cols: Sequence[str], sort_rest: bool = False
) -> DataFrame:
    """Move columns to the front; the others keep their order or are sorted by name."""
    rest = [name for name in df.columns if name not in leading_cols]
    return select_columns(df, [*leading_cols, *(sorted(rest) if sort_rest else rest)])


def visible_columns(df: DataFrame, hidden: Iterable[str]) -> DataFrame:
    """Drop the hidden columns. Names must match exactly, and missing ones are ignored."""
    hidden = set(hidden)
    return select_columns(df, [name for name in df.columns if name not in hidden])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
