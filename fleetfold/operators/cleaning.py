"""Row filters and value cleaning for manually maintained spreadsheets. None requires a shuffle."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from fleetfold.functions.parsing import is_full_match
from fleetfold.functions.sql import Scalar, case_when, literal, quoted
from fleetfold.functions.text import capitalized, remove_suffix
from fleetfold.operators.columns import derive_columns, map_columns

PLAIN_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Drop the rows in which a column is null."""
    return df.filter(f"{quoted(col)} IS NOT NULL")


def filter_text_cells(df: DataFrame, col: str) -> DataFrame:
    """Keep the rows whose cell was stored as text, not as a number or a date.

    The stored type is read from ``<col>__type``. Without that column, values that look like
    numbers are treated as numbers.
    """
    type_col = f"{col}__type"
    if type_col in df.columns:
        return filter_present(df, col).filter(f"{quoted(type_col)} = 'text'")
    return df.filter(f"NOT {is_full_match(quoted(col), PLAIN_NUMBER)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it passes any lower bound."""
    return map_columns(
        df, ["double", "float"], lambda col: f"if(isnan({col}), NULL, {col})"
    )


def lowercase_column(df: DataFrame, col: str) -> DataFrame:
    """Convert a column to lowercase."""
    return derive_columns(df, **{col: f"lower({quoted(col)})"})


def update_where(
    df: DataFrame, col: str, cases: Sequence[tuple[str, Scalar]]
) -> DataFrame:
    """Apply (condition, value) updates to a column in order, each on the previous result."""
    for condition, value in cases:
        df = derive_columns(
            df, **{col: f"if({condition}, {literal(value)}, {quoted(col)})"}
        )
    return df


def flag_by_substring(
    df: DataFrame,
    col: str,
    substrings: Sequence[str],
    hit: Scalar,
    miss: Scalar,
    out: str,
) -> DataFrame:
    """Set ``out`` to ``hit`` if a column contains any substring (case-sensitive), else ``miss``."""
    cases = [
        (f"contains({quoted(col)}, {literal(text)})", literal(hit))
        for text in substrings
    ]
    return derive_columns(df, **{out: case_when(cases, literal(miss))})


def coalesce_columns(
    df: DataFrame, fallbacks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill each column's nulls from its fallback columns, in order, keeping its type."""
    types = dict(df.dtypes)

    def build_coalesce(col: str) -> str:
        sources = (
            f"CAST({quoted(name)} AS {types[col]})" for name in (col, *fallbacks[col])
        )
        return f"coalesce({', '.join(sources)})"

    return derive_columns(df, **{col: build_coalesce(col) for col in fallbacks})


def recode(df: DataFrame, col: str, mapping: Mapping[Scalar, Scalar]) -> DataFrame:
    """Replace a column's values by exact match, leaving unmapped values unchanged."""
    col_expr = quoted(col)
    cases = [
        (f"{col_expr} = {literal(old)}", literal(new)) for old, new in mapping.items()
    ]
    return derive_columns(df, **{col: case_when(cases, col_expr)})


def cast_strict(
    df: DataFrame,
    col: str,
    data_type: str = "bigint",
    on_error: Literal["raise", "null"] = "raise",
    pattern: str = PLAIN_NUMBER,
) -> DataFrame:
    """Cast strings to the given integer type, truncating any fractional part.

    Nulls, overflows and strings that do not fully match ``pattern`` either fail the job when the
    column is evaluated or become null, depending on ``on_error``.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    text = f"string({quoted(col)})"
    integer_part = (
        f"if({is_full_match(text, pattern)}, substring_index({text}, '.', 1), NULL)"
    )
    number = f"try_cast({integer_part} AS {data_type})"
    if on_error == "raise":
        message = f"{literal(f'Unusable value in {col}: ')} || coalesce({text}, 'null')"
        number = f"coalesce({number}, raise_error({message}))"
    return derive_columns(df, **{col: number})


def fill_null_text(df: DataFrame) -> DataFrame:
    """Replace null with '' in every string column."""
    return map_columns(df, ["string"], lambda col: f"coalesce({col}, '')")


def sentence_case(df: DataFrame) -> DataFrame:
    """Uppercase the first character and lowercase the rest in every string column."""
    return map_columns(df, ["string"], capitalized)


def replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace the matches of a regular expression in every string column."""
    arguments = f"{literal(pattern)}, {literal(replacement)}"
    return map_columns(
        df, ["string"], lambda col: f"regexp_replace({col}, {arguments})"
    )


def strip_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Remove a literal suffix, once, in every string column; far cheaper than a regex."""
    return map_columns(df, ["string"], lambda col: remove_suffix(col, suffix))
