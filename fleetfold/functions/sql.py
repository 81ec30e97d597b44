"""Safe quoting and escaping of identifiers and literals in Spark SQL expressions."""

import math
from collections.abc import Iterable

Scalar = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. NaN is treated as missing and becomes NULL."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "NULL"
    if isinstance(value, str):
        # Escape "${name}" to prevent Spark's variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value}')" if math.isinf(value) else f"{value}D"
    return str(value)


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate that returns false instead of null for a null value."""
    in_list = ", ".join(choices)
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def case_when(cases: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN ({condition}) THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {default} END" if branches else default


def make_struct(values: Iterable[str]) -> str:
    """Combine values into a struct, which compares field by field with nulls first."""
    fields = ", ".join(
        f"'f{position}', {value}" for position, value in enumerate(values)
    )
    return f"named_struct({fields})"
