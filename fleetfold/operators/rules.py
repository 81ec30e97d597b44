"""Classification by ordered rules, compiled into a single projection."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.functions.sql import Scalar, case_when, literal, quoted
from fleetfold.operators.columns import derive_columns


class Rule(NamedTuple):
    """A Spark SQL condition and the label it assigns. A null condition does not match."""

    condition: str
    label: Scalar


def rule_inputs(rules: Sequence[Rule], columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` referenced by the rules."""
    conditions_sql = " ".join(rule.condition for rule in rules)
    return [
        name
        for name in columns
        if re.search(_column_reference_pattern(name), conditions_sql, re.IGNORECASE)
    ]


def extract_thresholds(rules: Sequence[Rule], column: str) -> list[str] | None:
    """Return a column's numeric comparisons, such as '<= 48', or None if it has any other use."""
    comparison_pattern = r"(?:[<>!=]=?|<>)\s*-?\d+(?:\.\d+)?"
    predicate_pattern = rf"(?:^|\(|\b(?:AND|OR|NOT))\s*{_column_reference_pattern(column)}\s*({comparison_pattern})\s*(?=$|\)|\b(?:AND|OR)\b)"
    comparisons, references = (
        [
            match
            for rule in rules
            for match in re.findall(pattern, rule.condition, re.IGNORECASE)
        ]
        for pattern in (predicate_pattern, _column_reference_pattern(column))
    )
    return sorted(set(comparisons)) if len(comparisons) == len(references) else None


def _column_reference_pattern(column: str) -> str:
    return rf"(?<!\w){re.escape(column)}(?!\w)"


def last_match_label(rules: Sequence[Rule], default: Scalar = "") -> str:
    """Build a SQL expression for the label of the last matching rule."""
    cases = [(rule.condition, literal(rule.label)) for rule in reversed(rules)]
    return case_when(cases, literal(default))


def classify(
    df: DataFrame, rules: Sequence[Rule], output_col: str, default: Scalar = ""
) -> DataFrame:
    """Label each row by the last rule that matches it."""
    return derive_columns(df, **{output_col: last_match_label(rules, default)})


def matched_rules(df: DataFrame, rules: Sequence[Rule], output_col: str) -> DataFrame:
    """Add an audit column with the zero-based indices of all matching rules, such as '0, 4'."""
    match_exprs = [
        f"if({rule.condition}, '{index}', NULL)" for index, rule in enumerate(rules)
    ]
    return derive_columns(
        df, **{output_col: f"concat_ws({', '.join([literal(', '), *match_exprs])})"}
    )


def core_ratio(
    df: DataFrame,
    col: str,
    ratios: Mapping[str, float],
    default: float = 1.0,
    output_col: str = "core_ratio",
) -> DataFrame:
    """Assign each row the ratio of the last listed substring found in ``col``, ignoring case."""
    rules = [
        Rule(
            f"contains(lower({quoted(col)}), lower({literal(substring)}))", float(ratio)
        )
        for substring, ratio in ratios.items()
    ]
    return classify(df, rules, output_col, float(default))
