"""Aggregation pushdown for ``patch_missing``, for keys that are hot in both tables.

Patching joins every primary row of a key to every fallback row of that key. A consumer that only
counts and sums does not need the individual pairs. Each side is pre-aggregated by the expressions
that the consumer depends on, the groups are joined, and their counts and totals are multiplied.

Which fallback values matter depends on which columns are null in the matching primary row, so the
fallback is aggregated once per null pattern. A primary row with no nulls joins to just a count.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetfold.functions.numbers import Exact
from fleetfold.functions.sql import case_when, quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, select_columns
from fleetfold.operators.joins import (
    join_key_attributes,
    coalesce_shared_columns,
    alias_shared_columns,
)


class Need(NamedTuple):
    """A consumer's requirement on the first non-null value among a patched row's ``columns``.

    ``traits`` maps the value's SQL expression to all grouping expressions that the consumer depends
    on, by default the value itself. If ``is_summed`` is set, the consumer also requires its sum.
    """

    columns: Sequence[str]
    traits: Callable[[str], Sequence[str]] = lambda value: [value]
    is_summed: bool = False


class _ColumnSource(NamedTuple):
    """A source column on one side of the join, and the higher-precedence columns on each side."""

    name: str
    is_primary: bool
    own_before: tuple[str, ...]
    other_before: tuple[str, ...]


def patch_missing_collapsed(
    primary: DataFrame,
    fallback: DataFrame,
    on: str,
    requirements: Mapping[str, Need],
    row_ids: tuple[str, str],
) -> DataFrame:
    """Compute a pre-aggregated inner ``patch_missing`` for a small number of keys.

    Each output row represents ``_copies`` joined pairs with equal ``traits`` and holds their
    minimum ``row_ids``. It has only the required columns, plus an ``EXACT_SUM_TYPE`` total in
    ``_total_<name>`` for each summed requirement. Cost scales with table sizes, not their product.
    """
    fallback, aliases = alias_shared_columns(primary, fallback, on)
    column_sets = set(primary.columns), set(fallback.columns)
    sources = {
        name: [*_cells(requirement, *column_sets, aliases)]
        for name, requirement in requirements.items()
    }
    fallback_sources = (
        source
        for chain in sources.values()
        for source in chain
        if not source.is_primary
    )
    null_check_groups = sorted({source.other_before for source in fallback_sources})

    def pre_aggregate(df: DataFrame, is_primary: bool) -> DataFrame:
        prefix, row_id = (
            ("_primary", row_ids[0]) if is_primary else ("_fallback", row_ids[1])
        )
        group_exprs, agg_exprs = [], {
            row_id: f"min({quoted(row_id)})",
            f"{prefix}_rows": "count(*)",
        }
        for name, requirement in requirements.items():
            side_sources = [
                source for source in sources[name] if source.is_primary == is_primary
            ]
            for source in side_sources:
                value, is_used = quoted(source.name), _all_null(source.own_before)
                if not is_primary:
                    is_used += (
                        f" AND _gaps[{null_check_groups.index(source.other_before)}]"
                    )
                required_exprs = [f"{value} IS NULL", *requirement.traits(value)]
                group_exprs += [
                    f"if({is_used}, {expr}, NULL)" for expr in required_exprs
                ]
                agg_exprs[source.name] = f"first({value})"
            if requirement.is_summed:
                value = f"coalesce({', '.join([*(quoted(source.name) for source in side_sources), '0D'])})"
                agg_exprs[f"{prefix}_total_{name}"] = Exact.of(value).summed().packed()
        group_keys = {
            f"_trait{index}": expr
            for index, expr in enumerate(dict.fromkeys(group_exprs))
        }
        return aggregate(
            derive_columns(df, **group_keys), [on, "_gaps", *group_keys], **agg_exprs
        ).drop(*group_keys)

    primary = derive_columns(
        primary,
        _gaps=f"array({', '.join(map(_all_null, null_check_groups)) or 'true'})",
    )
    # Safe to broadcast: at most one row for each of the few keys and subset of required columns.
    null_patterns = broadcast(select_columns(primary, [on, "_gaps"]).distinct())
    fallback_groups = pre_aggregate(fallback.join(null_patterns, on), is_primary=False)
    joined = join_key_attributes(
        pre_aggregate(primary, is_primary=True), fallback_groups, [on, "_gaps"], "inner"
    )

    product_exprs = {"_copies": "_primary_rows * _fallback_rows"}
    for name in (
        name for name, requirement in requirements.items() if requirement.is_summed
    ):
        primary_total = Exact.stored(quoted(f"_primary_total_{name}")).times(
            "_fallback_rows"
        )
        fallback_total = Exact.stored(quoted(f"_fallback_total_{name}")).times(
            "_primary_rows"
        )
        source_cases = (
            (f"{quoted(source.name)} IS NOT NULL", source.is_primary)
            for source in sources[name]
        )
        is_from_primary = case_when(source_cases, "true")
        product_exprs[f"_total_{name}"] = (
            f"if({is_from_primary}, {primary_total.packed()}, {fallback_total.packed()})"
        )
    selected_cols = dict.fromkeys(
        [on, *row_ids, *(source.name for chain in sources.values() for source in chain)]
    )
    used_aliases = {
        name: alias for name, alias in aliases.items() if alias in selected_cols
    }
    return coalesce_shared_columns(
        select_columns(
            derive_columns(joined, **product_exprs), [*selected_cols, *product_exprs]
        ),
        used_aliases,
    )


def _cells(
    requirement: Need,
    primary_cols: set[str],
    fallback_cols: set[str],
    aliases: Mapping[str, str],
) -> Iterator[_ColumnSource]:
    """Yield a requirement's candidate source columns from both sides, in precedence order."""
    preceding_cols = {True: (), False: ()}
    for column in requirement.columns:
        for name, is_primary in ((column, True), (aliases.get(column, column), False)):
            if name in (primary_cols if is_primary else fallback_cols):
                yield _ColumnSource(
                    name,
                    is_primary,
                    preceding_cols[is_primary],
                    preceding_cols[not is_primary],
                )
                preceding_cols[is_primary] += (name,)


def _all_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NULL" for name in columns) or "true"
