"""Equi-joins for overlapping tables.

None of these joins forces a broadcast: Spark broadcasts a side whose measured size is small and
shuffles otherwise. Null keys never match unless stated otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetfold.functions.sql import quoted, make_struct
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    derive_columns,
    order_columns,
    select_columns,
    rename_columns,
)
from fleetfold.operators.skew import HotKeys, hot_join_keys, key_hash, salted_join

CLASH_SUFFIX = "_dup"


def join_key_attributes(
    df: DataFrame,
    attributes: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join per-key attributes onto ``df`` so that adaptive execution can split skewed partitions.

    Spark splits a skewed partition only when both sides come straight from a shuffle and nothing
    downstream relies on the partitioning, which is not the case next to an aggregation on the same
    keys. Adding a hash of the keys to the join condition gives the join its own shuffles.
    """
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    conditions = [
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    ]
    left_types = dict(df.dtypes)
    right_types = dict(attributes.dtypes)
    # Equal values have equal hashes only if they have the same type.
    if all(left_types[key] == right_types[key] for key in keys):
        hash_args = (
            ", ".join(names) for names in (map(quoted, keys), aliases.values())
        )
        conditions.insert(0, "xxhash64({}) = xxhash64({})".format(*hash_args))
    joined = df.join(
        rename_columns(attributes, aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in the other table."""
    return join_key_attributes(
        df, select_columns(other, on).distinct(), on, "left_semi"
    )


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key does not occur in the other table."""
    return join_key_attributes(
        df, select_columns(other, on).distinct(), on, "left_anti"
    )


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on every column name that the tables share."""
    shared_cols = [name for name in left.columns if name in right.columns]
    if not shared_cols:
        raise ValueError("The tables share no column to join on")
    return join_key_attributes(left, right, shared_cols, "inner")


def lookup(
    df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], order_by: str
) -> DataFrame:
    """Left join columns from a dimension table, using each key's first row by ``order_by``."""
    sort_key = make_struct(map(quoted, (order_by, *cols)))
    deduplicated_dim = aggregate(
        dim, [on], **{col: f"min_by({quoted(col)}, {sort_key})" for col in cols}
    )
    return join_key_attributes(df, deduplicated_dim, [on])


def _skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    hot: tuple[HotKeys, HotKeys] | None,
) -> DataFrame:
    if hot is not None:
        return salted_join(left, right, on, how, *hot)
    key, key_type = quoted(on), dict(left.dtypes)[on]
    # Equal values have equal hashes only if they have the same type and binary representation.
    if key_type != dict(right.dtypes)[on]:
        key_type = (
            select_columns(left, [on]).union(select_columns(right, [on])).dtypes[0][1]
        )
        key = f"CAST({key} AS {key_type})"
    if " collate " in key_type:
        return left.join(right, on, how)
    hash_expr = key_hash(key, key_type)
    salt_counts = hot_join_keys(left.selectExpr(hash_expr), right.selectExpr(hash_expr))
    hot = map(HotKeys, salt_counts, map(_hashable_columns, (left, right)))
    return salted_join(left, right, on, how, *hot, known_by=hash_expr)


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _conflicting_columns(left: DataFrame, right: DataFrame, on: str) -> list[str]:
    """Return non-key right columns whose names match a left column, ignoring case as Spark does."""
    left_names = {name.lower() for name in left.columns}
    return [name for name in right.columns if name != on and name.lower() in left_names]


def outer_merge(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffix: str = CLASH_SUFFIX,
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Full outer join with a single merged key column; conflicting right columns get ``suffix``.

    Hot keys of any type except collated strings are salted. Unless provided in ``hot``, they are
    detected from a sample of the key hashes.
    """
    renames = {name: name + suffix for name in _conflicting_columns(left, right, on)}
    return _skew_aware_join(left, rename_columns(right, renames), on, "full", hot)


def patch_missing(
    primary: DataFrame,
    fallback: DataFrame,
    on: str,
    how: str = "full",
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Join two tables on a key, filling nulls in the primary's shared columns from the fallback.

    All other columns of both tables are kept; a fallback column whose name differs only in case is
    treated as a separate column and gets a suffix. ``how='left'`` keeps only the primary's keys.
    Hot keys are handled as in ``outer_merge``.
    """
    fallback, aliases = alias_shared_columns(primary, fallback, on)
    joined = _skew_aware_join(primary, fallback, on, how, hot)
    return order_columns(coalesce_shared_columns(joined, aliases), primary.columns)


def alias_shared_columns(
    primary: DataFrame, fallback: DataFrame, on: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the fallback with conflicting columns renamed, and the alias of each shared column."""
    renames = {
        name: name + CLASH_SUFFIX
        for name in _conflicting_columns(primary, fallback, on)
    }
    aliases = {name: f"_spare_{name}" for name in primary.columns if name in renames}
    return rename_columns(fallback, renames | aliases), aliases


def coalesce_shared_columns(joined: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Coalesce each shared column with its aliased fallback column, then drop the aliases."""
    coalesce_exprs = {
        name: f"coalesce({quoted(name)}, {quoted(alias)})"
        for name, alias in aliases.items()
    }
    return derive_columns(joined, **coalesce_exprs).drop(*aliases.values())
