"""Fuzzy joins on names that are one edit apart, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetfold.functions.sql import quoted
from fleetfold.functions.text import remove_char_at
from fleetfold.operators.columns import derive_columns


def _deletion_variants(names: DataFrame, side: str) -> DataFrame:
    """Hash each full name (gap 0) and each of its single-character deletion variants."""
    name_col = quoted(names.columns[0])
    positions = names.selectExpr(
        name_col, f"xxhash64({name_col}) AS {side}_id"
    ).selectExpr("*", f"explode(sequence(0, length({name_col}))) AS {side}_gap")
    variant_hash = f"xxhash64({remove_char_at(name_col, f'{side}_gap')})"
    return positions.selectExpr(
        f"{side}_id", f"{side}_gap", f"{variant_hash} AS variant"
    )


def one_edit_pairs(left: DataFrame, right: DataFrame, swaps: bool = False) -> DataFrame:
    """Return all pairs of names that differ by one character insertion, deletion or substitution.

    Each input must have a single column of distinct names. With ``swaps``, also match names that
    differ only in two adjacent characters, one of which has moved (such as a transposition).

    Matching names become equal after deleting at most one character from each, so an equi-join on
    those variants finds the candidates. A variant is shared by at most one name per position and
    letter of the alphabet, regardless of table size, and that join shuffles only hashes.
    """
    left_name = quoted(left.columns[0])
    right_name = quoted(right.columns[0])
    # Force a sort-merge join: Spark estimates one variant per name, and would collect them on the
    # driver for a broadcast.
    candidates = _deletion_variants(left, "left").join(
        _deletion_variants(right, "right").hint("merge"), "variant"
    )
    is_aligned = (
        f"left_gap = 0 OR right_gap = 0 OR abs(left_gap - right_gap) <= {int(swaps)}"
    )
    pairs = (
        candidates.filter(is_aligned)
        .select("left_id", "right_id")
        .distinct()
        .join(derive_columns(left, left_id=f"xxhash64({left_name})"), "left_id")
        .join(derive_columns(right, right_id=f"xxhash64({right_name})"), "right_id")
    )
    # levenshtein returns -1 above the threshold, which filters out hash collisions.
    is_near_match = f"levenshtein({left_name}, {right_name}, {1 + swaps}) > 0"
    return pairs.filter(is_near_match).select(expr(left_name), expr(right_name))
