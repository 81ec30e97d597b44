"""Exact medians and exact-size samples of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetfold.functions.sql import quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.cleaning import filter_present
from fleetfold.operators.columns import derive_columns, select_columns
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.windows import OrderedGroups, row_number, running_total
from fleetfold.workspace import materialize

# Each stratum's hashes are first counted in 2^8 equal-width histogram bins.
RANGE_BITS = 8


def group_median(
    df: DataFrame, keys: Sequence[str], col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median of non-null values (the lower median for even counts)."""
    counts = materialize(
        aggregate(filter_present(df, col), [*keys, col], _rows="count(*)")
    )
    groups = OrderedGroups(counts, keys, [quoted(col)])
    cumulative = groups.scan(counts, _reached=running_total("_rows"))
    with_sizes = join_key_attributes(
        cumulative, aggregate(counts, keys, _size="sum(_rows)"), keys, null_safe=True
    )
    return aggregate(
        with_sizes.filter("2 * _reached >= _size"),
        keys,
        **{output_col: f"min({quoted(col)})"},
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id_col: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in_n)`` rows from each stratum.

    Rows with the lowest hashes of ``row_id_col`` are selected, so the sample is deterministic for a
    given seed. A histogram of the hashes gives each stratum's cutoff bin, and only rows up to that
    bin are shuffled and ranked. Adds ``stratum_size`` and ``sample_weight``.
    """
    hashed = derive_columns(df, _draw=f"xxhash64({seed}L, {quoted(row_id_col)})")
    hashed = derive_columns(hashed, _range=f"shiftright(_draw, {64 - RANGE_BITS})")
    partition_clause = f"PARTITION BY {', '.join(map(quoted, strata))}"
    histogram = derive_columns(
        aggregate(hashed, [*strata, "_range"], _rows="count(*)"),
        _reached=f"sum(_rows) OVER ({partition_clause} ORDER BY _range)",
        stratum_size=f"sum(_rows) OVER ({partition_clause})",
    )
    sample_size = f"(stratum_size + {one_in_n - 1}) DIV {one_in_n}"
    cutoffs = aggregate(
        histogram.filter(f"_reached >= {sample_size}"),
        [*strata, "stratum_size"],
        _last="min(_range)",
    )
    with_cutoffs = join_key_attributes(
        hashed, materialize(cutoffs), strata, null_safe=True
    )
    candidates = materialize(with_cutoffs.filter("_range <= _last"))
    groups = OrderedGroups(candidates, strata, ["_draw", quoted(row_id_col)])
    sampled = groups.scan(candidates, _rank=row_number()).filter(
        f"_rank <= {sample_size}"
    )
    weighted = derive_columns(sampled, sample_weight=f"stratum_size / ({sample_size})")
    return select_columns(weighted, [*df.columns, "stratum_size", "sample_weight"])
