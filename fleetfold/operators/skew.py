"""Data skew handling: hot key detection, salted joins and pre-aggregation.

Adaptive query execution splits a skewed join side only if the other side can be replicated: never
in a full outer join, and not on the right of a left join. Those joins are salted here instead. The
choice of hot keys affects only how work is distributed, never the result.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from fleetfold.functions.sql import case_when, literal, is_in, quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name

HOT_ROWS_SETTING = "spark.fleetfold.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_PER_HOT_KEY = 500
# Salt buckets for a key at the hot key threshold; hotter keys get more.
SALTS_PER_HOT_KEY = 32
SALTS_PER_PARTITION = 4


class HotKeys(NamedTuple):
    """The hot keys of one side of a join.

    ``pieces`` maps each key's SQL literal to its salt bucket count. If the join keeps the other
    side's unmatched rows, each key must occur on this side. ``spread_by`` names the columns that
    distinguish rows; hashing them keeps the salt deterministic across task retries.
    """

    pieces: Mapping[str, int]
    spread_by: Sequence[str]


def is_hot_key(key: str, hot_keys: Iterable[str]) -> str:
    """Build a SQL predicate that checks a key against the hot key literals; null never matches."""
    return is_in(key, (value for value in hot_keys if value != "NULL"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit per hot key: enough to spread it evenly over a shuffle."""
    return SALTS_PER_PARTITION * shuffle_partitions(spark)


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def estimate_heavy_keys(left: DataFrame, right: DataFrame | None = None) -> list[Row]:
    """Estimate from a sample which keys produce the most rows, in one table or in a join of two.

    Each input has the key as its only column. Returns (key, left_rows, right_rows, work) for at
    most ``max_salt_buckets`` keys; any key beyond that limit has less work than a fraction of an
    average task.
    """
    threshold = _hot_key_threshold(left.sparkSession)
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / threshold)
    samples = [
        df.toDF("key")
        .sample(fraction=fraction, seed=side)
        .selectExpr("key", f"{side} AS side")
        for side, df in enumerate((left, right))
        if df is not None
    ]
    # A single sampled row shows only that a key exists, so it is not scaled up.
    left_rows, right_rows = (
        f"greatest((count_if(side = {side}) - 1) / {literal(fraction)} + 1, 0)"
        for side in (0, 1)
    )
    key_counts = aggregate(
        union_by_name(*samples), ["key"], left_rows=left_rows, right_rows=right_rows
    )
    join_rows = "if(key IS NULL, 0, left_rows * right_rows)"
    estimates = derive_columns(
        key_counts, work=f"greatest(left_rows, right_rows, {join_rows})"
    )
    heavy_keys = estimates.filter(f"work >= {threshold}").orderBy(desc("work"))
    return heavy_keys.take(max_salt_buckets(left.sparkSession))


def hot_join_keys(
    left: DataFrame, right: DataFrame | None = None
) -> tuple[dict[str, int], dict[str, int]]:
    """Return salt bucket counts for a join's hot keys, assigning each to the side with more rows."""
    return allocate_salt_buckets(left.sparkSession, estimate_heavy_keys(left, right))


def allocate_salt_buckets(
    spark: SparkSession, heavy_keys: Iterable[Row]
) -> tuple[dict[str, int], dict[str, int]]:
    """Allocate salt buckets to each key from ``estimate_heavy_keys``, on the side with more rows.

    A key gets no more buckets than rows, so replicating the other side's matching rows never costs
    more than joining them.
    """
    max_buckets = max_salt_buckets(spark)
    threshold = _hot_key_threshold(spark)
    left_buckets, right_buckets = {}, {}
    for key, left_rows, right_rows, work in heavy_keys:
        bucket_count = min(
            max_buckets,
            SALTS_PER_HOT_KEY * work / threshold,
            max(left_rows, right_rows),
        )
        (left_buckets if left_rows >= right_rows else right_buckets)[literal(key)] = (
            math.ceil(bucket_count)
        )
    return left_buckets, right_buckets


def key_hash(key: str, data_type: str) -> str:
    """Build a SQL expression for the 64-bit hash of a key of any type, or null for a null key."""
    # Spark's hash skips nulls in nested values, so also hash the string form without minus signs.
    extra_arg = f", replace(string({key}), '-')" if "<" in data_type else ""
    return f"if({key} IS NULL, NULL, xxhash64({key}{extra_arg}))"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    left_hot: HotKeys,
    right_hot: HotKeys,
    known_by: str | None = None,
) -> DataFrame:
    """Run an inner or outer equi-join, salting hot keys to spread them across shuffle partitions.

    The side on which a key is hot is split into salt buckets, and the other side is replicated to
    every bucket. Unmatched replicas are dropped, since the same row matches in another bucket.
    Hot key literals are values of the join key, or of the ``known_by`` expression if given.
    """
    buckets_by_key = {**right_hot.pieces, **left_hot.pieces}
    if not buckets_by_key:
        return left.join(right, on, how)
    key = known_by or quoted(on)
    is_left_hot = is_hot_key(key, left_hot.pieces)
    is_right_hot = f"({is_hot_key(key, right_hot.pieces)} AND NOT {is_left_hot})"
    # Null keys match nothing, so they get the maximum number of buckets and are never replicated.
    counts_sql = ", ".join(
        map(str, [max_salt_buckets(left.sparkSession), *buckets_by_key.values()])
    )
    bucket_count = f"array({counts_sql})[coalesce(int(array_position(array({', '.join(buckets_by_key)}), {key})), 0)]"

    def add_salt(
        df: DataFrame,
        hot_keys: HotKeys,
        split_when: str,
        replicate_when: str,
        marker_col: str,
    ) -> DataFrame:
        bucket = f"int(pmod(xxhash64({', '.join(map(quoted, hot_keys.spread_by))}), {bucket_count}))"
        cases = [
            (f"{split_when} OR {key} IS NULL", f"array({bucket})"),
            (replicate_when, f"sequence(0, {bucket_count} - 1)"),
        ]
        salts = case_when(cases, "array(0)")
        return df.selectExpr("*", f"true AS {marker_col}", f"explode({salts}) AS _salt")

    joined = add_salt(left, left_hot, is_left_hot, is_right_hot, "_in_left").join(
        add_salt(right, right_hot, is_right_hot, is_left_hot, "_in_right"),
        [on, "_salt"],
        how,
    )
    is_unmatched_replica = f"({is_left_hot} AND _in_left IS NULL) OR ({is_right_hot} AND _in_right IS NULL)"
    return joined.filter(f"NOT ({is_unmatched_replica})").drop(
        "_salt", "_in_left", "_in_right"
    )


def collapse_rows(
    df: DataFrame,
    condition: str,
    columns: Sequence[str],
    row_id_col: str,
    weight_col: str,
) -> DataFrame:
    """Deduplicate the rows matching ``condition`` on ``columns``, keeping a count.

    ``weight_col`` holds the number of input rows that each row represents. A collapsed row has the
    minimum ``row_id_col`` of its group and null in every unlisted column.
    """
    if condition == "false":
        return derive_columns(df, **{weight_col: "1L"})
    measures = {row_id_col: f"min({quoted(row_id_col)})", weight_col: "count(*)"}
    return union_by_name(
        derive_columns(df.filter(f"({condition}) IS NOT TRUE"), **{weight_col: "1L"}),
        aggregate(df.filter(condition), columns, **measures),
    )
