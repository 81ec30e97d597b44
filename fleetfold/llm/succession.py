"""Pairing of consecutive documents and their sketches, using a single shuffle of the texts."""

from pyspark.sql import DataFrame

from fleetfold.llm.corpus import DOCUMENT_KEY, hash_sample, select_texts
from fleetfold.llm.expressions import constant_array, let
from fleetfold.llm.fingerprints import BottomK, fingerprint_documents
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.skew import shuffle_partitions

RANGES_PER_PARTITION = 24
PAIR_COLUMNS = ("doc_id", "text", "sketch")


def pair_with_next(docs: DataFrame, scheme: BottomK = BottomK()) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``sketch``, with the next row's as ``next_*``.

    Rows are ordered by id, and the last wraps around to the first. Null ids sort first and ties are
    broken by text hash, so duplicate rows are adjacent. Null text is treated as empty, other
    columns are ignored, and empty input returns no rows.
    """
    window = f"OVER (PARTITION BY range ORDER BY is_overlap, {', '.join(DOCUMENT_KEY)})"
    lead_exprs = {f"next_{name}": f"lead({name}) {window}" for name in PAIR_COLUMNS}
    sketches_df = fingerprint_documents(_overlapping_ranges(select_texts(docs)), scheme)
    return (
        derive_columns(sketches_df, **lead_exprs)
        .filter("NOT is_overlap")
        .select(*PAIR_COLUMNS, *lead_exprs)
    )


def _overlapping_ranges(texts_df: DataFrame) -> DataFrame:
    """Partition documents into sorted ranges, each followed by a copy of the next range's start.

    Range bounds are sampled from the full key, so texts that share a hot id are also spread out.
    """
    key = f"struct({', '.join(DOCUMENT_KEY)})"
    keys_df = texts_df.selectExpr(f"{key} AS key")
    n_partitions = shuffle_partitions(texts_df.sparkSession)
    sample_df = hash_sample(
        keys_df.distinct(), "key", RANGES_PER_PARTITION * n_partitions
    )
    bounds_df = sample_df.union(keys_df.selectExpr("min(key)")).selectExpr(
        "sort_array(collect_set(key))"
    )
    lower_bounds = [bound.asDict() for bound in bounds_df.first()[0]]

    steps = ", ".join(
        str(2**bit) for bit in range(len(lower_bounds).bit_length(), -1, -1)
    )
    binary_search = (
        f"aggregate(array({steps}), 0, (_range, _step) -> "
        f"if(get(_starts, _range + _step) <= {key}, _range + _step, _range))"
    )
    assignments = (
        f"transform(if({key} <=> get(_starts, _own), array(false, true), array(false)), "
        f"_again -> struct(_again, pmod(_own - int(_again), {max(len(lower_bounds), 1)})))"
    )
    assignments = let(
        "_starts",
        constant_array(lower_bounds, bounds_df.dtypes[0][1]),
        let("_own", binary_search, assignments),
    )
    assigned_df = texts_df.selectExpr(
        "*", f"inline({assignments}) AS (is_overlap, range)"
    )
    partitioned_df = assigned_df.repartition(n_partitions, "range")
    return partitioned_df.sortWithinPartitions("range", "is_overlap", *DOCUMENT_KEY)
