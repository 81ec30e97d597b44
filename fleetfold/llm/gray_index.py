"""Hamming-distance self-join of 64-bit codes, using a hierarchical index in Gray code order.

Adjacent codes in Gray order share many bits. Each index node stores a ``mask`` of the bits on which
all codes in its subtree agree, and their values as a ``pattern``. The distance between two patterns
never decreases down the tree, so a node pair over the limit is pruned along with its subtrees (Tang
et al., "Efficient processing of Hamming-distance-based similarity-search queries", 2015).

Codes within distance ``d`` also match exactly on at least one of any ``d + 1`` disjoint bit blocks.
One index is therefore built per block, with the codes rotated to make that block their prefix, and
searched only for pairs with equal prefixes. Spark builds and joins the levels above the pages, and
each task traverses the levels below them locally.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.components import find_component_roots
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.ordering import add_ordinal
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.workspace import materialize, materialize_counting

BITS = 64
# Approximate limit on the node pairs a task holds per tree level while searching a page pair.
MAX_PAIRS_PER_BATCH = 2**16


def find_hamming_edges(
    codes: DataFrame, max_distance: int, page_size: int = 8192, fanout: int = 32
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within ``max_distance``.

    ``codes`` must have a single column of distinct bigints. Each page pair emits a spanning forest
    of its matches, so a dense cluster produces about one edge per code per page pair.
    """
    if not 0 <= max_distance < BITS or page_size < 1 or fanout < 2:
        raise ValueError(
            "Need a distance from 0 to 63, non-empty pages and a fanout of 2 or more"
        )
    width = BITS // (max_distance + 1)
    pages, n_pages = materialize_counting(
        _build_pages(codes, max_distance + 1, width, page_size)
    )
    levels = [pages.drop("codes")]
    while fanout ** (len(levels) - 1) < n_pages:
        levels.append(_build_parent_level(levels[-1], fanout))

    pairs = levels.pop().selectExpr("turn", "node AS a", "node AS b")
    for level in reversed(levels):
        pairs = _expand_candidate_pairs(pairs, level, fanout, max_distance)
    for side in "ab":
        side_pages = pages.selectExpr(
            "turn", f"node AS {side}", f"codes AS {side}_codes"
        )
        pairs = join_key_attributes(pairs, side_pages, ["turn", side], "inner")
    repartitioned = pairs.repartition(
        shuffle_partitions(codes.sparkSession), "turn", "a", "b"
    )
    find_edges = partial(_link_pages, width=width, max_distance=max_distance)
    return materialize(repartitioned.mapInArrow(find_edges, "a long, b long"))


def _build_pages(
    codes: DataFrame, n_rotations: int, width: int, page_size: int
) -> DataFrame:
    """Group the codes into Gray-ordered pages for each left-rotation offset (column ``turn``)."""
    rotations = f"explode(sequence(0, {(n_rotations - 1) * width}, {width})) AS turn"
    rotated = f"shiftleft(code, turn) | shiftrightunsigned(code, {BITS} - turn)"
    ranked = derive_columns(
        codes.toDF("code").selectExpr("code", rotations), code=rotated, rank=rotated
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = derive_columns(
            ranked, rank=f"rank ^ shiftrightunsigned(rank, {shift})"
        )
    # Two codes share a prefix exactly when their Gray ranks do.
    prefix = f"shiftright(rank, {BITS - width})"
    return aggregate(
        derive_columns(
            add_ordinal(ranked, ["turn", "rank"]), node=f"ordinal DIV {page_size}"
        ),
        ["turn", "node"],
        pattern="bit_and(code)",
        mask="~(bit_and(code) ^ bit_or(code))",
        first=f"min({prefix})",
        last=f"max({prefix})",
        codes="sort_array(collect_list(struct(rank, code))).code",
    )


def _build_parent_level(level: DataFrame, fanout: int) -> DataFrame:
    return aggregate(
        derive_columns(level, node=f"node DIV {fanout}"),
        ["turn", "node"],
        pattern="bit_and(pattern)",
        mask="bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))",
        first="min(first)",
        last="max(last)",
    )


def _expand_candidate_pairs(
    pairs: DataFrame, level: DataFrame, fanout: int, max_distance: int
) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that cannot contain a match."""
    for side in "ab":
        children = level.selectExpr(
            "turn", f"node DIV {fanout} AS {side}", f"struct(*) AS {side}_child"
        )
        pairs = join_key_attributes(pairs, children, ["turn", side], "inner")
    children = pairs.selectExpr("turn", "a_child AS a", "b_child AS b")
    min_distance = "bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)"
    is_candidate = (
        f"a.node <= b.node AND b.first <= a.last AND {min_distance} <= {max_distance}"
    )
    return children.filter(is_candidate).selectExpr(
        "turn", "a.node AS a", "b.node AS b"
    )


class _Level(NamedTuple):
    """One tree level below the pages. ``first`` and ``last`` bound each node's prefix ids."""

    pattern: np.ndarray
    mask: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _link_pages(
    batches: Iterator[pa.RecordBatch], width: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            sides = ["a_codes"] if pair["a"] == pair["b"] else ["a_codes", "b_codes"]
            pages = [pair[side].values.to_numpy().view(np.uint64) for side in sides]
            codes = np.concatenate(pages)
            rotation = pair["turn"].as_py()
            roots = indices = np.arange(len(codes))
            for a, b in _find_near_pairs(
                _build_binary_tree(codes, width), len(pages[0]), max_distance
            ):
                roots = find_component_roots(a, b, roots)
            codes = (codes >> rotation | codes << (BITS - rotation) % BITS).view(
                np.int64
            )
            is_non_root = roots != indices
            yield pa.record_batch(
                {"a": codes[is_non_root], "b": codes[roots[is_non_root]]}
            )


def _build_binary_tree(codes: np.ndarray, width: int) -> list[_Level]:
    """Build a binary tree over Gray-ordered codes and return its levels, leaves first."""
    prefixes = codes >> BITS - width
    prefix_ids = np.cumsum(prefixes != np.roll(prefixes, 1))
    levels = [_Level(codes, ~np.zeros_like(codes), prefix_ids, prefix_ids)]
    while (size := len(levels[-1].mask)) > 1:
        pattern, mask, first, last = levels[-1]
        left = np.arange(0, size, 2)
        right = np.minimum(left + 1, size - 1)
        parent_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        levels.append(
            _Level(pattern[left] & parent_mask, parent_mask, first[left], last[right])
        )
    return levels


def _find_near_pairs(
    levels: list[_Level], first_page_size: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of matching codes across two pages, or within a page if it is the only one."""
    second_page_start = first_page_size % len(levels[0].mask)
    stack = [(len(levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        height, a, b = stack.pop()
        pattern, mask, first, last = levels[height]
        in_range = (a <= b) & (b < len(mask))
        in_range &= (a << height < first_page_size) & (
            (b + 1) << height > second_page_start
        )
        a, b = a[in_range], b[in_range]
        min_distance = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        is_candidate = (first[b] <= last[a]) & (min_distance <= max_distance)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), MAX_PAIRS_PER_BATCH):
            batch_slice = slice(start, start + MAX_PAIRS_PER_BATCH)
            stack.append((height - 1, a[batch_slice], b[batch_slice]))
