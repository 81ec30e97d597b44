"""Reachability counts for each node of a directed graph, without enumerating the reachable pairs.

Node IDs are non-negative bigints. ``edges`` has the columns ``src`` and ``dst``.

Exact distances within a large, well-connected component require a breadth-first search (BFS) from
each of its nodes. The searches run together, one bit per source: in 64-bit words while they rarely
overlap, and in 32,768-bit bitmaps once they visit the same nodes. Searches that still exceed the
state budget are deferred to a later batch.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.functions.sql import literal
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.workspace import (
    run_concurrently,
    materialize,
    materialize_counting,
    release_tables,
)

# A search batch is packed or split when its state exceeds this many words per node and edge.
STATE_PER_GRAPH_ROW = 4
WORDS_PER_BITMAP = 512
# Cost of a bitmap in words. Bitmaps are used only if they average at least this many frontier words.
BITMAP_WEIGHT = 8


class _MaskEncoding(NamedTuple):
    """A bitmask encoding of source sets: SQL union and count functions, width in words, and cost."""

    union: str
    size: str
    words: int
    weight: int


_WORD_ENCODING = _MaskEncoding("bit_or", "bit_count", 1, 1)
_BITMAP_ENCODING = _MaskEncoding(
    "bitmap_or_agg", "bitmap_count", WORDS_PER_BITMAP, BITMAP_WEIGHT
)
# The state has one row for each node and source block that has reached it.
_STATE_KEY = ("node", "level", "word")
# Blocks are searched in a pseudorandom order that keeps the words of one bitmap together.
_SEARCH_ORDER = f"""shiftrightunsigned(xxhash64(level, word DIV {WORDS_PER_BITMAP}), 24)
            * {WORDS_PER_BITMAP} + word % {WORDS_PER_BITMAP}"""


def reach_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the other nodes that can reach each ``node``, as ``reached_by``.

    ``max_hops`` is the length of the longest of their shortest paths.
    """
    nodes = nodes.toDF("node")
    hub, hub_path_count, edge_count = (
        _degrees(edges)
        .selectExpr("max_by(node, paths)", "max(paths)", "sum(leaving)")
        .first()
    )
    if edge_count and hub_path_count > edge_count:
        return _reach_via_hub(hub, nodes, edges)
    reached = _multi_source_bfs(derive_columns(nodes, level="0"), edges)
    return reached.selectExpr("node", "starts - 1 AS reached_by", "hops AS max_hops")


def _reach_via_hub(hub: int, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute reachability using a hub, which connects all its ancestors to all its descendants.

    Those pairs are counted directly. Only paths that bypass the hub are searched, with their
    sources grouped by ``level``, the distance to the hub, so that both routes can be compared.
    """

    def bfs_from_hub(edge_cols: tuple[str, str]) -> DataFrame:
        oriented_edges = (
            edges.select(*edge_cols).toDF("src", "dst").filter(f"dst != {hub}")
        )
        source = derive_columns(nodes.filter(f"node = {hub}"), level="0")
        return _multi_source_bfs(source, oriented_edges).select("node", "hops")

    ancestors, descendants = run_concurrently(
        edges.sparkSession, bfs_from_hub, [("dst", "src"), ("src", "dst")]
    )
    levels = ancestors.toDF("node", "level")
    ancestor_count, max_level = levels.selectExpr("count(*)", "max(level)").first()
    bypass_reach = _multi_source_bfs(
        nodes.join(levels, "node", "left"), edges.filter(f"{hub} NOT IN (src, dst)")
    )
    bypass_reach = join_key_attributes(
        bypass_reach, aggregate(levels, ["level"], width="count(*)"), ["level"]
    )
    totals = aggregate(
        bypass_reach.join(descendants.toDF("node", "beyond"), "node", "left"),
        ["node", "beyond"],
        others="sum(if(beyond IS NULL OR level IS NULL, starts, 0))",
        either_way="max(least(hops, level + beyond))",
        bypassed="collect_set(if(starts = width, level, NULL))",
    )
    # The highest level with an ancestor that can reach this node only through the hub.
    hub_only_level = f"array_max(array_except(sequence({max_level} - size(bypassed), {max_level}), bypassed))"
    return totals.selectExpr(
        "node",
        f"others + if(beyond IS NULL, 0, {ancestor_count}) - 1 AS reached_by",
        f"greatest(either_way, {hub_only_level} + beyond) AS max_hops",
    )


def _multi_source_bfs(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the source count (``starts``) and maximum ``hops`` per ``node`` and source ``level``.

    Up to 64 sources of a level form a block and share a bitmask ``word``. Each batch completes as
    many of the next blocks as fit in the state budget, and only its totals are kept.
    """
    blocks = starts.selectExpr(
        "node",
        "level",
        "node DIV 64 AS word",
        "shiftleft(1L, int(node % 64)) AS seen",
        "0 AS hops",
    )
    budget = STATE_PER_GRAPH_ROW * (starts.count() + edges.count())
    pending, totals = blocks, []
    while True:
        state, cutoff = _explore(pending, edges, budget)
        combined = union_by_name(
            state.select("node", "level", "starts", "hops"), *totals
        )
        new_totals = aggregate(
            combined, ["node", "level"], starts="sum(starts)", hops="max(hops)"
        )
        stale_tables = [state, *totals]
        totals = [materialize(new_totals)]
        release_tables(*stale_tables)
        if cutoff is None:
            return totals[0]
        pending = blocks.filter(f"{_SEARCH_ORDER} > {cutoff}")


def _explore(
    state: DataFrame, edges: DataFrame, budget: int
) -> tuple[DataFrame, int | None]:
    """Run one BFS batch to completion and return its state and search-order cutoff.

    Blocks past the cutoff were deferred; it is None if the batch was never split. The stride
    doubles once the iterations at the current stride have cost as much as building longer paths
    would, which happens immediately on a chain.
    """
    paths = materialize(derive_columns(edges, length="1"))
    encoding = _WORD_ENCODING
    cutoff = None
    stride = 1
    depth = 0
    stride_budget = None
    stale_tables = []
    while True:
        next_state = _advance_frontier(state, paths, depth, encoding)
        depth += stride
        state, frontier_size = materialize_counting(next_state, f"hops = {depth}")
        release_tables(*stale_tables)
        if not frontier_size:
            release_tables(paths)
            return state, cutoff
        stale_tables = [state]
        if (load_factor := encoding.weight * state.count() / budget) > 1:
            frontier = state.filter(f"hops = {depth}")
            if (
                encoding is _WORD_ENCODING
                and frontier_size
                >= BITMAP_WEIGHT * _pack_into_bitmaps(frontier).count()
            ):
                state = _pack_into_bitmaps(state)
                encoding = _BITMAP_ENCODING
            else:
                cutoff_expr = f"percentile_approx({_SEARCH_ORDER}, {literal(1 / load_factor)}) + {encoding.words - 1}"
                cutoff = state.selectExpr(
                    f"least({cutoff_expr}, {literal(cutoff)})"
                ).first()[0]
                state = state.filter(f"{_SEARCH_ORDER} <= {cutoff}")
        if stride_budget is None:
            degrees = _degrees(paths, f"length = {stride}")
            stride_budget = degrees.selectExpr("sum(paths) / sum(leaving)").first()[0]
        stride_budget -= 1 / encoding.weight
        if stride_budget <= 1:
            stale_tables.append(paths)
            paths = _double_paths(paths, stride)
            stride = 2 * stride
            stride_budget = None


def _pack_into_bitmaps(state: DataFrame) -> DataFrame:
    """Concatenate adjacent state words into bitmaps, each keyed by the index of its first word."""
    end_offset = f"8 * (int(word % {WORDS_PER_BITMAP}) + 1)"
    padded = derive_columns(
        state,
        seen=f"lpad(unhex(lpad(hex(seen), 16, '0')), {end_offset}, X'00')",
        word=f"word - word % {WORDS_PER_BITMAP}",
    )
    return aggregate(
        _repartition_evenly(padded),
        _STATE_KEY,
        seen="bitmap_or_agg(seen)",
        hops="max(hops)",
    )


def _repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition by the state key with an explicit partition count.

    Sparse bitmaps compress so well that Spark would otherwise choose too few partitions.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *_STATE_KEY)


def _advance_frontier(
    state: DataFrame, paths: DataFrame, depth: int, encoding: _MaskEncoding
) -> DataFrame:
    """Propagate the source masks of the frontier (rows at ``depth`` hops) along every path.

    The distance to a node's farthest source is the hop count of the last message to add a source.
    """
    frontier = state.filter(f"hops = {depth}").selectExpr(
        "node AS src", "level", "word", "seen"
    )
    messages = join_key_attributes(frontier, paths, ["src"], "inner").selectExpr(
        "dst AS node", "level", "word", "seen", f"{depth} + length AS hops"
    )
    combined = union_by_name(messages, state.select(*messages.columns))
    merged = aggregate(combined, [*_STATE_KEY, "hops"], seen=f"{encoding.union}(seen)")
    cumulative_mask = f"""{encoding.union}(seen) OVER (PARTITION BY {", ".join(_STATE_KEY)} ORDER BY hops
                                           ROWS UNBOUNDED PRECEDING)"""
    return aggregate(
        derive_columns(
            merged if encoding is _WORD_ENCODING else _repartition_evenly(merged),
            starts=f"{encoding.size}({cumulative_mask})",
        ),
        _STATE_KEY,
        seen=f"{encoding.union}(seen)",
        starts="max(starts)",
        hops="max_by(hops, struct(starts, -hops))",
    )


def _degrees(edges: DataFrame, incoming_filter: str = "true") -> DataFrame:
    """Return each node's out-degree (``leaving``) and number of two-edge ``paths`` through it."""
    endpoints = edges.selectExpr(
        f"stack(2, src, 1, 0, dst, 0, int({incoming_filter})) AS (node, exit, entry)"
    )
    return aggregate(
        endpoints, ["node"], leaving="sum(exit)", paths="double(sum(entry)) * sum(exit)"
    )


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend all shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    longest = paths.filter(f"length = {stride}").selectExpr(
        "src AS start", "dst AS src"
    )
    joined = join_key_attributes(longest, paths, ["src"], "inner").filter(
        "start != dst"
    )
    extended = joined.selectExpr("start AS src", "dst", f"length + {stride} AS length")
    shortest = aggregate(
        union_by_name(paths, extended), ["src", "dst"], length="min(length)"
    )
    return materialize(shortest)
