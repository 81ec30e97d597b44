"""Cycle detection and longest paths in a directed graph.

Node IDs are bigints. ``edges`` has the columns ``src`` and ``dst``, with no duplicates or
self-loops. Both algorithms use joins to iteratively trim the graph from its ends, which shrinks a
shallow graph quickly. When trimming stalls, they fall back to path doubling. Every iteration is
materialized, so neither query plans nor lineage grow with the graph's depth.
"""

from collections import defaultdict
from collections.abc import Iterator
from graphlib import TopologicalSorter
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.joins import join_key_attributes, semi_join
from fleetfold.operators.tasks import map_chunks, register_pickle_by_value
from fleetfold.workspace import run_concurrently, materialize_counting, release_tables

register_pickle_by_value(__name__)

# Trimming has stalled when more than this fraction of the edges remains after an iteration.
STALL_RATIO = 0.9


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return each node on a cycle, with a ``label`` for its strongly connected component.

    While trimming, each task also resolves the components whose outgoing edges are all local to
    it, much like a partial aggregation. Coloring partitions the graph so that no cycle spans two
    partitions, and each partition's edges are then co-located.
    """
    results = []
    previous_count = float("inf")
    edges = derive_columns(edges, part="src")
    for iteration in count():
        label_expr = f"struct({iteration} AS attempt, {{}} AS by_color, label AS member) AS label".format
        trimmed_edges = semi_join(edges, edges.selectExpr("dst AS src"), ["src"])
        out_degrees = aggregate(edges, ["src"], exits="count(*)")
        with_degrees = join_key_attributes(
            join_key_attributes(trimmed_edges, out_degrees, ["src"]),
            out_degrees.toDF("dst", "dst_exits"),
            ["dst"],
        )
        partitioned = with_degrees.hint("rebalance", "part").sortWithinPartitions(
            "part", "src"
        )
        chunk_results = map_chunks(
            partitioned, _resolve_chunk_cycles, "src bigint, dst bigint, label bigint"
        )
        chunk_results, remaining_count = materialize_counting(
            chunk_results, "label IS NULL"
        )
        results.append(
            chunk_results.filter("label IS NOT NULL").selectExpr(
                "src AS node", label_expr("false")
            )
        )
        edges = chunk_results.filter("label IS NULL").selectExpr(
            "src", "dst", "src AS part"
        )
        if remaining_count > STALL_RATIO * previous_count:
            colored_edges, remaining_count = materialize_counting(
                _prune_edges_by_coloring(edges, iteration), "label != origin"
            )
            resolved_edges = colored_edges.filter("label = origin")
            results.append(
                resolved_edges.selectExpr("src AS node", label_expr("true")).distinct()
            )
            unresolved_edges = derive_columns(
                colored_edges.filter("label != origin"), part="xxhash64(label, origin)"
            )
            edges = unresolved_edges.select("src", "dst", "part")
        if not remaining_count:
            return union_by_name(*results)
        previous_count = remaining_count


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path starting at each ``node`` of a DAG.

    An edge to a node whose length is final becomes a lower bound on the length of its source. Each
    task resolves every level that it holds in full, so each iteration resolves at least one.
    """
    results, previous_count = [], float("inf")
    node_attributes = aggregate(edges, ["src"], exits="count(*)", bound="0L")
    while True:
        with_attributes = join_key_attributes(edges, node_attributes, ["src"])
        with_attributes = join_key_attributes(
            with_attributes,
            node_attributes.toDF("dst", "dst_exits", "dst_bound"),
            ["dst"],
        )
        partitioned = with_attributes.hint("rebalance", "src").sortWithinPartitions(
            "src"
        )
        chunk_results = map_chunks(
            partitioned,
            _compute_chunk_path_lengths,
            "src bigint, dst bigint, length bigint",
        )
        chunk_results, remaining_count = materialize_counting(
            chunk_results, "length IS NULL"
        )
        results.append(
            chunk_results.filter("length IS NOT NULL").selectExpr(
                "src AS node", "length"
            )
        )
        edges = chunk_results.filter("length IS NULL").select("src", "dst")
        node_attributes = aggregate(
            chunk_results, ["src"], exits="count(dst)", bound="max(length)"
        )
        if has_stalled := remaining_count > STALL_RATIO * previous_count:
            bounds = node_attributes.selectExpr("src AS node", "bound")
            results.append(_find_max_walks(edges, gain=1, bounds=bounds).drop("end"))
        if has_stalled or not remaining_count:
            return aggregate(union_by_name(*results), ["node"], length="max(length)")
        previous_count = remaining_count


def _prune_edges_by_coloring(edges: DataFrame, seed: int) -> DataFrame:
    """Color the nodes by random rank and keep only the edges that may lie on a cycle.

    All nodes of a strongly connected component share the same highest-ranked descendant, ``label``,
    and ancestor, ``origin``. If those are the same node, the edge is inside that node's component.
    """
    # The hash of a single bigint is a permutation, so no two nodes share a rank.
    ranked_edges = derive_columns(
        edges, a=f"xxhash64({seed}, src)", b=f"xxhash64({seed}, dst)"
    )
    forward, backward = run_concurrently(
        edges.sparkSession,
        lambda endpoint_cols: _find_max_walks(
            ranked_edges.select(*endpoint_cols).toDF("src", "dst"), gain=0
        ),
        [("a", "b"), ("b", "a")],
    )
    colors = forward.selectExpr("node", "end AS label").join(
        backward.selectExpr("node", "end AS origin"), "node"
    )
    colored_edges = join_key_attributes(
        ranked_edges, colors.withColumnRenamed("node", "a"), ["a"], "inner"
    )
    return join_key_attributes(
        colored_edges,
        colors.withColumnRenamed("node", "b"),
        ["b", "label", "origin"],
        "inner",
    )


def _find_max_walks(
    edges: DataFrame, gain: int, bounds: DataFrame | None = None
) -> DataFrame:
    """Return the maximum walk ``length`` per ``node``, or the maximum ``end`` if ``gain`` is 0.

    Each edge adds ``gain`` to a walk's length, so a nonzero gain requires an acyclic graph. If
    given, ``bounds`` must cover all nodes, and a walk's end node adds its ``bound``. Each iteration
    extends a node's walks through its edges and through the end of its best walk (path doubling).
    """
    if bounds is None:
        bounds = edges.selectExpr(
            "explode(array(src, dst)) AS node", "0L AS bound"
        ).distinct()
    initial_walk = "struct(bound AS length, 0L AS gained, node AS end) AS best"
    walks = bounds.selectExpr("node", initial_walk)
    previous_tables = []
    improved_expr = "max(best).{0} != max(held).{0}".format("length" if gain else "end")
    while True:
        links = union_by_name(
            edges.selectExpr("src", "dst AS node", f"{gain} AS gain"),
            walks.selectExpr("node AS src", "best.end AS node", "best.gained AS gain"),
        )
        extended_walks = join_key_attributes(
            links, walks, ["node"], "inner"
        ).selectExpr(
            "src AS node",
            "struct(gain + best.length AS length, gain + best.gained AS gained, best.end) AS best",
        )
        candidates = union_by_name(extended_walks, derive_columns(walks, held="best"))
        materialized, improved_count = materialize_counting(
            aggregate(candidates, ["node"], best="max(best)", improved=improved_expr),
            "improved",
        )
        release_tables(*previous_tables)
        walks = materialized.drop("improved")
        previous_tables = [materialized]
        if not improved_count:
            return walks.selectExpr("node", "best.length", "best.end")


def _resolve_chunk_cycles(edges: pa.Table) -> pa.RecordBatch:
    """Return a chunk's resolved cycle nodes, each with a ``label``, and its unresolved edges.

    A component is resolved if all its edges are in the chunk and all its successors are resolved.
    """
    adjacency = _build_adjacency_list(edges)
    out_degrees = _get_node_attribute(edges, "exits")
    resolved_nodes, rows = set(), []
    for component in _strongly_connected_components(adjacency):
        unresolved_edges = [
            (src, dst, None)
            for src in component
            for dst in adjacency[src]
            if dst not in resolved_nodes
        ]
        has_all_edges = all(
            len(adjacency[node]) == out_degrees[node] for node in component
        )
        if has_all_edges and {dst for _, dst, _ in unresolved_edges} <= set(component):
            resolved_nodes.update(component)
            rows += [
                (node, None, component[0]) for node in component if len(component) > 1
            ]
        else:
            rows += unresolved_edges
    return _to_record_batch(rows, "label")


def _compute_chunk_path_lengths(edges: pa.Table) -> pa.RecordBatch:
    """Return the longest known path ``length`` per node in a chunk, and the unresolved edges."""
    adjacency = _build_adjacency_list(edges)
    out_degrees = _get_node_attribute(edges, "exits")
    lengths = _get_node_attribute(edges, "bound")
    resolved_nodes, rows = set(), []
    for node in list(TopologicalSorter(adjacency).static_order()):
        candidate_lengths = [
            lengths[dst] + 1 for dst in adjacency[node] if dst in resolved_nodes
        ]
        lengths[node] = max([lengths[node], *candidate_lengths])
        rows += [
            (node, dst, None) for dst in adjacency[node] if dst not in resolved_nodes
        ]
        rows.append((node, None, lengths[node]))
        if len(candidate_lengths) == out_degrees[node]:
            resolved_nodes.add(node)
    return _to_record_batch(rows, "length")


def _build_adjacency_list(edges: pa.Table) -> defaultdict[int, list[int]]:
    adjacency = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        adjacency[src].append(dst)
    return adjacency


def _get_node_attribute(edges: pa.Table, attribute: str) -> dict[int, int]:
    """Map both endpoints of each edge to a numeric attribute, using 0 where it is missing."""
    nodes = edges["src"].to_pylist() + edges["dst"].to_pylist()
    values = (
        edges[attribute].to_pylist()
        + edges[f"dst_{attribute}"].fill_null(0).to_pylist()
    )
    return dict(zip(nodes, values))


def _to_record_batch(rows: list[tuple], result_col: str) -> pa.RecordBatch:
    row_type = pa.struct(dict.fromkeys(("src", "dst", result_col), pa.int64()))
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _strongly_connected_components(
    adjacency: defaultdict[int, list[int]],
) -> Iterator[list[int]]:
    """Yield strongly connected components in reverse topological order (Kosaraju's algorithm)."""
    predecessors = defaultdict(list)
    for src, successors in adjacency.items():
        for dst in successors:
            predecessors[dst].append(src)
    postorder, unassigned = [], set()
    stack = [(node, False) for node in predecessors]
    while stack:
        node, is_post_visit = stack.pop()
        if is_post_visit:
            postorder.append(node)
        elif node not in unassigned:
            unassigned.add(node)
            stack += [(node, True), *((src, False) for src in predecessors[node])]

    for root in (node for node in reversed(postorder) if node in unassigned):
        unassigned.remove(root)
        component = [root]
        for dst in (
            dst for node in component for dst in adjacency[node] if dst in unassigned
        ):
            unassigned.remove(dst)
            component.append(dst)
        yield component
