import random
from collections import defaultdict
from graphlib import TopologicalSorter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetfold.operators import components, dependencies, reach
from fleetfold.operators.similarity import one_edit_pairs
from fleetfold.operators.tasks import CHUNK_ROWS_SETTING
from fleetfold.plans.matching import resolve_server_identities
from tests.support import assert_rows, estate, make_df


@pytest.fixture(scope="module")
def scattered_spark(spark):
    """Return a session with ten-edge chunks, so graphs are solved by shuffles, not in one task."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, "10")
    return session


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per pass of a graph operator."""
    results = []
    for module in (components, dependencies, reach):

        def materialize_spy(*args, original=module.materialize_counting):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, "materialize_counting", materialize_spy)
    return results


@pytest.fixture
def batches(monkeypatch):
    """Record the final data type of the `seen` mask for each batch of reachability searches."""
    mask_types, original = [], reach._explore

    def explore_spy(*args):
        state_df, last_turn = original(*args)
        mask_types.append(dict(state_df.dtypes)["seen"])
        return state_df, last_turn

    monkeypatch.setattr(reach, "_explore", explore_spy)
    return mask_types


def make_edges_df(spark, edges):
    shuffled = random.Random(0).sample(sorted(edges), len(edges))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*shuffled))), ["src", "dst"])
    )


def chain(length):
    return set(pairwise(random.Random(length).sample(range(length), length)))


def make_random_graph(n_nodes, n_edges):
    rng = random.Random(n_edges)
    return {tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_edges)}


def make_layered_dag(depth):
    """Build a DAG with four nodes per layer, each depending on two nodes in the next layer."""
    rng = random.Random(depth)
    return {
        (node, (node // 4 + 1) * 4 + offset)
        for node in range(4 * depth)
        for offset in rng.sample(range(4), 2)
    }


def reference_distances(edges):
    """Compute hop counts from every node to each reachable node using breadth-first search."""
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    distances = {node: {node: 0} for edge in edges for node in edge}
    for start, hops in distances.items():
        queue = [start]
        for node in queue:
            unvisited = [dst for dst in successors[node] if dst not in hops]
            hops.update(dict.fromkeys(unvisited, hops[node] + 1))
            queue += unvisited
    return distances


def reference_cycles(edges):
    hops = reference_distances(edges)
    sccs = {frozenset(dst for dst in hops[src] if src in hops[dst]) for src in hops}
    return {scc for scc in sccs if len(scc) > 1}


def reference_path_lengths(edges):
    successors, lengths = defaultdict(set), {}
    for src, dst in edges:
        successors[src].add(dst)
    for node in list(TopologicalSorter(successors).static_order()):
        lengths[node] = max((lengths[dst] + 1 for dst in successors[node]), default=0)
    return lengths


def assert_reach(spark, edges):
    incoming = {999: {999: 0}} | reference_distances({(dst, src) for src, dst in edges})
    nodes_df = make_df(spark, "node bigint", *([node] for node in incoming))
    expected = [
        (node, len(hops) - 1, max(hops.values())) for node, hops in incoming.items()
    ]
    assert_rows(reach.reach_counts(nodes_df, make_edges_df(spark, edges)), *expected)


def groups(labeled_df):
    members = defaultdict(set)
    for node, label in labeled_df.collect():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_of_random_graph_with_hub(scattered_spark):
    edges = make_random_graph(400, 230) | {
        (1_000, leaf) for leaf in range(1_001, 1_150)
    }
    reachable = reference_distances(edges | {(dst, src) for src, dst in edges})
    actual_df = components.connected_components(make_edges_df(scattered_spark, edges))
    assert groups(actual_df) == set(map(frozenset, reachable.values()))


def test_connected_components_of_long_chain_converge_in_few_passes(
    scattered_spark, passes
):
    actual_df = components.connected_components(
        make_edges_df(scattered_spark, chain(500))
    )
    assert groups(actual_df) == {frozenset(range(500))}
    assert len(passes) <= 15


def test_cyclic_components_of_random_graph(scattered_spark):
    edges = make_random_graph(40, 50) | {
        (50, 51),
        (51, 50),
        (51, 52),
        (52, 53),
        (53, 52),
        (53, 1),
    }
    assert groups(
        dependencies.find_cyclic_components(make_edges_df(scattered_spark, edges))
    ) == reference_cycles(edges)


@given(
    st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=15, max_size=30)
)
def test_cyclic_components_of_small_graphs(spark, pairs):
    edges = {(src, dst) for src, dst in pairs if src != dst} | {(20, 21)}
    assert groups(
        dependencies.find_cyclic_components(make_edges_df(spark, edges))
    ) == reference_cycles(edges)


def test_long_cycle_is_one_component(spark):
    edges = set(pairwise(range(5_000))) | {(3_999, 1_000)}
    actual_df = dependencies.find_cyclic_components(make_edges_df(spark, edges))
    assert groups(actual_df) == {frozenset(range(1_000, 4_000))}


def test_cycle_spanning_multiple_chunks_takes_few_passes(scattered_spark, passes):
    edges = {(node, (node + 1) % 300) for node in range(300)}
    actual_df = dependencies.find_cyclic_components(
        make_edges_df(scattered_spark, edges)
    )
    assert groups(actual_df) == {frozenset(range(300))}
    assert len(passes) <= 50


@pytest.mark.parametrize(
    "edges",
    [
        chain(300),
        {tuple(sorted(edge)) for edge in make_random_graph(60, 200)},
        make_layered_dag(200),
    ],
    ids=["chain", "dense", "deep and branching"],
)
def test_longest_paths(spark, scattered_spark, passes, edges):
    lengths = reference_path_lengths(edges)
    assert_rows(
        dependencies.longest_paths(make_edges_df(spark, edges)), *lengths.items()
    )
    assert len(passes) == 1
    passes.clear()
    assert_rows(
        dependencies.longest_paths(make_edges_df(scattered_spark, edges)),
        *lengths.items(),
    )
    # The pass count is at most linear in graph depth, and logarithmic for the deep graphs here.
    depth = max(lengths.values())
    assert len(passes) <= 3 + (depth if depth < 100 else 1 + depth.bit_length())


def test_longest_paths_include_pruned_branches_after_pruning_stalls(scattered_spark):
    branches = {(node, 100 + node) for node in range(60, 64)} | {
        (161, 200),
        (200, 201),
        (201, 202),
    }
    edges = set(pairwise(range(64))) | branches
    actual_df = dependencies.longest_paths(make_edges_df(scattered_spark, edges))
    assert_rows(actual_df, *reference_path_lengths(edges).items())


@pytest.mark.parametrize(
    "edges",
    [
        chain(200),
        make_random_graph(150, 170)
        | {(0, n) if n % 2 else (n, 0) for n in range(1, 100)},
    ],
    ids=["chain", "hub"],
)
def test_reachability_takes_few_passes(spark, passes, edges):
    assert_reach(spark, edges)
    assert len(passes) <= 13


def test_materialized_state_is_bounded_for_highly_connected_graph(spark, monkeypatch):
    row_counts = []
    original = reach.materialize_counting

    def materialize_spy(*args):
        state_df, count = original(*args)
        row_counts.append(state_df.count())
        return state_df, count

    monkeypatch.setattr(reach, "materialize_counting", materialize_spy)
    monkeypatch.setattr(reach, "STATE_PER_GRAPH_ROW", 2)
    # Space the IDs 64 apart so that no two of the 60 nodes share a bit mask.
    edges = {(64 * src, 64 * dst) for src, dst in make_random_graph(60, 420)}
    assert_reach(spark, edges)
    assert max(row_counts) < 0.7 * 60 * 60


def test_doubling_highly_connected_graph_adds_few_passes(spark, passes):
    assert_reach(spark, make_random_graph(1_000, 3_000))
    baseline_passes = len(passes)
    passes.clear()
    assert_reach(spark, make_random_graph(2_000, 6_000))
    assert len(passes) <= baseline_passes + 3


def test_bitmaps_over_state_limit_are_deferred_to_later_batch(
    spark, batches, monkeypatch
):
    monkeypatch.setattr(reach, "STATE_PER_GRAPH_ROW", 1)
    # The source IDs span the boundary between two bitmaps, each on the sign bit of a 64-bit word.
    node_ids = [64 * (word + 492) + 63 for word in range(40)]
    assert_reach(
        spark,
        {(node_ids[src], node_ids[dst]) for src, dst in make_random_graph(40, 260)},
    )
    assert batches == ["binary", "binary", "bigint"]


def test_bigint_masks_over_state_limit_are_deferred_to_later_batch(spark, batches):
    # In a ring, each node is reached by one source at a time, so bitmaps would save nothing.
    assert_reach(spark, {(64 * node, 64 * ((node + 1) % 16)) for node in range(16)})
    assert batches == ["bigint", "bigint"]


def test_paths_that_bypass_hub_reduce_max_hops(spark):
    spokes = {(n, 0) for n in range(1, 8)} | {(0, n) for n in range(11, 18)}
    upstream_chain = {(20, 21), (21, 1)}
    bypasses = {(20, 11), (21, 12), (2, 30), (30, 31), (31, 32), (32, 13), (14, 20)}
    assert_reach(spark, spokes | upstream_chain | bypasses)


def test_pairs_connected_through_hub_are_counted_without_traversal(spark):
    n_per_side = 100_000
    nodes_df = spark.range(2 * n_per_side + 1)
    edges_df = nodes_df.filter("id > 0").selectExpr(
        "id * (id % 2) AS src", "id * (1 - id % 2) AS dst"
    )
    counts_df = (
        reach.reach_counts(nodes_df, edges_df).groupBy("reached_by", "max_hops").count()
    )
    assert_rows(
        counts_df,
        (0, 0, n_per_side),
        (n_per_side, 1, 1),
        (n_per_side + 1, 2, n_per_side),
    )


def test_identifier_links_rows_only_when_shared_by_at_most_twenty(spark):
    rows = [{"hostname": "twenty"}] * 20 + [{"hostname": "more"}] * 21
    rows += [{"hostname": "x", "serial_number": "twenty"}]
    machines_df = resolve_server_identities(estate(spark, inventory=rows))
    singletons = [(row_id, 1) for row_id in range(21, 43)]
    assert_rows(
        machines_df.select("machine_row", "record_count"), *[(1, 20)] * 20, *singletons
    )


def test_one_edit_pairs_returns_each_pair_exactly_once(spark):
    def generate_edit_variants(name):
        edits = product(range(len(name) + 1), ["", *"ab🔧"], (0, 1))
        return {
            name[:pos] + letter + name[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        }

    names = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab🔧", repeat=size)
    ]
    left = [*names[::2], "a" * 2_000]
    right = [*names[::3], "a" * 1_999 + "b"]
    pairs_df = one_edit_pairs(
        make_df(spark, "l string", *zip(left)), make_df(spark, "r string", *zip(right))
    )
    assert_rows(
        pairs_df,
        *((a, b) for a in left for b in (generate_edit_variants(a) - {a}) & set(right)),
    )


def test_transpositions_match_only_when_swaps_are_enabled(spark):
    left_df = make_df(spark, "l string", ["abcd"])
    right_df = make_df(spark, "r string", ["acbd"], ["bcda"])
    assert_rows(one_edit_pairs(left_df, right_df))
    assert_rows(one_edit_pairs(left_df, right_df, swaps=True), ("abcd", "acbd"))
