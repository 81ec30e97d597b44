"""Connected components, computed by iterative graph contraction until no edges remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.tasks import map_chunks, register_pickle_by_value
from fleetfold.workspace import materialize, materialize_counting

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``.

    In each iteration, tasks first compute local components per chunk of edges, much like a partial
    aggregation. A shuffle then links the components that share a node, and those links form the
    next, smaller graph. A component's representative is its lowest-ranked node. Ranks are
    re-randomized in every iteration, so even a long chain shrinks by a constant factor each time.
    A high-degree node contributes only one row per chunk to the shuffle.
    """
    schema = "node {0}, leader {0}".format(edges.dtypes[0][1])
    levels, has_shared_nodes = [], True
    while has_shared_nodes:
        rank_expr = f"xxhash64({len(levels)}, {{}})".format
        ranked_edges = derive_columns(
            edges.toDF("a", "b"), a_rank=rank_expr("a"), b_rank=rank_expr("b")
        )
        local_components = materialize(
            map_chunks(ranked_edges, _label_chunk_components, schema)
        )
        parents = aggregate(
            local_components,
            ["node"],
            component=f"min_by(leader, {rank_expr('leader')})",
            shared="min(leader) != max(leader)",
        )
        parents, has_shared_nodes = materialize_counting(parents, "shared")
        levels.append(parents.drop("shared"))
        links = join_key_attributes(
            local_components, parents.filter("shared"), ["node"], "inner"
        )
        edges = (
            links.filter("leader != component").select("leader", "component").distinct()
        )

    labels = levels.pop()
    for parents in reversed(levels):
        relabelled = join_key_attributes(
            parents, labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            relabelled.selectExpr("node", "nvl(final, component) AS component")
        )
    return labels


def _label_chunk_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    leader = find_component_roots(
        *np.argsort(rank_order)[codes].reshape(2, -1), np.arange(len(rank_order))
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "leader": nodes.take(leader)})


def find_component_roots(
    a: np.ndarray, b: np.ndarray, leader: np.ndarray
) -> np.ndarray:
    """Merge the components in ``leader`` along edges a-b and map each node to its lowest member."""
    leader = leader.copy()
    while ((a := leader[a]) != (b := leader[b])).any():
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(leader, grandparent := leader[leader]):
            leader = grandparent
    return leader
