"""Mine hard negatives: rows with a different label that score almost as high as a positive.

Rows are hash-partitioned into shards and anchors into blocks, both of bounded size. Each task
indexes one shard and queries it with one block, and only the top-k rows per search are merged. The
result is exact, nothing is broadcast, and neither a frequent label nor a heavily duplicated vector
causes task skew.
"""

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from fleetfold.llm.coordinate_index import (
    CoordinateIndex,
    TopKResults,
    compute_row_norms,
)
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, require_columns
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.skew import shuffle_partitions
from fleetfold.workspace import materialize

ROW_KEY = ("vec_id", "row_key")
MAX_SCORE = 2**63 - 1


class MiningConfig(NamedTuple):
    """Selection and partitioning settings for hard negative mining.

    Each anchor gets up to ``positives`` positives, each with up to ``negatives`` negatives scoring
    between ``min_percent`` and ``max_percent`` of the positive's score. Lower-scoring rows add
    little training signal, and higher-scoring ones are likely mislabelled. Vector components are
    multiplied by ``scale`` and rounded down, so scores are exact.

    The remaining settings only affect performance: the number of anchor coordinates used for
    pruning, and the approximate number of rows and anchors per task.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    focus_coordinates: int = 3
    shard_rows: int = 2**16
    block_anchors: int = 2**14


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: str, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows of ``vec_id``, ``embedding``, ``label``.

    Anchors are the rows matching the SQL condition ``is_anchor``. Their positives are other ids
    with the same label. Positives and negatives are ranked by descending inner product, with ties
    broken by id.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Duplicate
    rows count once, while distinct rows sharing an id count separately. Short or empty vectors are
    zero-padded. Other columns are ignored, and the result is empty if there are no anchors.
    """
    quantized = materialize(_quantize_embeddings(embeddings, is_anchor, config.scale))
    n_rows, n_anchors = quantized.selectExpr("count(*)", "count_if(is_anchor)").first()
    n_blocks = n_anchors // config.block_anchors + 1
    n_cores = quantized.sparkSession.sparkContext.defaultParallelism
    grid = _TileGrid(
        quantized,
        max(n_rows // config.shard_rows + 1, n_cores // n_blocks),
        n_blocks,
        config,
    )

    anchors = quantized.filter("is_anchor")
    unbounded = (
        f"struct(vec_id, row_key, -{MAX_SCORE}L AS floor, {MAX_SCORE}L AS ceiling)"
    )
    positives = grid.best(
        derive_columns(anchors, searches=f"array({unbounded})"), same_label=True
    )

    percent_of_score = "CAST(score AS DECIMAL(19, 0)) * {} / 100".format
    score_range = f"""struct(vec_id, row_key, rank, found_id, score,
                      bigint(ceil({percent_of_score(config.min_percent)})) AS floor,
                      bigint(floor({percent_of_score(config.max_percent)})) AS ceiling)"""
    score_ranges = aggregate(
        positives.select("search.*", "*"),
        ROW_KEY,
        searches=f"collect_list({score_range})",
    )
    return grid.best(
        join_key_attributes(anchors, score_ranges, ROW_KEY, "inner"), same_label=False
    ).selectExpr(
        "search.vec_id AS anchor_id",
        "search.found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "search.score AS positive_score",
        "score AS negative_score",
        "search.rank AS positive_rank",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: str, scale: int
) -> DataFrame:
    require_columns(embeddings, ["vec_id", "embedding", "label"], "the embeddings")
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = "forall(embedding, _part -> abs(_part) < double('inf'))"
    df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "xxhash64(label) AS label",
        f"transform(embedding, _part -> floor({scale} * double(_part))) AS vector",
        f"({is_anchor}) IS TRUE AS is_anchor",
    )
    df = aggregate(df, ["vec_id", "label", "vector"], is_anchor="any(is_anchor)")
    return derive_columns(df, row_key="xxhash64(vec_id, label, vector)")


class _TileGrid(NamedTuple):
    """A search grid with one tile per (row shard, anchor block) pair."""

    rows: DataFrame
    n_shards: int
    n_blocks: int
    mining: MiningConfig

    def best(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return the ``rank``, id and score of the top-k rows for each entry in ``searches``."""
        top_k = self.mining.positives if same_label else self.mining.negatives
        shards = self._tiled(self.rows, "shard", "block")
        blocks = self._tiled(anchors, "block", "shard")
        schema = anchors.selectExpr(
            "searches[0] AS search", "0L AS found_id", "0L AS score"
        ).schema
        n_focus = self.mining.focus_coordinates
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_tile(shard, block, same_label, top_k, n_focus),
            schema,
        )
        rank = "row_number() OVER (PARTITION BY search ORDER BY score DESC, found_id)"
        return derive_columns(candidates, rank=rank).filter(f"rank <= {top_k}")

    def _tiled(self, df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        counts = {"shard": self.n_shards, "block": self.n_blocks}
        # Both sides derive from one table, so re-alias the columns to avoid ambiguous references.
        replicated = df.toDF(*df.columns).selectExpr(
            "*",
            f"int(pmod(row_key, {counts[hash_col]})) AS {hash_col}",
            f"explode(sequence(0, {counts[replica_col] - 1})) AS {replica_col}",
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce these partitions.
        repartitioned = replicated.repartition(
            shuffle_partitions(df.sparkSession), *counts
        )
        return repartitioned.groupBy(*counts)


def _search_tile(
    shard: pa.Table, anchors: pa.Table, same_label: bool, top_k: int, n_focus: int
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].to_numpy()
    vectors, queries = np.split(
        _to_padded_matrix(shard["vector"], anchors["vector"]), [len(shard)]
    )
    index = CoordinateIndex(vectors, compute_row_norms(queries).max(initial=0))

    searches = pc.list_flatten(anchors["searches"])
    results = [
        TopKResults(search["floor"], search["ceiling"], top_k)
        for search in searches.to_pylist()
    ]
    results_iter = iter(results)
    counts = pc.list_value_length(anchors["searches"])
    anchor_cols = (
        column.to_pylist() for column in (anchors["vec_id"], anchors["label"], counts)
    )
    for query, vec_id, label, n_searches in zip(queries, *anchor_cols):
        is_eligible = (
            (labels == label) & (ids != vec_id) if same_label else labels != label
        )
        index.search(query, is_eligible, [*islice(results_iter, n_searches)], n_focus)

    empty = np.empty(0, np.int64)
    search_indices = np.repeat(
        np.arange(len(results)), [len(result.rows) for result in results]
    )
    return pa.table(
        {
            "search": searches.take(search_indices),
            "found_id": ids[
                np.concatenate([empty, *(result.rows for result in results)])
            ],
            "score": np.concatenate([empty, *(result.scores for result in results)]),
        }
    )


def _to_padded_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors from the given columns as rows of a zero-padded matrix."""
    lengths = np.concatenate(
        [pc.list_value_length(column).to_numpy() for column in columns]
    )
    has_value = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = np.concatenate(
        [pc.list_flatten(column).to_numpy() for column in columns]
    )
    return matrix
