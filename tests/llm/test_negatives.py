import math
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetfold.llm import jobs
from fleetfold.llm.coordinate_index import (
    CoordinateIndex,
    TopKResults,
    compute_row_norms,
)
from fleetfold.llm.negatives import MAX_SCORE, MiningConfig, mine_hard_negatives
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def brute_force_negatives(records, is_anchor, config=MiningConfig()):
    """Compute the expected triplets by scoring every row against every anchor."""
    rows = {
        (vec_id, label, tuple(math.floor(config.scale * value) for value in embedding))
        for vec_id, embedding, label in records
        if None not in (vec_id, embedding, label)
        if all(value is not None and math.isfinite(value) for value in embedding)
    }
    triplets = []
    for anchor, anchor_label, query in (row for row in rows if is_anchor(row[0])):
        ranked = sorted(
            (-sum(map(mul, query, vector)), n, label) for n, label, vector in rows
        )
        positives = [
            (n, -score)
            for score, n, label in ranked
            if label == anchor_label and n != anchor
        ]
        negatives = [(n, -score) for score, n, label in ranked if label != anchor_label]
        for positive_rank, (positive, positive_score) in enumerate(
            positives[: config.positives], 1
        ):
            lower, upper = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            candidates = [
                (n, score) for n, score in negatives if lower <= 100 * score <= upper
            ]
            for rank, (negative, score) in enumerate(candidates[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        positive_score,
                        score,
                        positive_rank,
                    )
                )
    return triplets


def embeddings(spark, records):
    rows = [dict(zip(EMBEDDINGS_SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, EMBEDDINGS_SCHEMA))


def test_sample_negatives_match_brute_force(spark, sample_dir):
    records = zip(
        *pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict().values()
    )
    expected = brute_force_negatives(records, lambda vec_id: vec_id % 100 == 0)
    assert expected
    assert_rows(jobs.hard_negatives(spark, sample_dir), *expected)


def test_handles_edge_cases_and_ties_across_small_tiles(spark):
    rng = np.random.default_rng(0)
    records = [
        (n, (rng.integers(-3, 4, 3) / 4).tolist(), n % 3) for n in range(-20, 200)
    ]
    records += [(n, [0.5, 0.25, 0], n % 2) for n in range(200, 300)]
    records += [
        *records[20:22] * 2,
        (10, [1, 1, 1], 2),
        (None, [9, 9, 9], 0),
        (300, None, 0),
        (310, [9, None, 9], 0),
        (311, [9, math.nan, 9], 1),
        (312, [9, -math.inf, 9], 2),
        (320, [9, 9, 9], None),
        (330, [0, 0, 0], 1),
        (340, [], 1),
        (350, [0.5, 0, 0.25, 64], 0),
        (360, [1, 1, 1], 7),
        (361, [-1, -1, -1], 7),
        (370, [1, 0, 0], 8),
    ]
    df = embeddings(spark, records).selectExpr(
        "*", "1 AS vector", "2 AS rank", "3 AS is_anchor"
    )
    config = MiningConfig(positives=3, negatives=4, shard_rows=70, block_anchors=10)
    expected = brute_force_negatives(records, lambda vec_id: vec_id % 10 == 0, config)
    anchors = {row[0] for row in expected}
    assert {330, 340, 350} <= anchors and not anchors & {300, 310, 320, 360, 370}
    assert_rows(mine_hard_negatives(df, "vec_id % 10 = 0", config), *expected)


@pytest.mark.parametrize("records", [[], [(1, [1.0], 0)], [(0, [], 0), (1, [], 0)]])
def test_input_without_triplets_returns_no_rows(spark, records):
    result = mine_hard_negatives(embeddings(spark, records), jobs.ANCHOR_CONDITION)
    assert result.collect() == []
    assert [dtype for _, dtype in result.dtypes[:6]] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 5, 40])
@pytest.mark.parametrize("size", [2, 300, 10**5, 10**7])
def test_pruned_search_is_exact_across_norms_and_score_ranges(dimensions, size):
    rng = np.random.default_rng(dimensions)
    scales = size * rng.lognormal(size=(1_500, 1)).clip(max=20)
    vectors = (rng.normal(size=(1_500, dimensions)) * scales).astype(np.int64)
    index = CoordinateIndex(vectors, compute_row_norms(vectors).max())
    is_eligible = rng.random(len(vectors)) < 0.8
    for query in vectors[np.argsort(scales[:, 0])[::-50]]:
        scores = vectors @ query
        score_ranges = [
            (-MAX_SCORE, MAX_SCORE),
            (0, 0),
            sorted(rng.choice(scores, 2).tolist()),
        ]
        for lower, upper in [
            *score_ranges,
            (int(scores.max()),) * 2,
            (int(scores.min()),) * 2,
        ]:
            index.search(query, is_eligible, [top_k := TopKResults(lower, upper, 7)], 3)
            candidates = np.flatnonzero(
                is_eligible & (scores >= lower) & (scores <= upper)
            )
            assert (
                top_k.rows.tolist()
                == sorted(candidates, key=lambda row: -scores[row])[:7]
            )
            assert top_k.scores.tolist() == scores[top_k.rows].tolist()


def test_coordinate_index_prunes_most_equal_norm_vectors():
    directions = np.random.default_rng(0).normal(size=(20_000, 6))
    vectors = (1_000 * directions / compute_row_norms(directions)[:, None]).astype(
        np.int64
    )
    index = CoordinateIndex(vectors, 1_000)
    for query in vectors[:20]:
        index.search(
            query, np.ones(len(vectors), bool), [TopKResults(900_000, MAX_SCORE, 10)], 3
        )
    assert 0 < index.verified < 0.05 * 20 * len(vectors)


def test_rejects_vectors_whose_scores_would_overflow():
    with pytest.raises(ValueError, match="smaller scale"):
        CoordinateIndex(np.array([[2**40]]), 1)
