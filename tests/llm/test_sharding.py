import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fleetfold.llm import jobs, sharding
from fleetfold.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import read_documents
from tests.support import get_executed_plan


def assert_balanced_and_contiguous(rows, n_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    for shard in range(n_shards):
        assert sorted(slots.pop(shard, [])) == list(range(len(rows[shard::n_shards])))
    assert not slots


@pytest.mark.parametrize(
    "good, bad, draws", [(5, 7, 6), (3, 1, 3), (0, 4, 2), (4, 0, 2), (9, 9, 0)]
)
def test_samples_follow_hypergeometric_distribution(good, bad, draws):
    rng = random.Random(0)
    observed = Counter(
        sample_hypergeometric(good, bad, draws, rng) for _ in range(20_000)
    )
    for count in range(draws + 1):
        n_outcomes = math.comb(good, count) * math.comb(bad, draws - count)
        assert observed[count] / 20_000 == pytest.approx(
            n_outcomes / math.comb(good + bad, draws), abs=0.01
        )
        assert bool(observed.pop(count, 0)) == bool(n_outcomes)
    assert not observed


def test_communication_matrix_preserves_totals_for_billions_of_rows():
    blocks = [10**7, 0, 3 * 10**10 - 10**7]
    shards = [10**10] * 3
    matrix = list(communication_matrix(blocks, shards, random.Random(0)))
    assert [sum(row) for row in matrix] == blocks and list(
        map(sum, zip(*matrix))
    ) == shards
    assert matrix[0] == pytest.approx([10**7 / 3] * 3, rel=0.01)


def test_shuffle_is_uniform_and_independent_of_input_partitioning(spark):
    docs = spark.range(5_003).selectExpr("id AS doc_id", "'the same text' AS text")
    shuffled = shuffle_into_shards(docs, 4)
    rows = sorted(shuffled.collect())
    assert_balanced_and_contiguous(rows, 4)
    assert abs(statistics.correlation(range(5_003), [row.slot for row in rows])) < 0.05
    shard_pair_counts = Counter((a.shard, b.shard) for a, b in zip(rows, rows[1:]))
    assert all(240 < count < 390 for count in shard_pair_counts.values())
    assert sorted(shuffle_into_shards(docs.repartition(5), 4).collect()) == rows
    assert sorted(shuffle_into_shards(docs, 4, seed=1).collect()) != rows
    plan = get_executed_plan(shuffled)
    assert "Python" not in plan and "RDD" not in plan and "SinglePartition" not in plan


def test_duplicate_rows_are_sharded_independently(spark):
    docs = spark.range(4_000).selectExpr(
        "id DIV 2 AS doc_id", "'the same text' AS text"
    )
    rows = sorted(shuffle_into_shards(docs, 8).collect())
    assert_balanced_and_contiguous(rows, 8)
    same_shard_rate = statistics.mean(
        a.shard == b.shard for a, b in zip(rows[::2], rows[1::2])
    )
    assert same_shard_rate == pytest.approx(1 / 8, abs=0.03)


def test_heavily_duplicated_row_does_not_skew_block_sizes(spark, monkeypatch):
    max_block_sizes = []

    def communication_matrix_spy(block_sizes, *args):
        max_block_sizes.append(max(block_sizes))
        return communication_matrix(block_sizes, *args)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    ids = spark.range(6_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    docs = ids.selectExpr(
        "doc_id", "string(doc_id) AS text", "map('id', doc_id) AS tags"
    )
    rows = shuffle_into_shards(docs, 4).orderBy("shard", "slot").collect()
    assert max_block_sizes[0] < 2 * sharding.MIN_BLOCK_ROWS
    assert_balanced_and_contiguous(rows, 4)
    assert Counter(str(row[:3]) for row in rows) == Counter(
        str(row[:]) for row in docs.collect()
    )
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id is None)
    assert list(duplicates_per_shard.values()) == pytest.approx([500] * 4, abs=60)
    assert (
        shuffle_into_shards(docs.repartition(5), 4).orderBy("shard", "slot").collect()
        == rows
    )


def test_many_shards_are_written_in_slot_order(spark, tmp_path):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(shuffle_into_shards(docs, 23), f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_balanced_and_contiguous(rows, 23)
    assert sorted(row.doc_id for row in rows) == list(range(1_000))
    assert pq.read_table(tmp_path / "shards" / "shard=22")["slot"].to_pylist() == list(
        range(43)
    )


def test_shard_layout_covers_every_row(spark, any_corpus):
    rows = jobs.shard_layout(spark, any_corpus).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_documents(any_corpus)
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
