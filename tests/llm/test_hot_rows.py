from collections import Counter

import pytest

from fleetfold.llm import corpus
from fleetfold.llm.licenses import scan_licenses
from fleetfold.llm.likelihood import score_likelihood
from tests.llm.test_likelihood import TINY_VOCABULARY
from tests.support import make_df


@pytest.fixture(autouse=True)
def short_runs(monkeypatch):
    monkeypatch.setattr(corpus, "COPIES_AT_ONCE", 10)


def test_copy_numbers_are_contiguous_across_batches(spark):
    counts = [0, 1, 9, 10, 11, 20, 35]
    df = make_df(spark, "doc_id long, copies long", *enumerate(counts), (None, None))
    repeated_df = corpus.repeat_rows_distributed(df, "copies", ["doc_id"])
    expected = [
        (n, count, copy_no)
        for n, count in enumerate(counts)
        for copy_no in range(count)
    ]
    assert sorted(repeated_df.collect()) == expected


@pytest.mark.parametrize(
    "operator",
    [scan_licenses, lambda docs: score_likelihood(docs, TINY_VOCABULARY)],
    ids=["licenses", "likelihood"],
)
def test_duplicate_rows_are_distributed_across_partitions(spark, operator):
    docs = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'MIT license' AS text"
    )
    rows = operator(docs).selectExpr("doc_id", "spark_partition_id() AS task").collect()
    copies_per_partition = Counter(row.task for row in rows if row.doc_id == 0)
    assert len(rows) == 3_000 and copies_per_partition.total() == 1_000
    assert max(copies_per_partition.values()) < 300
