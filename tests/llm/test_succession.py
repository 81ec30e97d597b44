from collections import Counter

from xxhash import xxh64

from fleetfold.llm.corpus import read_table
from fleetfold.llm.succession import pair_with_next
from tests.llm.support import read_documents


def test_pairs_each_row_with_next_in_sort_order(spark, any_corpus):
    def sort_key(doc):
        text_hash = int.from_bytes(xxh64(doc[1].encode(), 42).digest(), signed=True)
        return doc[0] is not None, doc[0], text_hash

    docs = [(row["doc_id"], row["text"] or "") for row in read_documents(any_corpus)]
    docs.sort(key=sort_key)
    rows = pair_with_next(read_table(spark, any_corpus, "documents")).collect()
    pairs = Counter(
        ((row.doc_id, row.text), (row.next_doc_id, row.next_text)) for row in rows
    )
    assert pairs == Counter(zip(docs, docs[1:] + docs[:1]))
    sketches = {row.text: row.sketch for row in rows}
    assert all(row.next_sketch == sketches[row.next_text] for row in rows)


def test_skewed_doc_id_is_spread_across_partitions(spark):
    docs = spark.range(6_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "string(id) AS text"
    )
    rows = (
        pair_with_next(docs)
        .selectExpr("next_text", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.next_text for row in rows}) == len(rows) == 6_000
    assert max(Counter(row.task for row in rows).values()) < 1_500
