import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetfold.llm import jobs
from fleetfold.llm.gray_index import find_hamming_edges
from fleetfold.llm.simhash import drop_near_duplicates
from tests.llm.support import documents, generate_text, read_documents
from tests.support import assert_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(codes, distance):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_components(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def clustered_codes():
    """Generate chains of nearby codes, a dense Hamming ball, and many codes that share 48 bits."""
    rng = random.Random(0)

    def flip_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        codes.append(flip_bits(rng.choice(codes), rng.randint(1, 6)))
    codes += [flip_bits(codes[5], 2) for _ in range(150)]
    codes += [codes[6] ^ rng.getrandbits(16) << 20 for _ in range(100)]
    return np.array(sorted(set(codes)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "distance, page_codes, fanout", [(3, 8192, 32), (3, 13, 8), (5, 100, 7)]
)
def test_index_components_match_brute_force(spark, distance, page_codes, fanout):
    codes = clustered_codes()
    codes_df = spark.createDataFrame(pa.table({"code": codes}))
    edges = find_hamming_edges(codes_df, distance, page_codes, fanout).collect()
    assert reference_components(codes, edges) == reference_components(
        codes, brute_force_near_pairs(codes, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    edges = find_hamming_edges(spark.range(4096), 3).collect()
    assert len(edges) <= 6 * 4096
    assert len(set(reference_components(range(4096), edges).values())) == 1


def test_near_duplicate_groups_match_brute_force(spark, any_corpus):
    rows = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read_documents(any_corpus)
    ]
    codes = {code for _, code in rows}
    groups = reference_components(codes, brute_force_near_pairs(codes, 3))
    ids = defaultdict(set)
    for doc_id, code in rows:
        ids[groups[code]] |= {doc_id} - {None}
    expected = [
        (doc, f"{code:016x}", min(ids[groups[code]], default=None))
        for doc, code in rows
    ]
    assert_rows(jobs.near_copy_groups(spark, any_corpus), *expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    page = generate_text(1, 3_000)
    other = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (None, page),
        (7, page.upper()),
        (4, f"{page} more"),
        (4, other),
        (4, other),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (9, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows(
        deduplicated_df, (4, f"{page} more"), (4, other), (None, null_id_text), (8, " ")
    )
