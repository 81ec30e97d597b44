"""Near-duplicate detection using 64-bit SimHash fingerprints."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfold.llm.corpus import (
    DOCUMENT_KEY,
    pack_documents,
    row_hash,
    select_texts,
    unpack_documents,
    join_document_results,
)
from fleetfold.llm.expressions import ascii_lower, let, split_words
from fleetfold.llm.gray_index import find_hamming_edges
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.components import connected_components
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize

ROWS_PER_SLICE = 256


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, split on whitespace, ASCII-lowercased and
    joined by spaces. Shorter texts form one shingle. Null or blank texts have none and hash to 0.
    """
    words_expr = ", ".join(
        f"get(_words, _start + {offset})" for offset in range(shingle_words)
    )
    last_start = f"greatest(size(_words) - {shingle_words}, 0)"
    starts_expr = f"if(size(_words) = 0, array(), sequence(0, {last_start}))"
    hashes_expr = let(
        "_words",
        split_words(ascii_lower("text")),
        f"transform({starts_expr}, _start -> xxhash64(concat_ws(' ', {words_expr})))",
    )
    df = select_texts(docs).selectExpr(*DOCUMENT_KEY, f"{hashes_expr} AS hashes")
    return df.mapInArrow(
        _fingerprint_batches, derive_columns(df.drop("hashes"), fingerprint="0L").schema
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            chunk = batch.slice(start, ROWS_PER_SLICE)
            fingerprints = _majority_bits(chunk["hashes"])
            yield chunk.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit values, return the bits set in more than half of them."""
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    sizes = hashes.value_lengths().to_numpy()
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    majority = np.empty((len(sizes), 8, 8), bool)
    for byte_index in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=len(sizes) * 256
        )
        majority[:, byte_index] = (
            2 * (counts.reshape(-1, 256) @ byte_to_bits) > sizes[:, None]
        )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **index_options: int
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before indexing. Null and blank texts form one group.
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df = materialize(compute_simhashes(docs, shingle_words))
    distinct_df = materialize(
        aggregate(fingerprints_df, ["fingerprint"], first_id="min(doc_id)")
    )
    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, **index_options
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "group")
    distinct_df = derive_columns(
        join_key_attributes(distinct_df, components_df, ["fingerprint"]),
        group="coalesce(group, fingerprint)",
    )
    groups_df = aggregate(distinct_df, ["group"], component_id="min(first_id)")
    return join_key_attributes(
        fingerprints_df,
        join_key_attributes(distinct_df.drop("first_id"), groups_df, ["group"]),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``.

    Null ids sort last and ties are broken by row hash. Exact duplicates collapse to a single row.
    """
    members_df = simhash_groups(docs, shingle_words, max_distance)
    candidates_df = members_df.filter("doc_id <=> component_id")
    counts_df = aggregate(candidates_df, ["group", *DOCUMENT_KEY], rows="count(*)")
    canonical_keys_df = aggregate(
        counts_df, ["group"], keeper="min(struct(doc_id, text_key, rows))"
    )
    canonical_df = join_document_results(
        pack_documents(docs), materialize(canonical_keys_df.select("keeper.*")), "inner"
    )
    deduped_df = aggregate(
        canonical_df.filter("rows > 1"),
        DOCUMENT_KEY,
        document=f"min_by(document, {row_hash(canonical_df)})",
    )
    return union_by_name(
        unpack_documents(canonical_df.filter("rows = 1")), unpack_documents(deduped_df)
    )
