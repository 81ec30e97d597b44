"""Latent semantic analysis of passages, using a randomized SVD with matrix products on Spark."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fleetfold.functions.sql import literal
from fleetfold.llm.passages import (
    N_TERMS,
    Passages,
    split_terms_into_passages,
    hash_words,
    split_batches,
    compute_tf_idf_norms,
)
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name

OVERSAMPLING = 8
# Approximate size in bytes of the packed terms processed per batch.
TERM_BYTES_PER_BATCH = 2**18
# Number of vectors gathered and summed at a time, chosen to fit in the CPU cache.
VECTORS_PER_BATCH = 2**9
# Each task's partial product is split into this many row bands, which are summed in parallel.
N_BANDS = 128
_TERM_DTYPE = np.dtype("<u2")
_BAND_SCHEMA = "band long, sums binary"

# Computes A.T @ A @ X for a subset of matrix rows A and a dense factor X.
GramProduct = Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray]


class LatentSpace(NamedTuple):
    """Each term's ``idf`` and its IDF-weighted coordinates along the leading singular vectors."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalized TF-IDF vector into the latent space."""
        vectors = _sum_term_vectors(passages, self.term_vectors)
        return vectors / compute_tf_idf_norms(passages.terms(), self.idf)[:, None]


def build_term_rows(texts: DataFrame) -> DataFrame:
    """Encode each non-null ``text`` as ``terms``: its term ids in word order, two bytes each."""
    return texts.select("text").mapInArrow(_pack_terms, "terms binary")


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    counts: np.ndarray,
    stride: int,
    rank: int,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space for comparing the passages of two ``build_term_rows`` outputs.

    ``counts`` comes from ``count_passages_per_term`` on the corpus. The SVD uses every passage and
    weights both tables equally, so that the much smaller query set gets components of its own.
    """
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    passage_counts = int(counts[0]), int(count_passages_per_term(queries, stride)[0])
    weighted = (
        derive_columns(df, weight=f"float({literal(1 / max(n_passages, 1))})")
        for df, n_passages in zip((corpus, queries), passage_counts)
    )
    matrix = union_by_name(*weighted)
    shape = (sum(passage_counts), N_TERMS)
    product = partial(_tf_idf_product, idf=idf, stride=stride)
    basis = compute_right_singular_vectors(
        matrix, shape, rank, seed=seed, product=product
    )
    return LatentSpace(idf, basis * idf[:, None])


def compute_right_singular_vectors(
    matrix: DataFrame,
    shape: tuple[int, int],
    rank: int,
    n_power_iterations: int = 1,
    seed: int = 0,
    product: GramProduct | None = None,
) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors of a sparse matrix, as columns.

    Rows need ``columns`` and ``values`` fields, unless a custom ``product`` reads another schema.
    The matrix stays on the executors and is scanned once per iteration. Only thin factors are
    transferred, and their size is independent of the row count (Halko et al., "Finding structure
    with randomness").
    """
    multiply = partial(_compute_gram_product, matrix, product or _sparse_product)
    width = min(rank, *shape) + OVERSAMPLING
    basis = np.random.default_rng(seed).standard_normal((shape[1], width), np.float32)
    for _ in range(n_power_iterations):
        basis = multiply(basis)
        basis = _whiten(basis, basis)
    # Equivalent to A.T @ Q for an orthonormal left factor Q, which is never materialized.
    basis = _whiten(multiply(basis), basis)
    return _whiten(basis, basis)[:, :rank]


def _whiten(factor: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whiten ``factor`` by the symmetric matrix ``other.T @ factor``, leading components first."""
    # Decomposing this small product avoids making full copies of the tall factors.
    chunks = zip(np.array_split(other, 16), np.array_split(factor, 16))
    eigvals, eigvecs = np.linalg.eigh(
        sum(left.T @ right.astype(float) for left, right in chunks)
    )
    leading = np.flatnonzero(eigvals > 1e-10 * eigvals.max(initial=0))[::-1]
    return factor @ (eigvecs[:, leading] / np.sqrt(eigvals[leading])).astype(np.float32)


def _compute_gram_product(
    matrix: DataFrame, product: GramProduct, dense: np.ndarray
) -> np.ndarray:
    """Apply ``product`` to each partition of the matrix and sum the results."""
    if not dense.size:
        return dense
    sc = matrix.sparkSession.sparkContext
    dense_broadcast = sc.broadcast(dense)
    parallelism = sc.defaultParallelism
    # Each task emits a full-size factor, so scale the task count with the cluster, not the matrix.
    compute_bands = partial(
        _compute_product_bands, product=product, dense=dense_broadcast
    )
    bands = matrix.coalesce(2 * parallelism).mapInArrow(compute_bands, _BAND_SCHEMA)
    summed = (
        bands.repartition(min(parallelism, N_BANDS), "band")
        .mapInArrow(_sum_bands, _BAND_SCHEMA)
        .toArrow()
    )
    dense_broadcast.destroy()
    result = np.zeros(dense.shape, np.float32)
    band_views = np.array_split(result.ravel(), N_BANDS)
    for band, sums in zip(summed["band"].to_pylist(), summed["sums"]):
        band_views[band][:] = np.frombuffer(sums.as_py(), "<f4")
    return result


def _compute_product_bands(
    batches: Iterator[pa.RecordBatch], product: GramProduct, dense: Broadcast
) -> Iterator[pa.RecordBatch]:
    bands = np.array_split(product(batches, dense.value).ravel(), N_BANDS)
    yield from (
        _serialize_band(number, sums) for number, sums in enumerate(bands) if sums.any()
    )


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for band, sums in zip(batch["band"].to_pylist(), batch["sums"]):
            totals[band] = totals.get(band, 0) + np.frombuffer(
                sums.as_py(), "<f4"
            ).astype(float)
    yield from map(_serialize_band, totals, totals.values())


def _serialize_band(number: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"band": [number], "sums": [sums.astype("<f4").tobytes()]})


def _sparse_product(batches: Iterator[pa.RecordBatch], dense: np.ndarray) -> np.ndarray:
    total = np.zeros(dense.shape)
    for batch in batches:
        rows = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("columns", "values")
            )
        )
        for columns, values in rows:
            np.add.at(total, columns, np.outer(values, values @ dense[columns]))
    return total


def _tf_idf_product(
    batches: Iterator[pa.RecordBatch], dense: np.ndarray, idf: np.ndarray, stride: int
) -> np.ndarray:
    """Compute the Gram product of a TF-IDF matrix with one row per passage.

    Each row is scaled so that its squared L2 norm equals the ``weight`` of its source text.
    """
    term_vectors = dense * idf[:, None]
    total = np.zeros_like(dense)
    for batch in split_batches(batches, "terms", TERM_BYTES_PER_BATCH):
        passages = _unpack_passages(batch, stride)
        weights = batch["weight"].to_numpy()[passages.text_no]
        vectors = _sum_term_vectors(passages, term_vectors)
        vectors *= (weights / compute_tf_idf_norms(passages.terms(), idf) ** 2)[:, None]
        _accumulate_term_vectors(total, passages, vectors)
    total *= idf[:, None]
    return total


def _sum_term_vectors(passages: Passages, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of the words in each passage."""
    sums = np.zeros((len(passages.blocks), term_vectors.shape[1]), np.float32)
    for start in range(0, len(sums), VECTORS_PER_BATCH):
        batch_sums = sums[start : start + VECTORS_PER_BATCH]
        for terms in passages.blocks[start : start + VECTORS_PER_BATCH].T:
            batch_sums += term_vectors.take(terms, axis=0)
    return (sums[:-1] + sums[1:]).take(passages.first_block, axis=0)


def _accumulate_term_vectors(
    total: np.ndarray, passages: Passages, vectors: np.ndarray
) -> None:
    """Scatter-add each passage's vector into its terms' rows of ``total``, once per occurrence."""
    block_vectors = np.zeros((len(passages.blocks), vectors.shape[1]), np.float32)
    block_vectors[passages.first_block] = vectors
    block_vectors[1:] += block_vectors[:-1]
    terms = passages.blocks.ravel()
    stride = passages.blocks.shape[1]
    block_ids = np.argsort(terms.astype(_TERM_DTYPE), kind="stable") // stride
    frequencies = np.bincount(terms)
    offsets = np.cumsum(frequencies) - frequencies
    present_terms = np.flatnonzero(frequencies[1:]) + 1
    frequencies = frequencies[present_terms]
    # Group terms by frequency into an index matrix whose rows hold one occurrence of each term.
    for count in np.unique(frequencies):
        term_ids = present_terms[frequencies == count]
        index_matrix = block_ids[offsets[term_ids] + np.arange(count)[:, None]]
        sums = total.take(term_ids, 0)
        batch_size = max(2 * VECTORS_PER_BATCH // len(term_ids), 1)
        for start in range(0, count, batch_size):
            batch_vectors = block_vectors.take(
                index_matrix[start : start + batch_size], axis=0
            )
            sums += (
                batch_vectors.sum(axis=0)
                if len(batch_vectors) > 1
                else batch_vectors[0]
            )
        total[term_ids] = sums


def count_passages_per_term(corpus: DataFrame, stride: int) -> np.ndarray:
    """Count the passages containing each term, given the output of ``build_term_rows``.

    Index 0 holds the total number of passages.
    """
    partial_counts = corpus.mapInArrow(
        partial(_count_terms_in_batches, stride=stride), "term long, passages long"
    )
    totals = aggregate(partial_counts, ["term"], passages="sum(passages)").toArrow()
    counts = np.zeros(N_TERMS)
    counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    return counts


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_TERMS, np.int64)
    for batch in split_batches(batches, "terms", TERM_BYTES_PER_BATCH):
        terms = _unpack_passages(batch, stride).terms()
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        counts[1:] += np.bincount(terms.ravel(), minlength=N_TERMS)[1:]
        counts[0] += len(terms)
    yield pa.record_batch(
        {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}
    )


def _pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = hash_words(batch["text"])
        terms_per_text = np.split(words.terms().astype(_TERM_DTYPE), words.bounds[1:-1])
        yield pa.record_batch({"terms": [terms.tobytes() for terms in terms_per_text]})


def _unpack_passages(batch: pa.RecordBatch, stride: int) -> Passages:
    packed_terms = batch["terms"].to_pylist()
    offsets = np.cumsum([0, *map(len, packed_terms)]) // _TERM_DTYPE.itemsize
    return split_terms_into_passages(
        np.frombuffer(b"".join(packed_terms), _TERM_DTYPE), offsets, stride
    )
