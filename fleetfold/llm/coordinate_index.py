"""Exact maximum inner product search over the integer vectors of a single task.

Implements LEMP with coordinate pruning (Teflioudi, Gemulla and Mykytiuk, 2015). Vectors with
similar norms share a bucket, within which a minimum score translates to a maximum angle. That
bounds each coordinate of the normalized vector to a range, which is looked up in a sorted list to
find the candidate rows.
"""

import math
from collections.abc import Sequence

import numpy as np

BUCKET_ROWS = 4096
# Once a bucket has this many rows, it ends where norms drop below this fraction of its largest.
LEAST_BUCKET_ROWS, LENGTH_SHARE = 64, 0.9
# Every bound is widened by this margin, which exceeds the possible rounding error.
PRUNING_TOLERANCE = 1e-6
# Maximum vector norm for which inner products still fit in 64 bits.
MAX_NORM = 2**31


def compute_row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    norms = np.linalg.norm(vectors.astype(float), axis=-1)
    if norms.max(initial=0) > MAX_NORM:
        raise ValueError(
            "A vector is too long for exact 64-bit scores; choose a smaller scale"
        )
    return norms


class Bucket:
    """``rows`` in descending norm order, with their unit vectors sorted along each coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.rows, self.vectors = rows, vectors
        self.longest = float(norms[0])
        self.shortest = float(norms[-1])
        unit_vectors = np.ascontiguousarray(
            vectors.T / np.maximum(norms, 1), np.float32
        )
        self.order = unit_vectors.argsort(axis=1).astype(np.uint16)
        self.values = np.take_along_axis(unit_vectors, self.order, axis=1)

    def feasible(
        self, query_norm: float, angles: dict[int, float], min_score: int
    ) -> np.ndarray:
        """Return a mask of rows that may reach ``min_score`` for a query's norm and axis angles."""
        norm_product = query_norm * (self.longest if min_score > 0 else self.shortest)
        max_angle = (
            math.acos(max(-1, min(min_score / norm_product, 1)) if norm_product else -1)
            + PRUNING_TOLERANCE
        )
        match_counts = np.zeros(len(self.rows), np.int32)
        for axis, angle in angles.items():
            low = math.cos(min(angle + max_angle, math.pi))
            high = math.cos(max(angle - max_angle, 0))
            start, end = self.values[axis].searchsorted(
                np.float32([low - PRUNING_TOLERANCE, high + PRUNING_TOLERANCE])
            )
            match_counts[self.order[axis, start:end]] += 1
        return match_counts == len(angles)


class TopKResults:
    """Running top-k ``rows`` scoring from ``floor`` to ``ceiling``; lower row indices win ties."""

    def __init__(self, floor: int, ceiling: int, size: int):
        self.floor = floor
        self.ceiling = ceiling
        self.size = size
        self.rows = self.scores = np.empty(0, np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top k. Once full, the lowest score becomes ``floor``."""
        in_range = np.flatnonzero((scores >= self.floor) & (scores <= self.ceiling))
        if len(in_range):
            rows = np.concatenate([self.rows, rows[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_indices = np.lexsort([rows, -scores])[: self.size]
            self.rows, self.scores = rows[top_indices], scores[top_indices]
            if len(top_indices) == self.size:
                self.floor = int(self.scores[-1])


class CoordinateIndex:
    """An index of vectors bucketed by norm, for queries up to a given norm.

    ``verified`` counts the inner products actually computed after pruning.
    """

    def __init__(self, vectors: np.ndarray, max_query_norm: float):
        norms = compute_row_norms(vectors)
        order = np.argsort(-norms, kind="stable")
        # Use the fastest dtype that represents every partial sum exactly.
        max_score = max_query_norm * norms.max(initial=0) * (1 + PRUNING_TOLERANCE)
        self.dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else np.int64
        )
        self.buckets, self.verified = [], 0
        while len(order):
            has_similar_norm = (
                norms[order[:BUCKET_ROWS]] >= LENGTH_SHARE * norms[order[0]]
            )
            rows, order = np.split(
                order, [max(has_similar_norm.sum(), LEAST_BUCKET_ROWS)]
            )
            self.buckets.append(
                Bucket(rows, vectors[rows].astype(self.dtype), norms[rows])
            )

    def search(
        self,
        query: np.ndarray,
        is_eligible: np.ndarray,
        results: Sequence[TopKResults],
        n_focus: int,
    ) -> None:
        """Fill ``results`` with the highest-scoring eligible rows.

        Pruning uses the ``n_focus`` query coordinates with the largest magnitude.
        """
        query_norm = float(compute_row_norms(query))
        typed_query = query.astype(self.dtype)
        cosines = (query / max(query_norm, 1)).clip(-1, 1)
        angles = {
            axis: math.acos(cosines[axis])
            for axis in np.argsort(-abs(cosines))[:n_focus]
        }
        for bucket in self.buckets:
            upper_bound = query_norm * bucket.longest * (1 + PRUNING_TOLERANCE)
            results = [
                top_k
                for top_k in results
                if top_k.floor <= min(top_k.ceiling, upper_bound)
            ]
            if not results:
                return
            is_feasible = bucket.feasible(
                query_norm, angles, min(top_k.floor for top_k in results)
            )
            candidates = np.flatnonzero(is_feasible & is_eligible[bucket.rows])
            scores = (bucket.vectors.take(candidates, axis=0) @ typed_query).astype(
                np.int64
            )
            self.verified += len(candidates)
            rows = bucket.rows[candidates]
            for top_k in results:
                top_k.offer(rows, scores)
