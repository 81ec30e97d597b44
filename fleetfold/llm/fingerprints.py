"""Bottom-k sketches: compact fingerprints for estimating the overlap between texts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetfold.functions.sql import quoted
from fleetfold.llm.expressions import ascii_lower, let, split_words
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns

HASH_BITS = 48


@dataclass(frozen=True)
class BottomK:
    """SQL expression builder for sketches of the ``size`` smallest distinct shingle hashes.

    Hashes are sorted ascending. A shingle is ``shingle_words`` consecutive words, after whitespace
    tokenization and ASCII lowercasing. A shorter text is a single shingle, and a null or blank text
    has none. All estimates are exact for texts with fewer than ``size`` distinct shingles.
    Otherwise the standard error of the Jaccard similarity is at most ``0.5 / sqrt(size)``.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1 or self.part_shingles < 1:
            raise ValueError(
                "A sketch needs a size of 2 or more, and non-empty shingles and parts"
            )

    def of_text(self, text: str) -> str:
        """Compute the sketch of a text. Long texts are sketched in chunks and merged."""
        words = ", ".join(
            f"get(_words, _start + {offset})" for offset in range(self.shingle_words)
        )
        shingle_hash = f"shiftrightunsigned(xxhash64({words}), {64 - HASH_BITS})"
        last_start = f"greatest(size(_words) - {self.shingle_words}, 0)"
        chunk_starts = f"if(size(_words) = 0, array(), sequence(0, {last_start}, {self.part_shingles}))"
        shingle_starts = (
            f"sequence(_part, least(_part + {self.part_shingles - 1}, {last_start}))"
        )
        merged = self.merge(
            "_sketch", f"transform({shingle_starts}, _start -> {shingle_hash})"
        )
        return let(
            "_words",
            split_words(ascii_lower(f"coalesce({text}, '')")),
            f"aggregate({chunk_starts}, CAST(array() AS array<long>), (_sketch, _part) -> {merged})",
        )

    def merge(self, a: str, b: str) -> str:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return f"slice(sort_array(array_union({a}, {b})), 1, {self.size})"

    def distinct_count(self, sketch: str) -> str:
        """Estimate the number of distinct shingles."""
        return f"size({self._sample(sketch, sketch)}) * {2**HASH_BITS}D / {self._horizon(sketch)}"

    def resemblance(self, a: str, b: str) -> str:
        """Estimate the Jaccard similarity of two shingle sets, defined as 1 if both are empty."""
        intersection_size = f"size(array_intersect({self._sample(a, b)}, {b}))"
        union_size = f"size(array_union({self._sample(a, b)}, {self._sample(b, a)}))"
        return f"coalesce(try_divide({intersection_size}, {union_size}), 1)"

    def containment(self, query: str, reference: str) -> str:
        """Estimate the fraction of the query's shingles that also occur in the reference.

        The result is 1 if the query has no shingles, and null if it is too small relative to the
        reference for the sketches to give an estimate.
        """
        fraction = (
            f"try_divide(size(array_intersect(_sample, {reference})), size(_sample))"
        )
        return f"if(size({query}) = 0, 1, {let('_sample', self._sample(query, reference), fraction)})"

    def as_text(self, sketch: str) -> str:
        """Serialize a sketch as a lowercase hex string, with twelve digits per hash."""
        hex_hashes = (
            f"transform({sketch}, _hash -> lpad(hex(_hash), {HASH_BITS // 4}, '0'))"
        )
        return f"lower(array_join({hex_hashes}, ''))"

    def _horizon(self, sketch: str) -> str:
        """Return the threshold below which a sketch contains every shingle hash of its text."""
        return f"coalesce(get({sketch}, {self.size - 1}), {2**HASH_BITS}L)"

    def _sample(self, sketch: str, other: str) -> str:
        """Filter a sketch to hashes below both thresholds, where both sketches are complete."""
        threshold = f"least({self._horizon(sketch)}, {self._horizon(other)})"
        return let(
            "_horizon", threshold, f"filter({sketch}, _hash -> _hash < _horizon)"
        )


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Add each text's ``sketch`` and estimated distinct shingle count, ``n_shingles``.

    Identical texts get identical sketches. Null or blank text gets an empty sketch and a 0 count.
    """
    sketched = derive_columns(docs, sketch=sketcher.of_text("text"))
    return derive_columns(sketched, n_shingles=sketcher.distinct_count("sketch"))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Aggregate to one ``sketch`` and ``n_shingles`` per group, such as per book or per source.

    Null keys form a group, and duplicate sketches do not affect the result. Spark keeps only each
    group's smallest hashes within each task before the shuffle, so groups can be arbitrarily large.
    """
    group_key = f"struct({', '.join(map(quoted, keys))}) AS group"
    hashes = sketches.selectExpr(group_key, "explode_outer(sketch) AS hash").distinct()
    ranked = derive_columns(
        hashes, rank="row_number() OVER (PARTITION BY group ORDER BY hash NULLS LAST)"
    )
    bottom_k = ranked.filter(f"rank <= {sketcher.size}")
    merged = aggregate(bottom_k, ["group"], sketch="sort_array(collect_list(hash))")
    return derive_columns(
        merged.select("group.*", "sketch"), n_shingles=sketcher.distinct_count("sketch")
    )
