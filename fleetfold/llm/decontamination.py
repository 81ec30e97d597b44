"""Detect documents that quote or paraphrase benchmark items.

Every corpus passage is compared with the items by cosine similarity in a latent semantic space,
which ignores word order and tolerates word substitutions. Each candidate is then verified at the
word level, using its longest common subsequence with the item and whether it contains the answer.
Items too short to distinguish from chance matches this way are found by exact match, unless even
an exact match is likely to occur by chance.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fleetfold.llm.corpus import pack_documents, select_texts, unpack_documents
from fleetfold.llm.latent_space import (
    LatentSpace,
    fit_latent_space,
    count_passages_per_term,
    build_term_rows,
)
from fleetfold.llm.passages import (
    N_TERMS,
    Passages,
    HashedWords,
    split_into_passages,
    hash_words,
    split_batches,
    compute_tf_idf_norms,
)
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import union_by_name
from fleetfold.operators.joins import join_key_attributes
from fleetfold.workspace import materialize, release_tables

log = logging.getLogger(__name__)

# Number of cosine similarities and of full passage vectors that a task holds in memory at a time.
COSINES_AT_ONCE, PASSAGES_AT_ONCE = 2**17, 64
# N-grams are prefiltered on this many leading bits of their hash before the index lookup.
PREFILTER_BITS = 22

_ROLLING_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_MATCH_SCHEMA = pa.schema(
    {
        "text_key": pa.int64(),
        "item_key": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


class LeakSearchConfig(NamedTuple):
    """Configuration for a benchmark leak search.

    Passages have ``2 * stride`` words and become candidates when their similarity is at least
    ``min_cosine``. A candidate's overlap is its longest common word subsequence with the item, as a
    fraction of the item's length; long items are evaluated in passages of ``4 * stride`` words. A
    candidate is a leak if its overlap reaches ``min_overlap`` (``min_overlap_with_answer`` if it
    also contains the answer), or if it quotes ``quoted_words`` consecutive words.

    The more items share the latent space, the more passages are close to one by chance. A candidate
    must therefore also reach ``min_term_cosine`` in the full TF-IDF space, which is cheap to check.
    Both cosine thresholds are derived from the lower overlap threshold.

    An item without an answer uses its last ``answer_words`` words instead. At least ``min_words``
    words must match, since fewer can match by chance. A shorter item leaks if a text contains it
    as an exact phrase and also contains its answer, if any, outside that phrase. Such a match has
    cosine and overlap 1. If corpus word frequencies put the probability of such a match in a
    passage above ``max_chance``, the item is inconclusive: it flags no text, and
    ``untestable_items`` reports it.

    The latent space has ``rank`` dimensions and is fitted on every corpus and benchmark passage.
    Items are broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    """

    stride: int = 16
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    quoted_words: int = 20
    answer_words: int = 3
    min_words: int = 8
    max_chance: float = 1e-6
    rank: int = 96
    block_bytes: int = 2**24

    @property
    def edge_cosine(self) -> float:
        """Typical cosine of a passage at the leak threshold for an item twice its length."""
        return min(self.min_overlap, self.min_overlap_with_answer) / math.sqrt(2)

    @property
    def min_cosine(self) -> float:
        """Cosine threshold in the latent space, with a margin for projection loss."""
        return 0.6 * self.edge_cosine

    @property
    def min_term_cosine(self) -> float:
        """TF-IDF cosine threshold, with a margin for leaks that omit the item's rarest words."""
        return 0.45 * self.edge_cosine


class _ShortItemIndex(NamedTuple):
    """Short item indices by n-gram hash (``numbers``), with a hash prefilter (``sieve``)."""

    numbers: dict[int, list[int]]
    sieve: np.ndarray
    most_words: int


class _BenchmarkBlock(NamedTuple):
    """A block of items, with one row of ``probes``, ``terms`` and ``norms`` per item passage."""

    keys: np.ndarray
    words: HashedWords
    answers: HashedWords
    passages: Passages
    probes: np.ndarray
    terms: np.ndarray
    norms: np.ndarray
    short: _ShortItemIndex


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with one entry per leaked item.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Each leak holds the
    ``item_id``, the compared span from ``start_word`` to ``end_word``, and its ``cosine``,
    ``overlap`` and ``has_answer``. Case and punctuation are ignored.

    Null or empty texts and items never match, so an empty benchmark flags no rows. Identical texts
    get identical results, and duplicate items count once.
    """
    items = _prepare_benchmark_items(benchmark)
    matches = join_key_attributes(
        _find_matches(docs, items, search),
        items.select("item_key", "item_id"),
        ["item_key"],
    )
    leak_expr = f"struct(item_id, {', '.join(_MATCH_SCHEMA.names[2:])})"
    leaks = aggregate(
        matches, ["text_key"], leaks=f"sort_array(collect_set({leak_expr}))"
    )
    return unpack_documents(
        join_key_attributes(pack_documents(docs), materialize(leaks), ["text_key"]),
        {"contaminated": "leaks IS NOT NULL", "leaks": "coalesce(leaks, array())"},
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag. Rows with null or empty text are kept."""
    contaminated_keys = materialize(
        _find_matches(docs, _prepare_benchmark_items(benchmark), search)
        .select("text_key")
        .distinct()
    )
    return unpack_documents(
        join_key_attributes(
            pack_documents(docs), contaminated_keys, ["text_key"], "left_anti"
        )
    )


def untestable_items(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return short items too common to test, with their per-passage probability as ``chance``."""
    passage_counts = count_passages_per_term(
        build_term_rows(select_texts(docs)), search.stride
    )

    def filter_common_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_words(batch["text"])
            probabilities = _estimate_match_probabilities(
                words, hash_words(batch["answer"]), passage_counts, search
            )
            is_common = _is_short(words, search) & (probabilities > search.max_chance)
            yield batch.append_column("chance", pa.array(probabilities)).filter(
                is_common
            )

    items = _prepare_benchmark_items(benchmark).drop("item_key")
    return items.mapInArrow(
        filter_common_items, items.selectExpr("*", "0D AS chance").schema
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    answer_expr = (
        "coalesce(string(answer), '')" if "answer" in benchmark.columns else "''"
    )
    items = benchmark.selectExpr(
        "item_id", "coalesce(text, '') AS text", f"{answer_expr} AS answer"
    )
    return items.distinct().selectExpr("*", "xxhash64(*) AS item_key")


def _find_matches(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    texts = select_texts(docs).select("text_key", "text")
    corpus_terms = materialize(build_term_rows(texts))
    passage_counts = count_passages_per_term(corpus_terms, search.stride)
    space = fit_latent_space(
        corpus_terms, build_term_rows(items), passage_counts, search.stride, search.rank
    )
    release_tables(corpus_terms)
    total_bytes = (
        items.selectExpr("sum(octet_length(text) + octet_length(answer) + 8)").first()[
            0
        ]
        or 1
    )
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    block_matches = []
    for block_idx in range(n_blocks):
        block_items = items.where(f"pmod(item_key, {n_blocks}) = {block_idx}")
        block = _build_block(block_items, space, passage_counts, search)
        scan = partial(_scan_batches, space=space, block=block, search=search)
        block_matches.append(
            materialize(
                texts.mapInArrow(scan, from_arrow_schema(_MATCH_SCHEMA)).distinct()
            )
        )
    return union_by_name(*block_matches)


def _build_block(
    items: DataFrame,
    space: LatentSpace,
    passage_counts: np.ndarray,
    search: LeakSearchConfig,
) -> _BenchmarkBlock:
    table = items.toArrow()
    words, answers = (
        hash_words(table[name].combine_chunks()) for name in ("text", "answer")
    )
    passages = split_into_passages(words, 2 * search.stride)
    vectors = space.project(passages)
    # Projection loses part of a vector's norm. Rescale so that an exact copy still has cosine 1.
    probes = vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
    keys = table["item_key"].to_numpy()
    terms = passages.terms()
    is_short = _is_short(words, search)
    is_common = is_short & (
        _estimate_match_probabilities(words, answers, passage_counts, search)
        > search.max_chance
    )
    if is_common.any():
        log.warning(
            "%d items are too common to test; untestable_items lists them",
            is_common.sum(),
        )
    norms = compute_tf_idf_norms(terms, space.idf)
    short_item_index = _build_short_item_index(words, is_short & ~is_common)
    return _BenchmarkBlock(
        keys, words, answers, passages, probes, terms, norms, short_item_index
    )


def _is_short(items: HashedWords, search: LeakSearchConfig) -> np.ndarray:
    lengths = np.diff(items.bounds)
    return (lengths > 0) & (lengths < search.min_words)


def _estimate_match_probabilities(
    items: HashedWords,
    answers: HashedWords,
    passage_counts: np.ndarray,
    search: LeakSearchConfig,
) -> np.ndarray:
    """Estimate the probability that a passage contains each item and its answer, if any.

    Assumes that words occur independently.
    """
    passage_length = 2 * search.stride
    # Exclude the two passages covering a word's own occurrence, which say nothing about its
    # frequency elsewhere.
    term_probabilities = np.maximum(passage_counts - 2, 1e-9) / max(
        passage_counts[0] * passage_length, 1
    )

    def estimate_phrase_probabilities(phrases: HashedWords) -> np.ndarray:
        cumulative_log_probs = np.append(
            0, np.log(term_probabilities[phrases.terms()]).cumsum()
        )
        return np.minimum(
            passage_length * np.exp(np.diff(cumulative_log_probs[phrases.bounds])), 1
        )

    return estimate_phrase_probabilities(items) * estimate_phrase_probabilities(answers)


def _build_short_item_index(
    items: HashedWords, should_index: np.ndarray
) -> _ShortItemIndex:
    lengths = np.diff(items.bounds) * should_index
    items_by_hash = {}
    max_words = int(lengths.max(initial=0))
    prefilter = np.zeros(2**PREFILTER_BITS if max_words else 0, bool)
    for length, ngram_hashes in _iter_ngram_hashes(items.hashes, max_words):
        item_indices = np.flatnonzero(lengths == length)
        item_hashes = ngram_hashes[items.bounds[item_indices]]
        prefilter[item_hashes >> 64 - PREFILTER_BITS] = True
        for item_hash, item_idx in zip(item_hashes.tolist(), item_indices.tolist()):
            items_by_hash.setdefault(item_hash, []).append(item_idx)
    return _ShortItemIndex(items_by_hash, prefilter, max_words)


def _iter_ngram_hashes(
    words: np.ndarray, max_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_words`` with the rolling hash at every position."""
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max_words + 1):
        ngram_hashes = ngram_hashes[:-1] * _ROLLING_HASH_BASE + words[length - 1 :]
        yield length, ngram_hashes


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    space: LatentSpace,
    block: _BenchmarkBlock,
    search: LeakSearchConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, best_matches = hash_words(batch["text"]), {}
        for text_idx, probe_idx, start_word, cosine in _find_candidates(
            words, space, block, search
        ):
            text = words.of(text_idx)
            item_idx = block.passages.text_no[probe_idx]
            full_item = block.words.of(item_idx)
            answer = block.answers.of(item_idx)
            item_passage = full_item[block.passages.start_word[probe_idx] :][
                : 4 * search.stride
            ]
            start = max(start_word - len(item_passage), 0)
            end = min(
                start_word + 2 * search.stride + len(item_passage) + len(answer),
                len(text),
            )
            answer = answer if len(answer) else full_item[-search.answer_words :]
            if leak := _verify_leak(text[start:end], item_passage, answer, search):
                match = (*leak, cosine, start, end)
                match_key = (batch["text_key"][text_idx].as_py(), block.keys[item_idx])
                best_matches[match_key] = max(best_matches.get(match_key, match), match)
        for text_idx, item_idx, start, end in _find_short_item_leaks(words, block):
            match_key = (batch["text_key"][text_idx].as_py(), block.keys[item_idx])
            best_matches[match_key] = (1.0, True, 1.0, start, end)
        rows = [
            dict(zip(_MATCH_SCHEMA.names, match_key + match))
            for match_key, match in best_matches.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)


def _find_short_item_leaks(
    words: HashedWords, block: _BenchmarkBlock
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text index, item index, start, end) for the first match of each leaked short item."""
    candidates = set()
    for _, ngram_hashes in _iter_ngram_hashes(words.hashes, block.short.most_words):
        positions = np.flatnonzero(
            block.short.sieve[ngram_hashes >> 64 - PREFILTER_BITS]
        )
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        candidates.update(zip(text_indices.tolist(), ngram_hashes[positions].tolist()))
    for text_idx, ngram_hash in candidates:
        for item_idx in block.short.numbers.get(ngram_hash, ()):
            text = words.of(text_idx)
            item = block.words.of(item_idx)
            starts = _find_phrase_positions(text, item)
            answer = block.answers.of(item_idx)
            # Mask the question, since a multiple-choice question may contain its own answer.
            masked_text = text.copy()
            masked_text[starts[:, None] + np.arange(len(item))] = 0
            if len(starts) and (
                not len(answer) or len(_find_phrase_positions(masked_text, answer))
            ):
                yield text_idx, item_idx, int(starts[0]), int(starts[0]) + len(item)


def _find_phrase_positions(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of every occurrence of ``phrase`` in ``words``."""
    starts = np.arange(len(words) - len(phrase) + 1)
    for offset, word in enumerate(phrase):
        starts = starts[words[starts + offset] == word]
    return starts


def _verify_leak(
    words: np.ndarray, item: np.ndarray, answer: np.ndarray, search: LeakSearchConfig
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if ``words`` leak the item, otherwise ``None``."""
    word_bytes = words.tobytes()
    quote_length = search.quoted_words
    n_matched = lcs_length(item.tolist(), words.tolist())
    has_answer = answer.tobytes() in word_bytes
    min_overlap = search.min_overlap_with_answer if has_answer else search.min_overlap
    quote_matches = (
        item[start : start + quote_length].tobytes() in word_bytes
        for start in range(len(item) - quote_length + 1)
    )
    if n_matched >= max(min_overlap * len(item), search.min_words) or (
        n_matched >= quote_length and any(quote_matches)
    ):
        return n_matched / len(item), has_answer
    return None


def _find_candidates(
    words: HashedWords,
    space: LatentSpace,
    block: _BenchmarkBlock,
    search: LeakSearchConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (text index, probe index, start word, cosine) for each passage similar to a probe."""
    passages = split_into_passages(words, search.stride)
    vectors = space.project(passages)
    terms = passages.terms()
    term_weights = (
        space.idf[terms] ** 2 / compute_tf_idf_norms(terms, space.idf)[:, None]
    )
    chunk_size = min(PASSAGES_AT_ONCE, COSINES_AT_ONCE // max(len(block.probes), 1) + 1)
    for offset in range(0, len(vectors), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        cosines = vectors[chunk] @ block.probes.T
        rows, probe_indices = np.divmod(
            np.flatnonzero(cosines >= search.min_cosine), cosines.shape[1]
        )
        dot_products = _sum_term_values(
            terms[chunk], term_weights[chunk], rows, block.terms[probe_indices]
        )
        is_similar = dot_products >= search.min_term_cosine * block.norms[probe_indices]
        for row, probe_idx in zip(
            rows[is_similar].tolist(), probe_indices[is_similar].tolist()
        ):
            text_idx = passages.text_no[offset + row]
            start = passages.start_word[offset + row]
            yield int(text_idx), probe_idx, int(start), round(
                min(cosines.item(row, probe_idx), 1.0), 3
            )


def _sum_term_values(
    terms: np.ndarray, values: np.ndarray, rows: np.ndarray, query_terms: np.ndarray
) -> np.ndarray:
    """Sum the values at ``query_terms`` for each of the given ``rows`` of a sparse matrix."""
    # Allocate columns only for terms that occur, so the dense matrix fits in the CPU cache.
    term_to_column = np.zeros(N_TERMS, np.int32)
    width = terms.size + 1
    term_to_column[terms.ravel()] = np.arange(1, width)
    flat_indices = term_to_column.take(terms) + width * np.arange(len(terms))[:, None]
    dense = np.bincount(flat_indices.ravel(), values.ravel(), len(terms) * width)
    return dense.take(term_to_column.take(query_terms) + width * rows[:, None]).sum(
        axis=1
    )


def lcs_length(a: Sequence[int], b: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks = {}
    for position, value in enumerate(a):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    row = full_mask = (1 << len(a)) - 1
    for match_mask in filter(None, map(position_masks.get, b)):
        row = (row + (row & match_mask) | row & ~match_mask) & full_mask
    return len(a) - row.bit_count()
