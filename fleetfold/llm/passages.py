"""Split batches of texts into hashed words and overlapping passages within Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of hash buckets (terms) for words. Term 0 is reserved for padding passages.
N_TERMS = 2**15
# Process texts in batches of about this size to keep each task's arrays small.
BYTES_PER_BATCH = 2**19

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# Unicode scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class HashedWords(NamedTuple):
    """64-bit word ``hashes`` for a batch of texts; ``bounds[i:i + 2]`` are text i's offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def terms(self) -> np.ndarray:
        """Return the term id of each word."""
        return (((self.hashes >> 32) * (N_TERMS - 1) >> 32) + 1).astype(np.int32)


class Passages(NamedTuple):
    """Overlapping passages stored as blocks of term ids.

    Passage i spans ``blocks[first_block[i]]`` and the next block, and starts at word offset
    ``start_word[i]`` in its text.
    """

    blocks: np.ndarray
    first_block: np.ndarray
    text_no: np.ndarray
    start_word: np.ndarray

    def terms(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one sorted row of term ids per selected passage (all by default)."""
        block_idx = self.first_block[selection]
        return np.sort(
            np.hstack([self.blocks[block_idx], self.blocks[block_idx + 1]]), axis=1
        )


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = BYTES_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` each, keeping larger values intact."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        splits = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *splits, len(batch)]) if end
        )


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize non-null texts into lowercase alphanumeric words and hash each word.

    In scripts written without spaces, each character counts as a word.
    """
    texts = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    texts = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.pad(np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), (0, 8))
    in_word = _IS_WORD_BYTE.take(data)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    positions = starts
    while len(pending):
        remaining = ends[pending] - positions
        mixed = (
            hashes[pending]
            ^ uint64_view[positions] & _LOW_BYTE_MASKS[remaining.clip(max=8)]
        ) * _GOLDEN_RATIO
        hashes[pending] = (mixed ^ mixed >> 32) * _GOLDEN_RATIO
        unfinished = np.flatnonzero(remaining > 8)
        pending = pending[unfinished]
        positions = positions[unfinished] + 8
    return HashedWords(hashes, np.searchsorted(starts, offsets))


def split_into_passages(words: HashedWords, stride: int) -> Passages:
    """Split each text into passages of ``2 * stride`` words, starting every ``stride`` words."""
    return split_terms_into_passages(words.terms(), words.bounds, stride)


def split_terms_into_passages(
    word_terms: np.ndarray, bounds: np.ndarray, stride: int
) -> Passages:
    """Like ``split_into_passages``, but takes per-word term ids and text offsets (``bounds``)."""
    n_words = np.diff(bounds)
    n_blocks = np.maximum(-(-n_words // stride), 2)
    text_first_block = np.cumsum(n_blocks) - n_blocks
    terms = np.zeros(n_blocks.sum() * stride, np.int32)
    shift = np.repeat(text_first_block * stride - bounds[:-1], n_words)
    terms[np.arange(len(shift)) + shift] = word_terms

    text_idx = np.repeat(np.arange(len(n_words)), n_blocks - 1)
    passage_first_block = np.arange(len(text_idx)) + text_idx
    start_word = (passage_first_block - text_first_block[text_idx]) * stride
    return Passages(
        terms.reshape(-1, stride), passage_first_block, text_idx, start_word
    )


def compute_tf_idf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's TF-IDF L2 norm from its sorted terms, or 1 for an empty passage."""
    # Square term counts incrementally: n ** 2 is the sum of the first n odd numbers.
    squared_norms = np.zeros(len(terms), np.float32)
    increment = np.float32(-1)
    for prev_column, column in pairwise([-1, *np.ascontiguousarray(terms.T)]):
        increment = (column == prev_column) * (increment + 1) + 1
        squared_norms += increment * idf.take(column) ** 2
    return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
