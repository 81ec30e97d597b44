"""Encode documents as BPE token IDs and decode them back to text.

Neither operation shuffles. Each task indexes distinct words until it reaches a buffer limit,
encodes them in a single trie traversal, and assembles each text's token IDs from the results.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleetfold.llm.corpus import pack_documents, unpack_documents
from fleetfold.llm.passages import split_batches
from fleetfold.llm.prefix_trie import build_trie
from fleetfold.llm.tokenizer_file import Tokenizer
from fleetfold.operators.columns import require_columns, add_pushdown_barrier

# A task encodes its buffered batches once they reach this many distinct words or characters.
TRIE_WORDS, TRIE_CHARS = 300_000, 25_000_000
# Columns that encoding can add. They are computed in one pass, so a task needs one Python worker.
OUTPUT_COLUMN_TYPES = {
    "token_ids": "array<int>",
    "token_bytes": "binary",
    "decoded": "string",
}


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_columns: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each document and add the requested columns from ``OUTPUT_COLUMN_TYPES``.

    ``token_bytes`` holds the IDs as little-endian uint32 values, the format trainers read, and
    ``decoded`` matches the output of ``decode_documents``. Null or empty text gives empty outputs.

    No BOS or EOS token is added, but special tokens in the text are encoded with their own IDs.
    Runtime is linear in the text length, even if the text is a single word.
    """

    @arrow_udf(
        ", ".join(f"{name} {OUTPUT_COLUMN_TYPES[name]}" for name in output_columns)
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder.of(tokenizer)
        converters = {
            "token_ids": lambda ids: ids,
            "token_bytes": _pack_token_ids,
            "decoded": decoder.decode,
        }
        sub_batches = split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        )
        for ids in _encode_batches(
            tokenizer, (batch["text"].to_pylist() for batch in sub_batches)
        ):
            yield pa.StructArray.from_arrays(
                [converters[name](ids) for name in output_columns], output_columns
            )

    encoded_docs = add_pushdown_barrier(
        pack_documents(docs).withColumn("tokens", encode("text")), "tokens"
    )
    return unpack_documents(
        encoded_docs, {name: f"tokens.{name}" for name in output_columns}
    )


def decode_documents(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    If the tokenizer has no decoder, raw tokens are joined with spaces. Null and unknown IDs are
    skipped, invalid UTF-8 is replaced with U+FFFD, and a null array decodes to an empty string.
    """
    decoder = _Decoder.of(tokenizer)

    @arrow_udf(OUTPUT_COLUMN_TYPES["decoded"])
    def decode(lists: pa.Array) -> pa.Array:
        return decoder.decode(lists)

    return require_columns(rows, ["token_ids"]).withColumn(
        "decoded", decode("token_ids")
    )


def _encode_batches(
    tokenizer: Tokenizer, batches: Iterator[Sequence[str]]
) -> Iterator[pa.Array]:
    """Yield an array of token ID lists for each batch of texts."""
    for first_batch in batches:
        word_to_index = defaultdict(count().__next__)
        buffered_batches = []
        n_chars = 0
        for texts in chain([first_batch], batches):
            words_per_text = [*map(tokenizer.words, texts)]
            word_indices = np.fromiter(
                map(word_to_index.__getitem__, chain.from_iterable(words_per_text)),
                np.int32,
            )
            buffered_batches.append(
                (word_indices, np.cumsum([0, *map(len, words_per_text)]))
            )
            n_chars += sum(map(len, texts)) + len(texts)
            if len(word_to_index) >= TRIE_WORDS or n_chars >= TRIE_CHARS:
                break
        encodings = _encode_words(tokenizer, word_to_index)
        for word_indices, word_offsets in buffered_batches:
            ids, offsets = _flatten_token_ids(encodings.take(word_indices))
            yield pa.ListArray.from_arrays(offsets[word_offsets], ids)


def _encode_words(tokenizer: Tokenizer, words: Iterable[str | int]) -> pa.Array:
    """Return a token ID list for each of the given distinct words and special tokens."""
    word_symbols = [
        tokenizer.symbols(word) if isinstance(word, str) else word for word in words
    ]
    special_encodings = (
        (token_id, [token_id]) for token_id in tokenizer.special_ids.values()
    )
    trie = build_trie(word for word in word_symbols if isinstance(word, str))
    word_to_index = {}
    ids = array("i")
    offsets = array("i", [0])
    for word, word_token_ids in chain(special_encodings, tokenizer.merges.encode(trie)):
        word_to_index[word] = len(offsets) - 1
        ids.extend(word_token_ids)
        offsets.append(len(ids))
    encodings = pa.ListArray.from_arrays(np.array(offsets), np.array(ids))
    return encodings.take(np.fromiter(map(word_to_index.get, word_symbols), np.int32))


def _pack_token_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = _flatten_token_ids(lists)
    ids_per_text = np.split(ids.astype("<u4"), offsets)[1:-1]
    return pa.array([token_ids.tobytes() for token_ids in ids_per_text], pa.binary())


def _flatten_token_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs, with -1 for null IDs, and the list offsets."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(-1).to_numpy(), np.append(0, lengths.cumsum())


class _Decoder(NamedTuple):
    """A lookup table from token ID to bytes, and the separator inserted between tokens."""

    pieces: pa.Array
    separator: bytes

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Decoder":
        return cls(pa.array(tokenizer.pieces, pa.binary()), tokenizer.separator)

    def decode(self, lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_token_ids(lists)
        pieces = self.pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.pieces)))
        )
        null_indices = np.flatnonzero(pieces.is_null().to_numpy(zero_copy_only=False))
        valid_pieces = pa.ListArray.from_arrays(
            offsets - null_indices.searchsorted(offsets), pieces.drop_null()
        )
        texts = pc.binary_join(valid_pieces, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
