"""Loader for byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library."""

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from fleetfold.llm.prefix_trie import Merges
from fleetfold.llm.word_splitting import (
    BYTE_OF_SYMBOL,
    SYMBOL_OF_BYTE,
    Spec,
    WordSplitter,
    get_steps,
)

# Code point offset that marks a word's last symbol by shifting it past all byte symbols.
WORD_END_SHIFT = 0x200


class Tokenizer(NamedTuple):
    """Pre-tokenization and BPE merge rules, with the decoded bytes of each id in ``pieces``."""

    splitter: WordSplitter
    merges: Merges
    marks_word_ends: bool
    special_ids: Mapping[str, int]
    special_pattern: re.Pattern
    pieces: Sequence[bytes | None]
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer file, ignoring its truncation, padding and post-processing.

        Raises ``ValueError`` if the file uses an unsupported feature that would change the token
        ids or the decoded text.
        """
        import tokenizers

        hf_tokenizer = tokenizers.Tokenizer.from_file(str(path))
        spec = json.loads(hf_tokenizer.to_str())
        _check_supported(spec)
        model = spec["model"]
        suffix = spec["model"]["end_of_word_suffix"]

        def to_symbols(token: str) -> str:
            is_word_end = suffix and token.endswith(suffix) and token != suffix
            return _mark_word_end(token.removesuffix(suffix)) if is_word_end else token

        vocab = {
            to_symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        escaped_specials = map(re.escape, sorted(special_ids, key=len, reverse=True))
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_ids).items()
        }
        decode = _as_bytes if spec["decoder"] else str.encode
        return cls(
            WordSplitter(hf_tokenizer, spec),
            Merges(vocab, (map(to_symbols, pair) for pair in model["merges"])),
            bool(suffix),
            special_ids,
            re.compile(f"({'|'.join(escaped_specials) or '(?!)'})"),
            [
                decode(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ],
            b"" if spec["decoder"] else b" ",
        )

    def words(self, text: str) -> list[str | int]:
        """Split text into words, replacing special tokens with their ids."""
        words = []
        for segment in self.special_pattern.split(text):
            is_special = segment in self.special_ids
            words += (
                [self.special_ids[segment]]
                if is_special
                else self.splitter.words(segment)
            )
        return words

    def symbols(self, word: str) -> str:
        """Encode a word as the byte-level symbols used by the merge rules."""
        encoded = word.encode().decode("latin-1").translate(SYMBOL_OF_BYTE)
        return _mark_word_end(encoded) if encoded and self.marks_word_ends else encoded


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


def _as_bytes(token: str) -> bytes:
    byte_values = [BYTE_OF_SYMBOL.get(ord(symbol)) for symbol in token]
    return token.encode() if None in byte_values else bytes(byte_values)


def _check_supported(spec: Spec) -> None:
    model = spec["model"]
    step_types = [step["type"] for step in get_steps(spec["pre_tokenizer"])]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    alphabet = {
        chr(symbol) + suffix for symbol in BYTE_OF_SYMBOL for suffix in suffixes
    }
    violations = {
        "is no plain BPE model": model["type"] != "BPE"
        or any(map(model.get, unsupported_options)),
        "does not spell words in bytes": step_types[-1:] != ["ByteLevel"],
        "lacks tokens for some bytes": not all(
            token in model["vocab"] for token in alphabet
        ),
        "has an unknown decoder": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "has added tokens that depend on their surroundings": any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        ),
    }
    if any(violations.values()):
        raise ValueError(
            f"The tokenizer {' and '.join(filter(violations.get, violations))}"
        )
