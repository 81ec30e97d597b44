"""Text normalization and pre-tokenization, exactly as specified by a tokenizer file.

Python runs the common steps several times faster than the ``tokenizers`` library, but uses tables
from different Unicode versions. The library is therefore the fallback for texts with characters
that may differ between versions, and for tokenizer files with unsupported steps.
"""

import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import regex

# Default word pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EMOJI = range(0x1F300, 0x1FB00)

# The characters with Unicode's White_Space property.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
# Printable bytes map to themselves; the rest map to code points starting at 256.
BYTE_OF_SYMBOL = dict(
    [*zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES), *enumerate(_OTHER_BYTES, 256)]
)
SYMBOL_OF_BYTE = {byte: symbol for symbol, byte in BYTE_OF_SYMBOL.items()}

Spec = Mapping[str, Any]


class WordSplitter:
    """A normalizer and byte-level pre-tokenizer, built from a tokenizer and its JSON spec."""

    def __init__(self, hf_tokenizer: Any, spec: Spec):
        self.normalizer = hf_tokenizer.normalizer
        self.pre_tokenizer = hf_tokenizer.pre_tokenizer
        self.steps = [*map(_build_normalizer_step, get_steps(spec["normalizer"]))]
        pattern = _word_pattern(get_steps(spec["pre_tokenizer"]))
        has_fast_path = pattern is not None and None not in self.steps
        self.pattern = regex.compile(pattern) if has_fast_path else None
        self.settled = get_stable_characters() if has_fast_path else frozenset()

    def words(self, text: str) -> list[str]:
        """Normalize text and split it into words."""
        if not (text and self.settled.issuperset(text)):
            return self.words_by_library(text)
        for step in self.steps:
            text = step(text)
        return self.pattern.findall(text, concurrent=False)

    def words_by_library(self, text: str) -> list[str]:
        """Normalize and split using the ``tokenizers`` library, which handles any text."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        words = self.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(BYTE_OF_SYMBOL).encode("latin-1").decode()
            for word, _ in words
        ]


def get_stable_characters() -> frozenset[str]:
    """Return emoji and the BMP characters whose category is unchanged since Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    stable = (
        c
        for c in map(chr, range(2**16))
        if old_category(c) == new_category(c) not in ("Cn", "Cs")
    )
    return frozenset([*stable, *map(chr, EMOJI)])


def get_steps(component: Spec | None) -> list[Spec]:
    """Return the steps of a normalizer or pre-tokenizer, which may be missing or a sequence."""
    if component is None:
        return []
    return component.get("normalizers", component.get("pretokenizers", [component]))


def _build_normalizer_step(step: Spec) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing, which never converts sigma to its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Skip single spaces, since replacing them is a no-op.
            return partial(re.compile(rf"[{_SPACES}](?:[{_SPACES}]+|(?<! ))").sub, " ")
    return None


def _word_pattern(steps: list[Spec]) -> str | None:
    match steps:
        case [{"add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORDS
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"add_prefix_space": False, "use_regex": False},
        ] if (
            "(" not in pattern
        ):
            return pattern
    return None
