"""Spark SQL expression builders shared by the corpus operators."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from fleetfold.functions.sql import literal

WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z and leave all other characters unchanged."""
    # lower() is much cheaper than translate(), and is equivalent for ASCII-only strings.
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def split_words(text: str, separator_pattern: str = WHITESPACE_PATTERN) -> str:
    """Split text on a regex and drop empty tokens."""
    return f"array_remove(split({text}, {literal(separator_pattern)}), '')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def constant_array(values: Sequence, data_type: str) -> str:
    """Build a constant array from a single JSON literal to avoid per-element planning overhead.

    Bind it with ``let`` for use in a loop: on in-memory tables Spark evaluates it inline each time.
    """
    return f"from_json({literal(json.dumps(values, separators=(',', ':')))}, '{data_type}')"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def uniform(hash_expr: str) -> str:
    """Map a 64-bit hash to a double in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"
