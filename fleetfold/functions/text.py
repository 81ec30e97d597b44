"""Normalization of manually entered text for comparison and display."""

from fleetfold.functions.sql import literal


def normalize_text(text: str) -> str:
    """Trim surrounding spaces and convert to lowercase."""
    return f"lower(trim({text}))"


def normalize_or_blank(text: str) -> str:
    """Normalize text for grouping, treating null as an empty string."""
    return f"coalesce({normalize_text(text)}, '')"


def normalize_or_null(text: str) -> str:
    """Normalize text for use as a join key; blanks become null so they never match."""
    return f"nullif({normalize_text(text)}, '')"


def short_name(hostname: str) -> str:
    """Return the normalized hostname without its domain, or null if the result is empty."""
    return normalize_or_null(f"substring_index({hostname}, '.', 1)")


def capitalized(text: str) -> str:
    """Uppercase the first character and lowercase the rest."""
    return f"concat(upper(substr({text}, 1, 1)), lower(substr({text}, 2)))"


def remove_suffix(text: str, suffix: str) -> str:
    """Remove a literal suffix from the text, if present."""
    stripped = f"substr({text}, 1, length({text}) - {len(suffix)})"
    return f"if(endswith({text}, {literal(suffix)}), {stripped}, {text})"


def remove_char_at(text: str, position: str) -> str:
    """Remove the character at a 1-based position; position 0 leaves the text unchanged."""
    return f"concat(substr({text}, 1, {position} - 1), substr({text}, {position} + 1))"
