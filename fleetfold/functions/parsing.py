"""Parsers for CPU speeds and dates entered as free text."""

from fleetfold.functions.sql import case_when, literal

SPEED_NUMBER_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def speed_mhz(text: str) -> str:
    """Parse integer MHz from a bare number, or from the first number followed by GHz or MHz."""
    speed_pattern = literal(rf"(?<![0-9.])({SPEED_NUMBER_PATTERN}) *([GgMm])[Hh][Zz]")
    number = f"regexp_extract({text}, {speed_pattern}, 1)"
    unit = f"upper(regexp_extract({text}, {speed_pattern}, 2))"
    integer_part = f"substring_index({number}, '.', 1)"
    thousandths = f"rpad(split_part({number}, '.', 2), 3, '0')"
    digits = case_when(
        [
            (
                is_full_match(f"trim({text})", SPEED_NUMBER_PATTERN),
                f"split_part(trim({text}), '.', 1)",
            ),
            (f"{unit} = 'G'", f"{integer_part} || {thousandths}"),
            (f"{unit} = 'M'", integer_part),
        ]
    )
    return f"try_cast({digits} AS BIGINT)"


def typed_date(text: str) -> str:
    """Parse a date like 2027-03-28, 3/28/2027 or 2027 (as December 31); otherwise return null."""
    trimmed = f"trim({text})"
    month, day, year = (f"split_part({trimmed}, '/', {part})" for part in (1, 2, 3))
    formats = {
        "[0-9]{4}-[0-9]{2}-[0-9]{2}": trimmed,
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": f"concat_ws('-', {year}, {month}, {day})",
        "[0-9]{4}": f"{trimmed} || '-12-31'",
    }
    iso = case_when(
        (is_full_match(trimmed, pattern), expr) for pattern, expr in formats.items()
    )
    return f"try_cast({iso} AS DATE)"
