"""Numeric expressions for server sizing.

Floating-point sums depend on the order of their terms, and a tiny rounding error above a machine's
capacity would add an extra machine to the plan. Sums that are rounded up, compared or subtracted
therefore use decimal arithmetic.
"""

from typing import NamedTuple

EXACT_SUM_TYPE = "struct<whole DECIMAL(38, 0), fraction DECIMAL(38, 22), rest double>"


class Exact(NamedTuple):
    """A number split into three SQL expressions that can be summed without losing decimal digits.

    The integer part (``whole``) and the ``fraction`` are decimals. Values that do not fit, with a
    magnitude of at least 1e18 or more than 22 decimal places, are added to ``rest`` as doubles
    instead of being truncated.
    """

    whole: str
    fraction: str
    rest: str

    @classmethod
    def of(cls, number: str, multiplier: str = "1") -> "Exact":
        """Build an ``Exact`` from a double multiplied by an integer."""
        number = f"({number})"
        multiplier = f"({multiplier})"
        as_decimal = f"try_cast({number} AS DECIMAL(38, 22))"
        is_integer = f"{number} = rint({number})"
        fits = (
            f"greatest(abs({number}), 1D) * greatest(abs({multiplier}), 1) < 1e18 "
            f"AND ({is_integer} OR abs({multiplier}) < 1e12 AND double({as_decimal}) = {number})"
        )
        fraction = f"{as_decimal} % 1 * CAST({multiplier} AS DECIMAL(14, 0))"
        return cls(
            f"if({fits}, CAST(bigint({number}) * bigint({multiplier}) AS DECIMAL(38, 0)), 0)",
            f"if(NOT {is_integer} AND {fits}, {fraction}, 0)",
            f"if(NOT ({fits}), {number} * {multiplier}, 0D)",
        )

    @classmethod
    def stored(cls, column: str) -> "Exact":
        """Build an ``Exact`` from a struct column produced by ``packed``."""
        return cls(*(f"{column}.{part}" for part in cls._fields))

    def summed(self, window: str = "") -> "Exact":
        """Sum with nulls as 0, as an aggregate or, given an OVER clause, as a window function."""
        return Exact(*(f"coalesce(sum({part}) {window}, 0)" for part in self))

    def times(self, count: str) -> "Exact":
        """Multiply by a row count without losing precision."""
        whole, fraction, rest = self
        return Exact(
            f"({whole} + bigint({fraction})) * {count}",
            f"{fraction} % 1 * CAST({count} AS DECIMAL(14, 0))",
            f"{rest} * {count}",
        )

    def packed(self) -> str:
        """Pack the parts into an ``EXACT_SUM_TYPE`` struct for further aggregation."""
        return f"struct({', '.join(map('{} AS {}'.format, self, self._fields))})"

    def rounded(self) -> str:
        """Round to the nearest double."""
        whole, fraction, rest = self
        total = f"try_cast({whole} AS DECIMAL(15, 0)) + try_cast({fraction} AS DECIMAL(37, 22))"
        return f"(coalesce(double({total}), double({whole}) + double({fraction})) + {rest})"


def exact_sum(number: str, multiplier: str = "1") -> str:
    """Sum a group's non-null values, rounding only once; return 0 if there are none."""
    return Exact.of(number, multiplier).summed().rounded()


def sum_or_zero(number: str) -> str:
    """Sum a group's non-null values with the built-in ``sum``; return 0 if there are none."""
    return f"coalesce(sum({number}), 0)"


def positive_or_null(number: str) -> str:
    """Return the number if it is positive, otherwise null."""
    return f"if({number} > 0, {number}, NULL)"


def required_machines(demand: str, capacity: str) -> str:
    """Return the number of machines needed for a pooled demand, rounded up.

    The result is null if capacity is not positive or the count overflows a bigint. Decimals are
    used to check whether the nearest integer is enough, as 2.1 / 0.3 exceeds 7 in floating point.
    """
    quotient = f"{demand} / double({positive_or_null(capacity)})"
    total_capacity = f"try_cast(rint({quotient}) AS DECIMAL(12, 0)) * try_cast({capacity} AS DECIMAL(25, 18))"
    exceeds_capacity = (
        f"try_cast({demand} AS DECIMAL(38, 18)) > nullif({total_capacity}, 0)"
    )
    exceeds_capacity = f"coalesce({exceeds_capacity}, {quotient} > rint({quotient}))"
    return f"(try_cast(rint({quotient}) AS bigint) + int({exceeds_capacity}))"


def plain_length(number: str) -> str:
    """Return the length of a double's shortest fixed-point form with at least one decimal place."""
    # The JVM sometimes prints more digits than necessary for very large or small numbers.
    fraction_digits = (
        "filter(sequence(0, 16), digits -> "
        f"double(format_string('%.' || digits || 'e', {number})) = {number})[0]"
    )
    exponent = (
        f"int(substring_index(format_string('%.' || kept || 'e', {number}), 'e', -1))"
    )
    expanded_length = (
        f"transform(array({fraction_digits}), kept -> "
        f"greatest({exponent}, 0) + 2 + greatest(kept - {exponent}, 1))[0]"
    )
    is_fixed_point = f"{number} = 0 OR (abs({number}) >= 1e-3 AND abs({number}) < 1e7)"
    return f"""CASE WHEN {is_fixed_point} THEN length(string({number}))
                    WHEN {number} IS NOT NULL THEN {expanded_length} + int({number} < 0) END"""
