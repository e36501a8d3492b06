"""Numeric parsing, summation and rounding.

Spark's built-in casts accept strings such as `12d`, `inf` or `0x1p3`, and raise on malformed input
in ANSI mode. These parsers accept only plain decimals and return null otherwise, in either mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER = r"[+-]?[0-9]++"

# Patterns for special values that a parser can optionally accept in addition to decimals.
NAN = ("NaN",)
NAN_OR_INFINITY = ("NaN", "[+-]?Infinity")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_number(text: Column, words: Sequence[str] = ()) -> Column:
    """Check that `text` is a decimal or matches one of `words`, ignoring surrounding spaces."""
    return _is_full_match(text, "|".join([DECIMAL, *words]))


def starts_with_digit(text: Column) -> Column:
    """Apply the most lenient price check: `12abc` and `0` pass, `-5` and `.5` fail."""
    return text.rlike(r"\A[0-9]")


def parse_number(
    text: Column, dtype: str = "double", words: Sequence[str] = ()
) -> Column:
    """Parse a decimal string, or a special value in `words`, as a float or double."""
    return F.when(is_number(text, words), text.try_cast(dtype))


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse a signed integer that fits `dtype`. Other input, such as `2019.0`, returns null."""
    return F.when(_is_full_match(text, INTEGER), text.try_cast(dtype))


def parse_truncated(text: Column, dtype: str = "int") -> Column:
    """Parse a decimal string as an integer, truncating the fractional part."""
    return F.coalesce(parse_integer(text, dtype), parse_number(text).try_cast(dtype))


def number_form(text: Column) -> Column:
    """Return the numeric format: `0` for integers, `0.0` for other numbers, otherwise null."""
    return F.when(_is_full_match(text, INTEGER), "0").when(is_number(text), "0.0")


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case. Other input, such as `yes` or `1`, returns null."""
    return F.when(_is_full_match(text, "(?i:true|false)"), text.try_cast("boolean"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def is_finite_positive(value: Column) -> Column:
    """Check that a value is finite and positive. Both predicates push down to the Parquet scan."""
    return (value > 0) & (value < float("inf"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`, returning null if it is not finite."""
    return F.when(is_finite(value), F.least(F.greatest(value, F.lit(low)), F.lit(high)))


def split_amount(value: Column) -> tuple[Column, Column]:
    """Split a double into its nearest integer and a remainder, to be summed separately.

    Integers sum exactly in a double, so partition merge order cannot shift a mean across a
    half-cent rounding boundary, and adding then subtracting an amount leaves no residual error.
    """
    rounded = F.rint(value)
    return rounded, F.nanvl(value - rounded, F.lit(0.0))


def round_half_up(value: Column, digits: int) -> Column:
    """Round a double's decimal representation half up: 2.675 gives 2.68, and 0.35 gives 0.4."""
    return F.round(value, digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Round the exact binary value, as Python does: 2.675 gives 2.67, and 0.35 gives 0.3.

    Uses `format_number` because `bround` rounds the decimal representation instead.
    """
    text = F.translate(F.format_number(value, digits), ",", "")
    return F.when(is_finite(value), text.try_cast("double")).otherwise(value)
