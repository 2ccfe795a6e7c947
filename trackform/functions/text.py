"""Parse values from dirty text. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

# The characters with Unicode's White_Space property, and a regex that matches any one of them.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Stricter than Spark's cast, which also accepts "29.5d", "68f", "nan" and "inf".
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim(text: Column) -> Column:
    """Trim Unicode whitespace, including the tabs and no-break spaces that Spark's trim leaves."""
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII, as is usual.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE_CHARS)))


def has_content(text: Column) -> Column:
    """Return whether ``text`` is neither null nor blank."""
    return text.isNotNull() & (trim(text) != "")


def first_match(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match of ``pattern``, or null if none."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def leading_match(text: Column, pattern: str, suffix_pattern: str = "") -> Column:
    """Extract the match of ``pattern`` at the start of the trimmed ``text``, or null if none."""
    # Unlike NULLIF, indexing into regexp_extract_all evaluates the regex only once inside a filter.
    anchored_pattern = rf"\A{WHITESPACE_PATTERN}*+({pattern}){suffix_pattern}"
    return get(regexp_extract_all(text, lit(anchored_pattern), 1), 0)


def full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed ``text`` if it fully matches ``pattern``, otherwise null."""
    return leading_match(text, pattern, rf"{WHITESPACE_PATTERN}*+\z")


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and positive or negative infinity with null."""
    value = value.cast("double")
    # 0 * x is a zero of the same sign when x is finite, and NaN otherwise.
    return nanvl(value + 0.0 * value, lit(None))


def _parse_finite_decimal(text: Column) -> Column:
    # x % inf is much slower than finite_or_null, but references x once, so the text is parsed once.
    return nanvl(text.try_cast("double") % float("inf"), lit(None))


def number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number with an optional sign and exponent."""
    # Fast path: the cast is as strict as the regex on text that starts with 1-9 and ends in a digit
    # or period. That covers nearly every value, and skipping the regex halves the cost.
    is_safe_to_cast = (
        (text >= "1") & (text < ":") & substring(text, -1, 1).between(".", "9")
    )
    return _parse_finite_decimal(
        when(is_safe_to_cast, text).otherwise(full_match(text, _DECIMAL_PATTERN))
    )


def leading_number(text: Column) -> Column:
    """Parse the first whitespace-separated token of ``text`` as a number."""
    return _parse_finite_decimal(
        leading_match(text, _DECIMAL_PATTERN, rf"(?:{WHITESPACE_PATTERN}|\z)")
    )
