"""Parse typed values from the raw text fields supplied by tracks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    rint,
    substring,
    translate,
    try_to_date,
    upper,
    when,
)

from trackform.functions.text import (
    WHITESPACE_PATTERN,
    first_match,
    number,
    trim,
    full_match,
)

LAST_PLACE = 6
YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"

_MONTHS = "-Jan-,-Feb-,-Mar-,-Apr-,-May-,-Jun-,-Jul-,-Aug-,-Sep-,-Oct-,-Nov-,-Dec-"
# Currency symbols and the thousands separator. U+0080 is a Windows euro sign decoded as Latin-1.
_CURRENCY_SYMBOLS = "€£$,\x80"
# Upper-cased placeholders for a missing grade.
_MISSING_GRADE_VALUES = ("", "NAN", "NONE")


def _parse_date_fast_path(text: Column) -> Column:
    """Parse the most common format, exactly ``05-Jan-2023``, at half the cost of the regex path."""
    day = substring(text, 1, 2)
    year = substring(text, 8, 4)
    month = find_in_set(substring(text, 3, 5), lit(_MONTHS)).cast("string")
    matches_format = (
        (octet_length(text) == 11)
        & substring(text, 2, 1).between("0", "9")
        & (year > "1")
    )
    return when(matches_format, concat_ws("-", year, month, day)).try_cast("date")


def race_date(text: Column) -> Column:
    """Parse a date formatted as ``5-Jan-2023`` or ``2023-01-05``. Invalid dates become null."""
    return coalesce(
        _parse_date_fast_path(text),
        try_to_date(
            full_match(text, "[0-9]{1,2}-[A-Za-z]{3}-" + YEAR_PATTERN), "d-MMM-yyyy"
        ),
        full_match(text, ISO_DATE_PATTERN).try_cast("date"),
    )


def parse_raw_place(text: Column) -> Column:
    """Parse the finishing place without a range check. Non-integer values become null."""
    value = number(text)
    return when(value == rint(value), value)


def is_place_out_of_range(text: Column) -> Column:
    """Return whether the raw place is an integer outside 1 to 6, which :func:`place` replaces."""
    return coalesce(~parse_raw_place(text).isin(*range(1, LAST_PLACE + 1)), lit(False))


def place(text: Column) -> Column:
    """Parse the finishing place, 1 to 6. Any other integer is mapped to last place."""
    value = number(text)
    valid_place = when(value.between(1, LAST_PLACE), value).otherwise(LAST_PLACE)
    return when(value == rint(value), valid_place.cast("int"))


def strip_zeros_and_periods(text: Column) -> Column:
    """Remove all zeros and periods from a raw place, as legacy arithmetic does."""
    return translate(text, "0.", "")


def legacy_place(text: Column) -> Column:
    """Parse the place using legacy arithmetic, where ``10.`` is first and ``1.5`` is last."""
    return place(strip_zeros_and_periods(text))


def trap(text: Column) -> Column:
    """Extract the trap (starting box) number from the first sequence of digits."""
    return first_match(text, "([0-9]++)").try_cast("int")


def prize(text: Column) -> Column:
    """Parse the prize amount, without currency conversion."""
    return number(translate(text, _CURRENCY_SYMBOLS, ""))


def dog_grade(text: Column) -> Column:
    """Normalise the dog's grade to upper case. Missing grades become null."""
    grade = upper(trim(text))
    return when(~grade.isin(*_MISSING_GRADE_VALUES), grade)


def distance(race_name: Column, pattern: str = r"(\d\d\d\d?)") -> Column:
    """Extract the distance in yards: by default the first 3-4 consecutive digits, even a year."""
    return first_match(race_name, pattern).try_cast("int")


def race_number(race_name: Column) -> Column:
    """Extract the race number within the meeting from text such as ``Race 3``."""
    return first_match(race_name, f"Race{WHITESPACE_PATTERN}++([0-9]++)").try_cast(
        "int"
    )


def race_grade(race_name: Column) -> Column:
    """Extract the race grade from text such as ``(Grade : A5)``, preserving case."""
    pattern = rf"\(Grade{WHITESPACE_PATTERN}*+:(?!\)){WHITESPACE_PATTERN}*+((?:{WHITESPACE_PATTERN}*+[^){WHITESPACE_PATTERN}]++)*+){WHITESPACE_PATTERN}*+\)"
    return get(regexp_extract_all(race_name, lit(pattern), 1), 0)
