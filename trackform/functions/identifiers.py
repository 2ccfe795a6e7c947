"""Build human-readable race and runner IDs, and extract dates from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, substring, when

from trackform.functions.fields import ISO_DATE_PATTERN
from trackform.schemas import DOG_COLUMN

RACE_KEY_COLUMNS = ("clean_date", "track", "race_number")


def race_id() -> Column:
    """Build ``<date>_<track>_<race number>`` for a cleaned row, using ``nan`` for null parts."""
    key_parts = (
        coalesce(col(name).cast("string"), lit("nan")) for name in RACE_KEY_COLUMNS
    )
    return concat_ws("_", *key_parts)


def identifiers() -> dict[str, Column]:
    """Return the ``unique_id`` and ``race_id`` expressions.

    ``unique_id`` combines the race and the dog. It is null if the dog is, and may have duplicates.
    """
    return {
        "unique_id": concat(race_id(), lit("_"), col(DOG_COLUMN)),
        "race_id": race_id(),
    }


def race_day(race: Column) -> Column:
    """Extract the date prefix of a ``race_id``, or null if it is missing or invalid."""
    return when(race.rlike(rf"\A{ISO_DATE_PATTERN}"), substring(race, 1, 10)).try_cast(
        "date"
    )


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(date.cast("string"), 1, 7)


def race_month(race: Column) -> Column:
    """Extract the ``YYYY-MM`` of a ``race_id``, or ``unknown`` if it has no valid date."""
    return coalesce(format_month(race_day(race)), lit("unknown"))
