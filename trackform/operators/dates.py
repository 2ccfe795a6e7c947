"""Parse dates in source-specific formats, either declared in the settings or inferred."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    floor,
    lit,
    nvl2,
    regexp_replace,
    struct,
    try_to_date,
    when,
)

from trackform.errors import InputError, require_columns
from trackform.functions import fields
from trackform.functions.text import WHITESPACE_PATTERN, has_content, leading_match
from trackform.operators.skew import salted_join
from trackform.schemas import RECORD_KEY, column
from trackform.settings import DateSettings
from trackform.sources.storage import stage

_DATE_TOKEN_REGEXES = {
    "d": "[0-9]{1,2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "yy": "[0-9]{2}",
    "yyyy": fields.YEAR_PATTERN,
    **{sep: re.escape(sep) for sep in " ,-./_"},
}
_TIME_OF_DAY_REGEX = (
    r"(?:[T ][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?: ?[AaPp][Mm])?)?"
)

# Candidate formats for inference. Day-first and month-first formats can match the same string.
_UNAMBIGUOUS_FORMATS = (
    *(
        f"d{sep}{month}{sep}{year}"
        for sep in "- "
        for month in ("MMM", "MMMM")
        for year in ("yyyy", "yy")
    ),
    *(f"yyyy{sep}M{sep}d" for sep in "-/."),
    "yyyyMMdd",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)
_DAY_FIRST_FORMATS = tuple(
    f"d{sep}M{sep}{year}" for sep in "/-." for year in ("yyyy", "yy")
)
_MONTH_FIRST_FORMATS = tuple(
    f"M{sep}d{sep}{year}" for sep in "/-." for year in ("yyyy", "yy")
)


class DateFormat(NamedTuple):
    """A Spark date pattern. Two-digit years map to the 100 years starting at ``first_year``."""

    pattern: str
    first_year: int

    def parse(self, text: Column) -> Column:
        tokens = re.findall("d+|M+|y+|.", self.pattern)
        if not set(tokens) <= set(_DATE_TOKEN_REGEXES) or not set("dMy") <= set(
            self.pattern
        ):
            raise InputError(f"{self.pattern!r} is not a date layout such as d/M/yyyy")
        date_regex = "".join(_DATE_TOKEN_REGEXES[token] for token in tokens)
        parsed_date = try_to_date(
            leading_match(
                text, date_regex, rf"{_TIME_OF_DAY_REGEX}{WHITESPACE_PATTERN}*+\z"
            ),
            self.pattern,
        )
        if "yy" not in tokens:
            return parsed_date
        return add_months(
            parsed_date,
            -1200 * floor((F.year(parsed_date) - self.first_year) / 100).cast("int"),
        )


def parse_declared_date(text: Column, settings: DateSettings) -> Column:
    """Parse ``text`` with the first matching declared format, or the two defaults if none are set."""
    if not settings.layouts:
        return fields.race_date(text)
    return coalesce(
        *(
            DateFormat(pattern, settings.first_year).parse(text)
            for pattern in settings.layouts
        )
    )


def _parse_first_matching_format(
    text: Column, patterns: Iterable[str], first_year: int
) -> Column:
    def try_parse(pattern: str) -> Column:
        parsed_date = DateFormat(pattern, first_year).parse(text)
        result = struct(
            lit(pattern).alias("date_layout"), parsed_date.alias("clean_date")
        )
        return when(parsed_date.isNotNull(), result)

    return coalesce(*map(try_parse, patterns))


def infer_and_parse_dates(
    df: DataFrame, settings: DateSettings = DateSettings()
) -> DataFrame:
    """Parse ``race_date`` and add ``date_layout`` and ``clean_date``, both null if no format matches.

    Unambiguous strings are parsed directly. Ambiguous ones such as ``07/08/2022`` are resolved by
    majority vote per source: month-first if more of its rows parse only as month-first than only
    as day-first. The ``source`` setting names the column that identifies the source; if unset, all
    rows share one source. Each distinct string is parsed once per source.
    """
    require_columns(
        df, filter(None, ["race_date", settings.source]), "the rows to date"
    )
    source = struct(column(settings.source) if settings.source else lit(0))
    keyed_df = df.drop("date_layout", "clean_date")
    keyed_df = keyed_df.withColumn(
        "_written", struct(source.alias("source"), "race_date")
    )
    date_strings_df = stage(keyed_df.groupBy("_written").count(), "date-texts")
    date_strings_df = date_strings_df.withColumn(
        "text", regexp_replace("_written.race_date", f"{WHITESPACE_PATTERN}++", " ")
    )
    format_groups = {
        "evident": _UNAMBIGUOUS_FORMATS,
        "day_first": _DAY_FIRST_FORMATS,
        "month_first": _MONTH_FIRST_FORMATS,
    }
    parse_exprs = {
        group: _parse_first_matching_format(col("text"), patterns, settings.first_year)
        for group, patterns in format_groups.items()
    }
    date_strings_df = stage(
        date_strings_df.withColumns({"source": col("_written.source"), **parse_exprs}),
        "readings",
    )
    date_strings_df = date_strings_df.dropna("all", subset=list(format_groups))

    vote = nvl2("month_first", "count", lit(0)) - nvl2("day_first", "count", lit(0))
    date_order_df = date_strings_df.groupBy("source").agg(
        (F.sum(vote) > 0).alias("is_month_first")
    )
    preferred_parse = when(col("is_month_first"), col("month_first"))
    resolved_parse = coalesce(
        "evident", preferred_parse, "day_first", "month_first"
    ).alias("reading")
    lookup_df = (
        date_strings_df.join(date_order_df, "source")
        .select("_written", resolved_parse)
        .select("_written", "reading.*")
    )
    row_key = sorted(
        {"entry_id", "card_id", *RECORD_KEY, "_written"} & set(keyed_df.columns)
    )
    joined_df = salted_join(
        keyed_df, stage(lookup_df, "dates"), ["_written"], "left", row_key=row_key
    )
    return joined_df.drop("_written")


def with_clean_date(df: DataFrame, settings: DateSettings) -> DataFrame:
    """Add ``clean_date``. When formats are inferred, an existing column is left unchanged."""
    if not settings.is_inferred:
        require_columns(df, ["race_date"], "the rows to date")
        return df.withColumn(
            "clean_date", parse_declared_date(col("race_date"), settings)
        )
    if "clean_date" in df.columns:
        return df
    return infer_and_parse_dates(df, settings).drop("date_layout")


def is_unparseable_date() -> Column:
    """Return true where ``race_date`` is neither null nor blank but ``clean_date`` is null."""
    return col("clean_date").isNull() & has_content(col("race_date"))
