"""Append typed columns parsed from raw results and cards. Each row is processed independently."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trackform.errors import require_columns
from trackform.functions import fields, text
from trackform.schemas import CLEANED_SCHEMA


class ColumnCleaner(NamedTuple):
    source: str
    parse: Callable[[Column], Column]


CLEANERS = {
    "clean_date": ColumnCleaner("race_date", fields.race_date),
    "clean_position": ColumnCleaner("pos", fields.place),
    "clean_trap": ColumnCleaner("trap", fields.trap),
    "clean_prize": ColumnCleaner("prize", fields.prize),
    "clean_time": ColumnCleaner("win_time", text.number),
    "clean_going": ColumnCleaner("going", text.leading_number),
    "clean_weight": ColumnCleaner("wt", text.number),
    "clean_grade": ColumnCleaner("grade", fields.dog_grade),
    "clean_est_time": ColumnCleaner("est_time", text.number),
    "clean_distance": ColumnCleaner("race_name", fields.distance),
    "race_number": ColumnCleaner("race_name", fields.race_number),
    "race_grade": ColumnCleaner("race_name", fields.race_grade),
}
LEGACY_CLEANERS = {
    **CLEANERS,
    "clean_position": ColumnCleaner("pos", fields.legacy_place),
}
CARD_CLEANERS = {**CLEANERS, "clean_weight": ColumnCleaner("weight", text.number)}

# Columns parsed directly from result sheet fields, as opposed to those extracted from a name.
SHEET_COLUMNS = (
    "clean_date",
    "clean_position",
    "clean_trap",
    "clean_prize",
    "clean_time",
    "clean_going",
    "clean_weight",
)
CARD_COLUMNS = (
    "clean_date",
    "clean_grade",
    "clean_weight",
    "clean_distance",
    "race_number",
    "race_grade",
)


def _build_column_exprs(
    df: DataFrame, cleaners: dict[str, ColumnCleaner], columns: Iterable[str]
) -> dict[str, Column]:
    selected_cleaners = {name: cleaners[name] for name in columns}
    require_columns(
        df, (source for source, _ in selected_cleaners.values()), "the rows to clean"
    )
    return {
        name: parse(col(source)) for name, (source, parse) in selected_cleaners.items()
    }


def build_cleaning_exprs(
    results_df: DataFrame,
    columns: Iterable[str] = CLEANED_SCHEMA,
    *,
    legacy: bool = False
) -> dict[str, Column]:
    """Build the expression for each cleaned column, validating that its source column exists."""
    return _build_column_exprs(
        results_df, LEGACY_CLEANERS if legacy else CLEANERS, columns
    )


def clean(
    results_df: DataFrame,
    columns: Iterable[str] = CLEANED_SCHEMA,
    *,
    legacy: bool = False
) -> DataFrame:
    """Append the requested cleaned columns to raw results."""
    return results_df.withColumns(
        build_cleaning_exprs(results_df, columns, legacy=legacy)
    )


def clean_cards(
    cards_df: DataFrame, columns: Iterable[str] = CARD_COLUMNS
) -> DataFrame:
    """Append the cleaned columns that are known before a race is run."""
    return cards_df.withColumns(_build_column_exprs(cards_df, CARD_CLEANERS, columns))
