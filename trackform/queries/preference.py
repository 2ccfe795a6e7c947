"""Queries for each dog's preferred race distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackform.operators import preference
from trackform.operators.cleaning import clean_cards
from trackform.operators.preference import PREFERENCE_COLUMNS
from trackform.queries import inputs
from trackform.schemas import DOG_COLUMN
from trackform.sources.storage import stage

_OVERALL_COLUMNS = ("first_distance", "avg_position", "win_rate")


def asof_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dog and race date, aggregate its earlier-dated results with a finishing position."""
    return preference.compute_prior_day_stats(inputs.cleaned(spark, data_dir))


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats per dog and distance, requiring at least three recorded finishing positions."""
    return preference.compute_distance_stats(inputs.cleaned(spark, data_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dog's career stats and the first distance with a recorded finishing position."""
    summary_df = preference.compute_career_summary(inputs.cleaned(spark, data_dir))
    return summary_df.select(
        DOG_COLUMN, col("n_placed").alias("total_races"), *_OVERALL_COLUMNS
    )


def best_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dog's career-best qualifying distance, falling back to its overall stats."""
    summary_df = preference.compute_career_summary(inputs.cleaned(spark, data_dir))
    return summary_df.select(DOG_COLUMN, "is_qualified", *PREFERENCE_COLUMNS)


def unqualified_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's runners that have no qualifying distance, with their prior stats."""
    summary_df = preference.compute_daily_summary(inputs.cleaned(spark, data_dir))
    return summary_df.filter(~col("is_qualified")).select(
        DOG_COLUMN, "clean_date", "n_placed", *_OVERALL_COLUMNS
    )


def preferred_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's point-in-time preferred distance and whether the race matches it."""
    results_df = inputs.cleaned(spark, data_dir).select(
        "entry_id", DOG_COLUMN, *preference.INPUT_COLUMNS
    )
    preferences_df = preference.add_preferred_distance(stage(results_df, "cleaned"))
    return preferences_df.select(
        "entry_id", *PREFERENCE_COLUMNS, "is_preferred_distance"
    )


def card_preferred_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race card entry's preferred distance and whether the race matches it."""
    cards_df = clean_cards(inputs.read_race_cards(spark, data_dir))
    preferences_df = preference.add_preferred_distance(
        cards_df, inputs.cleaned(spark, data_dir)
    )
    return preferences_df.select(
        "card_id", *PREFERENCE_COLUMNS, "is_preferred_distance"
    )
