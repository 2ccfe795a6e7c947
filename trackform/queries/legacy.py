"""Queries that compute legacy ("as written") features and compare them with the per-dog features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackform.functions import fields
from trackform.operators import audits, legacy_form
from trackform.operators.history import process_results
from trackform.operators.preference import PREFERENCE_COLUMNS, add_preferred_distance
from trackform.plans import process
from trackform.queries import inputs
from trackform.queries.form import DISTANCE, RECENT_RACES
from trackform.schemas import CLEANED_SCHEMA, DOG_COLUMN, FORM_SCHEMA
from trackform.settings import ProcessSettings
from trackform.sources.storage import create_scratch_folder

_LEGACY_SETTINGS = ProcessSettings(legacy_arithmetic=True)
_POSITION_SOURCE_COLUMNS = ("clean_position", DISTANCE)


def _compute_form(
    spark: SparkSession,
    data_dir: str,
    source_columns: tuple[str, ...],
    *features: legacy_form.LegacyFeature,
) -> DataFrame:
    """Compute legacy features from ``source_columns`` and return their columns with ``entry_id``."""
    cleaned_df = inputs.cleaned(spark, data_dir, legacy=True)
    form_df = legacy_form.add_form(
        cleaned_df.select("entry_id", DOG_COLUMN, "clean_date", *source_columns),
        features,
    )
    return form_df.select(
        "entry_id", *dict.fromkeys(name for f in features for name in f.names)
    )


def clean_position_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's legacy position and whether it differs from the correct position."""
    legacy_position = fields.legacy_place(col("pos"))
    differs = ~legacy_position.eqNullSafe(fields.place(col("pos")))
    return inputs.results(spark, data_dir).select(
        "entry_id", legacy_position.alias("clean_position"), differs.alias("differs")
    )


def _compute_win_rate_and_position(
    spark: SparkSession, data_dir: str, lookback: int | None
) -> DataFrame:
    builders = (legacy_form.win_rate, legacy_form.average_position)
    features = (
        builder(group_col, lookback)
        for group_col in (None, DISTANCE)
        for builder in builders
    )
    return _compute_form(spark, data_dir, _POSITION_SOURCE_COLUMNS, *features)


def table_expanding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy win rate and average position over an expanding window not partitioned by dog."""
    return _compute_win_rate_and_position(spark, data_dir, None)


def table_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy win rate and average position over the last five rows, regardless of dog."""
    return _compute_win_rate_and_position(spark, data_dir, RECENT_RACES)


def weight_trends_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy weight features; percentages can be infinite and the average spans all dogs."""
    features = (legacy_form.weight_change(), legacy_form.average_weight())
    return _compute_form(spark, data_dir, ("clean_weight",), *features)


def recent_weight_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy average weight over the last five table rows, backward-filling nulls."""
    return _compute_form(
        spark, data_dir, ("clean_weight",), legacy_form.average_weight(RECENT_RACES)
    )


def distance_performance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy performance at the current distance over expanding and five-row table windows."""
    recent_feature = legacy_form.distance_record(RECENT_RACES, prefix="recent_")
    return _compute_form(
        spark,
        data_dir,
        _POSITION_SOURCE_COLUMNS,
        legacy_form.distance_record(),
        recent_feature,
    )


def process_races_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed history using legacy arithmetic."""
    output = create_scratch_folder(spark, "process")
    history_df = process.process_races(
        spark, inputs.results_path(data_dir), output, _LEGACY_SETTINGS
    ).table
    return history_df.select("entry_id", *inputs.PROCESSED)


def future_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare race cards using legacy arithmetic; the output includes results from the same dates."""
    results_path = inputs.results_path(data_dir)
    cards_path = inputs.cards_path(data_dir)
    output = create_scratch_folder(spark, "cards")
    prepared_df = process.prepare_race_cards(
        spark, results_path, cards_path, output, _LEGACY_SETTINGS
    ).table
    return prepared_df.select(
        "source",
        "row_id",
        DOG_COLUMN,
        "clean_date",
        "clean_weight",
        DISTANCE,
        "race_number",
        *FORM_SCHEMA,
    )


def preferred_distance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy preferred distance, which attributes each position to the dog's next race."""
    preference_df = add_preferred_distance(
        inputs.cleaned(spark, data_dir, legacy=True), legacy=True
    )
    return preference_df.select(
        "entry_id", *PREFERENCE_COLUMNS, "is_preferred_distance"
    )


def form_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per column how many rows differ between legacy and per-dog arithmetic, and by how much."""

    def build_history(legacy: bool) -> DataFrame:
        cleaned_df = inputs.cleaned(spark, data_dir, legacy=legacy).select(
            "entry_id", DOG_COLUMN, *CLEANED_SCHEMA
        )
        return process_results(
            cleaned_df, ProcessSettings(cleaned=(), legacy_arithmetic=legacy)
        )

    columns = ["clean_position", *FORM_SCHEMA]
    n_rows = inputs.results(spark, data_dir).count()
    return audits.compare_columns(
        build_history(False), build_history(True), columns, n_rows=n_rows
    )
