"""Queries that compute each dog's pre-race form features for past and upcoming races."""

from pyspark.sql import DataFrame, SparkSession

from trackform.operators import audits, form
from trackform.operators.cleaning import CARD_COLUMNS
from trackform.operators.history import prepare_cards, process_results
from trackform.plans import process
from trackform.queries import inputs
from trackform.schemas import DOG_COLUMN, FORM_SCHEMA, RECORD_KEY
from trackform.settings import ProcessSettings, FeatureGroupConfig
from trackform.sources.storage import create_scratch_folder
from trackform.sources.tables import table_path

RECENT_RACES = 5
DISTANCE = "clean_distance"

_RECENT_FORM_CONFIG = FeatureGroupConfig(lookback=RECENT_RACES)
_PREPARED_CARD_COLUMNS = (DOG_COLUMN, "track", *CARD_COLUMNS, *FORM_SCHEMA)


def _compute_form(
    spark: SparkSession, data_dir: str, *features: form.Feature
) -> DataFrame:
    """Compute the given features and return their columns with ``entry_id``."""
    form_df = form.add_form(inputs.cleaned(spark, data_dir), features)
    return form_df.select("entry_id", *form.Feature.combine(features).names)


def _build_history(
    spark: SparkSession, data_dir: str, settings: ProcessSettings
) -> DataFrame:
    output = create_scratch_folder(spark, "process")
    history_df = process.process_races(
        spark, inputs.results_path(data_dir), output, settings
    ).table
    return history_df.select("entry_id", *inputs.PROCESSED)


def _build_prepared_cards(
    spark: SparkSession, data_dir: str, settings: ProcessSettings
) -> DataFrame:
    results_path = inputs.results_path(data_dir)
    cards_path = inputs.cards_path(data_dir)
    output = create_scratch_folder(spark, "cards")
    prepared_df = process.prepare_race_cards(
        spark, results_path, cards_path, output, settings
    ).table
    return prepared_df.select("card_id", *_PREPARED_CARD_COLUMNS)


def process_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed history: cleaned results with each dog's pre-race form features."""
    return _build_history(spark, data_dir, ProcessSettings())


def process_timed_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed history, dropping runs with no recorded time before computing form."""
    return _build_history(spark, data_dir, ProcessSettings(timed_only=True))


def process_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed history from the delivered result files."""
    output = create_scratch_folder(spark, "process")
    history_df = process.process_files(
        spark, inputs.deliveries_path(data_dir), output
    ).table
    return history_df.select("file_id", "record_no", *inputs.PROCESSED)


def process_partner_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one processed history from all partner sheets, inferring date formats per sheet."""
    source_path = inputs.partner_results_path(data_dir)
    output = create_scratch_folder(spark, "process")
    settings = ProcessSettings(dates=inputs.SHEET_DATE_SETTINGS)
    history_df = process.process_races(spark, source_path, output, settings).table
    return history_df.select("entry_id", "sheet_id", *inputs.PROCESSED)


def prepare_card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runners in error-free card files, with form from the delivered result files."""
    source_path = inputs.deliveries_path(data_dir)
    output = create_scratch_folder(spark, "cards")
    process.process_files(spark, source_path, output)
    history_path = table_path(output, process.HISTORY, "csv")
    prepared_df = process.prepare_card_files(
        spark, history_path, source_path, output
    ).table
    return prepared_df.select(*RECORD_KEY, *_PREPARED_CARD_COLUMNS)


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form features for each race card entry from the dog's past results."""
    return _build_prepared_cards(spark, data_dir, ProcessSettings())


def recent_card_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute race card features with all averages limited to the dog's last five results."""
    settings = ProcessSettings(
        win_rate=_RECENT_FORM_CONFIG,
        average_position=_RECENT_FORM_CONFIG,
        weight=_RECENT_FORM_CONFIG,
        distance=_RECENT_FORM_CONFIG,
    )
    return _build_prepared_cards(spark, data_dir, settings)


def previous_race_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dog's prior races, overall and at the same dog grade, race grade and distance."""
    return _compute_form(
        spark,
        data_dir,
        form.race_count(),
        form.dog_grade_count(),
        form.race_grade_count(),
        form.race_count(DISTANCE),
    )


def _compute_win_rate_and_position(
    spark: SparkSession, data_dir: str, lookback: int | None
) -> DataFrame:
    builders = (form.win_rate, form.average_position)
    features = (
        builder(group_col, lookback)
        for group_col in (None, DISTANCE)
        for builder in builders
    )
    return _compute_form(spark, data_dir, *features)


def career_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and average position over all prior races, overall and by distance."""
    return _compute_win_rate_and_position(spark, data_dir, None)


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and average position over the last five races, overall and by distance."""
    return _compute_win_rate_and_position(spark, data_dir, RECENT_RACES)


def weight_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight change since the last race, average weight and deviation from that average."""
    return _compute_form(spark, data_dir, form.weight_change(), form.average_weight())


def recent_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weight over the dog's last five races and the current deviation from it."""
    return _compute_form(spark, data_dir, form.average_weight(RECENT_RACES))


def grade_counts_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dog's prior races that match both the current grade and distance."""
    return _compute_form(
        spark, data_dir, form.dog_grade_count(DISTANCE), form.race_grade_count(DISTANCE)
    )


def form_by_track_and_trap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dog's prior race count, win rate and average position by track and by trap."""
    builders = (form.race_count, form.win_rate, form.average_position)
    return _compute_form(
        spark,
        data_dir,
        *(builder(key) for key in ("track", "clean_trap") for builder in builders)
    )


def distance_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dog's performance at the current distance, over all and the last five such runs."""
    recent_feature = form.distance_record(RECENT_RACES, prefix="recent_")
    return _compute_form(spark, data_dir, form.distance_record(), recent_feature)


def card_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's missing rate and median between the history and the prepared cards."""
    results_df = inputs.results(spark, data_dir)
    cards_df = inputs.read_race_cards(spark, data_dir)
    return audits.feature_drift(
        process_results(results_df), prepare_cards(results_df, cards_df)
    )
