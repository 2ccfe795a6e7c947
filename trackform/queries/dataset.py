"""Queries that export, validate, impute and split the training dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackform.models.store import ModelStore
from trackform.operators import dataset, splits
from trackform.operators.cleaning import clean
from trackform.operators.history import process_results
from trackform.plans import datasets, process
from trackform.queries import inputs
from trackform.schemas import FEATURE_COLUMNS
from trackform.settings import BY_DATE, BY_RACE, BY_ROW, LabelSettings
from trackform.sources.storage import create_scratch_folder
from trackform.sources.tables import table_path

# Candidate columns for additional model features.
PROPOSED_FEATURES = ("clean_going", "clean_grade", "race_grade", "track", "clean_trap")
# Fill value for missing race times, in seconds: roughly a slow run over the standard distance.
DEFAULT_TIME = 30.0


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.open_archive(spark, data_dir).labelled()


def export_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed results as a training dataset of identifiers, target and features."""
    output = create_scratch_folder(spark, "export")
    process.process_races(
        spark, inputs.results_path(data_dir), output, file_format="parquet"
    )
    return datasets.export_dataset(
        spark, table_path(output, process.HISTORY), output
    ).table


def screen_approved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which approved and proposed features in the processed history are usable by a model."""
    results_df = inputs.results(spark, data_dir)
    # Form columns are numeric, so only their schema is needed. An empty input avoids computing them.
    empty_history_df = process_results(results_df.filter(lit(False)))
    statuses = dataset.get_feature_statuses(
        empty_history_df, (*FEATURE_COLUMNS, *PROPOSED_FEATURES)
    )
    return dataset.screen_features(clean(results_df), statuses)


def align_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive entries that are missing or mismatched across features, targets and identifiers."""
    archive = inputs.open_archive(spark, data_dir)
    return dataset.find_misaligned_entries(
        archive.features(), archive.targets(), archive.identifiers()
    )


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's row counts, mismatches, missing values and strict validation result."""
    return datasets.check_dataset(inputs.open_archive(spark, data_dir)).table


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing, infinite and finite values over the labelled rows."""
    return dataset.profile_features(_read_labelled(spark, data_dir))


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median over the labelled rows and count the values to impute."""
    output = create_scratch_folder(spark, "medians")
    return datasets.fit_medians(inputs.open_archive(spark, data_dir), output).table


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median over the labelled rows in a single pass."""
    medians_df = dataset.approximate_medians(_read_labelled(spark, data_dir))
    return medians_df.select(
        "feature", "n_finite", col("median_value").alias("approx_median")
    )


def fill_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all targets, filling missing times with ``DEFAULT_TIME``."""
    targets_df = inputs.open_archive(spark, data_dir).targets()
    labelled_df = dataset.label_targets(
        targets_df, LabelSettings(fill_value=DEFAULT_TIME)
    )
    target_time = col(dataset.LABEL).alias("target_time")
    return labelled_df.select(
        "entry_id", "race_id", "clean_position", target_time, "was_filled"
    )


def apply_stored_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the archive's missing feature values with the latest model's stored medians."""
    store = ModelStore(spark, data_dir)
    features_df = dataset.select_features(
        inputs.open_archive(spark, data_dir).features(), FEATURE_COLUMNS
    )
    imputed_df = dataset.impute_missing(
        features_df, store.medians(store.find()), FEATURE_COLUMNS
    )
    dataset.require_no_missing(imputed_df, FEATURE_COLUMNS)
    return imputed_df


def holdout_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded random 20% of the labelled rows as the test set."""
    return splits.hold_out(_read_labelled(spark, data_dir), BY_ROW).select(
        "entry_id", "is_test"
    )


def holdout_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded random 20% of races as the test set, keeping each race's rows together."""
    split_df = splits.hold_out(_read_labelled(spark, data_dir), BY_RACE)
    return split_df.select("entry_id", "race_id", "is_test")


def holdout_latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest race days covering 20% of the labelled rows as the test set."""
    split_df = splits.hold_out(_read_labelled(spark, data_dir), BY_DATE)
    return split_df.select("entry_id", "race_day", "is_test")


def folds_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled rows to five cross-validation folds."""
    return splits.deal_folds(_read_labelled(spark, data_dir), BY_ROW).select(
        "entry_id", "fold_no"
    )


def folds_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign races to five cross-validation folds, keeping each race's rows together."""
    folds_df = splits.deal_folds(_read_labelled(spark, data_dir), BY_RACE)
    return folds_df.select("entry_id", "race_id", "fold_no")


def folds_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split race days into blocks 0-5; fold k validates on block k and trains on earlier blocks."""
    folds_df = splits.deal_folds(_read_labelled(spark, data_dir), BY_DATE)
    return folds_df.select("entry_id", "race_day", col("fold_no").alias("block_no"))
