"""Queries that run each streaming job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from trackform.queries import inputs
from trackform.sources.storage import create_scratch_folder
from trackform.streaming import forecasts, form, ingest


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion log, with record and malformed record counts per delivered file."""
    output_dir = create_scratch_folder(spark, "stream")
    return ingest.ingest_files(spark, inputs.deliveries_path(data_dir), output_dir)


def stream_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, modified and late-arriving results per load date."""
    output_dir = create_scratch_folder(spark, "stream")
    return ingest.clean_results(spark, inputs.results_path(data_dir), output_dir)


def stream_process_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed history incrementally from the results stream."""
    output_dir = create_scratch_folder(spark, "stream")
    history_df = form.process_races(spark, inputs.results_path(data_dir), output_dir)
    return history_df.select("entry_id", *inputs.PROCESSED)


def stream_dog_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dog's current form incrementally from the results stream."""
    return form.dog_form(
        spark, inputs.results_path(data_dir), create_scratch_folder(spark, "stream")
    )


def stream_card_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict times and ranks for upcoming races incrementally from the race card stream."""
    results_path = inputs.results_path(data_dir)
    cards_path = inputs.cards_path(data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    return forecasts.card_forecasts(
        spark, results_path, cards_path, data_dir, output_dir
    )


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's error metrics per race month as actual times arrive."""
    archive = inputs.open_archive(spark, data_dir)
    features_path = archive.path("features")
    targets_path = archive.path("targets")
    output_dir = create_scratch_folder(spark, "stream")
    return forecasts.model_errors(
        spark, features_path, targets_path, data_dir, output_dir
    )
