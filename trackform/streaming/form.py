"""Streaming jobs that update dog form. No watermark is set, so late results are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from trackform.operators.cleaning import clean
from trackform.operators.form import current_form
from trackform.operators.updates import require_per_dog_form
from trackform.schemas import DOG_COLUMN, RESULTS_SCHEMA
from trackform.settings import ProcessSettings
from trackform.sources.keyed_table import KeyedTable
from trackform.streaming.careers import CareerStore
from trackform.streaming.runner import TriggerSettings, run_upsert_stream, read_stream


def process_races(
    spark: SparkSession,
    results: str,
    output: str,
    settings: ProcessSettings = ProcessSettings(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update ``history``, recomputing subsequent form when a result arrives late.

    Regardless of history size, each micro-batch reads only the rows for the dogs it contains,
    starting from their earliest incoming result.
    """
    require_per_dog_form(settings)
    career_store = CareerStore(spark, f"{output}/history", settings)
    stream_df = read_stream(spark, results, RESULTS_SCHEMA, pace)
    return run_upsert_stream(
        stream_df,
        career_store.results,
        lambda batch: career_store.add(batch.staged(), batch.tag),
        pace,
    )


def dog_form(
    spark: SparkSession,
    results: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update each dog's ``current_form``. Streaming state is a few numbers per dog."""
    form_updates_df = current_form(
        clean(read_stream(spark, results, RESULTS_SCHEMA, pace))
    )
    table = KeyedTable(spark, f"{output}/current_form", DOG_COLUMN)
    return run_upsert_stream(
        form_updates_df, table, lambda batch: batch.rows, pace, "update"
    )
