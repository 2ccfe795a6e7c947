"""Queries that upsert corrections and late-arriving results into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from trackform.plans import updates
from trackform.queries import inputs
from trackform.schemas import RESULT_FIELDS
from trackform.sources.storage import create_scratch_folder


def merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the raw results, marking each row as kept, updated or inserted."""
    results_path = inputs.results_path(data_dir)
    updates_path = inputs.updates_path(data_dir)
    merged_df = updates.merge_updates(
        spark, results_path, updates_path, create_scratch_folder(spark, "merge")
    ).table
    return merged_df.select("entry_id", *RESULT_FIELDS, "outcome")


def refresh_form_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed history after all updates, flagging the recomputed rows."""
    results_path = inputs.results_path(data_dir)
    updates_path = inputs.updates_path(data_dir)
    output_dir = create_scratch_folder(spark, "refresh")
    history_df = updates.refresh_history(
        spark, results_path, updates_path, output_dir
    ).table
    return history_df.select("entry_id", *inputs.PROCESSED, "is_refreshed")
