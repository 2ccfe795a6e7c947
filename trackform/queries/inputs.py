"""Paths and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackform.operators.cleaning import CLEANERS, clean
from trackform.plans.datasets import DatasetFolder
from trackform.schemas import CLEANED_SCHEMA, DOG_COLUMN, FORM_SCHEMA
from trackform.settings import INFER, DateSettings
from trackform.sources.tables import table_path

# Columns of a processed row, excluding its key and raw text columns.
PROCESSED = (DOG_COLUMN, "track", *CLEANED_SCHEMA, *FORM_SCHEMA)
# Partner sheets do not declare their date formats, so infer them per sheet.
SHEET_DATE_SETTINGS = DateSettings(INFER, source="sheet_id")


def results_path(data_dir: str) -> str:
    return table_path(data_dir, "race_results")


def cards_path(data_dir: str) -> str:
    return table_path(data_dir, "race_cards")


def partner_results_path(data_dir: str) -> str:
    return table_path(data_dir, "partner_results")


def updates_path(data_dir: str) -> str:
    return table_path(data_dir, "result_updates")


def deliveries_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_files")


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(results_path(data_dir))


def read_race_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(cards_path(data_dir))


def cleaned(spark: SparkSession, data_dir: str, *, legacy: bool = False) -> DataFrame:
    """Read the results and add all cleaned columns; Spark prunes those a query does not use."""
    return clean(results(spark, data_dir), CLEANERS, legacy=legacy)


def open_archive(spark: SparkSession, data_dir: str) -> DatasetFolder:
    return DatasetFolder(spark, data_dir, prefix="archive_")
