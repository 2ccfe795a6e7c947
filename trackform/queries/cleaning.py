"""Queries that ingest, clean and audit raw race results and race cards."""

from pyspark.sql import DataFrame, SparkSession

from trackform.operators import audits
from trackform.operators.cleaning import SHEET_COLUMNS, clean
from trackform.operators.dates import infer_and_parse_dates
from trackform.operators.ordering import add_row_number
from trackform.plans import ingest
from trackform.plans.outcome import write_job_report
from trackform.queries import inputs
from trackform.schemas import DOG_COLUMN, HISTORY
from trackform.sources import deliveries
from trackform.sources.csv import read_csv, write_csv
from trackform.sources.storage import create_scratch_folder, stage
from trackform.sources.tables import ensure_parallelism

_TYPED_COLUMNS = (
    "clean_date",
    "clean_position",
    "clean_weight",
    "clean_est_time",
    "clean_going",
    "clean_grade",
)


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered result files, returning valid records and quarantining malformed ones."""
    output = create_scratch_folder(spark, "ingest")
    return ingest.ingest_files(
        spark, inputs.deliveries_path(data_dir), output, "results"
    ).table


def ingest_card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered card files, returning valid records and quarantining malformed ones."""
    output = create_scratch_folder(spark, "ingest")
    return ingest.ingest_files(
        spark, inputs.deliveries_path(data_dir), output, "card"
    ).table


def broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined records with their raw text, for reporting back to the track."""

    def read_quarantined(kind: str) -> DataFrame:
        files_df = deliveries.read_deliveries(
            spark, inputs.deliveries_path(data_dir), kind
        )
        return deliveries.get_quarantined_records(
            deliveries.split_records(files_df, kind)
        )

    return read_quarantined("results").union(read_quarantined("card"))


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's date, position, weight, time, going and grade into typed columns."""
    return inputs.cleaned(spark, data_dir).select("entry_id", *_TYPED_COLUMNS)


def parse_race_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distance, race number and race grade from each race name."""
    cleaned_df = inputs.cleaned(spark, data_dir)
    return cleaned_df.select("entry_id", "clean_distance", "race_number", "race_grade")


def clean_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed result sheet columns, including trap, prize money and winning time."""
    return inputs.cleaned(spark, data_dir).select("entry_id", *SHEET_COLUMNS)


def guess_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's date using formats inferred from the whole column."""
    return infer_and_parse_dates(
        inputs.results(spark, data_dir).select("entry_id", "race_date")
    )


def guess_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner result dates, inferring the day/month order separately for each sheet."""
    df = spark.read.parquet(inputs.partner_results_path(data_dir))
    df = df.select("entry_id", "sheet_id", "race_date")
    return infer_and_parse_dates(df, inputs.SHEET_DATE_SETTINGS)


def audit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose position is outside 1-6 and treated as last, and report the count."""
    replaced_df = audits.replaced_places(inputs.results(spark, data_dir))
    output = create_scratch_folder(spark, "audit")
    return write_job_report(
        "audit_positions", output, replaced_df, replaced_places=replaced_df.count()
    ).table


def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error that would reject a result or card in strict mode."""
    return ingest.validate_rows(
        spark,
        inputs.results_path(data_dir),
        inputs.cards_path(data_dir),
        create_scratch_folder(spark, "validate"),
    ).table


def cleaning_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and valid values for each cleaned column."""
    return audits.cleaning_coverage(inputs.results(spark, data_dir))


def audit_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return races whose rows fail consistency checks."""
    return audits.find_suspect_races(inputs.cleaned(spark, data_dir))


def card_dogs_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card dogs with no matching results, with counts of results under name variants."""
    return audits.find_unmatched_card_dogs(
        inputs.results(spark, data_dir), inputs.read_race_cards(spark, data_dir)
    )


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned results to CSV and read them back with the declared schema."""
    path = f"{create_scratch_folder(spark, 'handover')}/cleaned.csv"
    # Multiline CSV files are not splittable, so write enough files to parallelize the read.
    cleaned_df = clean(
        ensure_parallelism(inputs.results(spark, data_dir)), _TYPED_COLUMNS
    )
    write_csv(
        cleaned_df.select(
            "entry_id", "track", "race_name", DOG_COLUMN, "prize", *_TYPED_COLUMNS
        ),
        path,
    )
    return read_csv(spark, path, HISTORY)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each runner a global row number ordered by date, track and race number."""
    sort_columns = ["clean_date", "track", "race_number"]
    staged_df = stage(
        inputs.cleaned(spark, data_dir).select("entry_id", *sort_columns), "cleaned"
    )
    return add_row_number(staged_df, [*sort_columns, "entry_id"]).select(
        "entry_id", "row_no", *sort_columns
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dogs and races, per month and overall."""
    return audits.estimate_distinct_counts(inputs.cleaned(spark, data_dir))
