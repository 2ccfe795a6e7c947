"""Jobs to ingest delivered files into raw tables and to validate their rows."""

from collections.abc import Mapping

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from trackform.errors import InputError, require_columns
from trackform.operators import audits
from trackform.plans.outcome import JobResult, write_job_report
from trackform.sources import deliveries
from trackform.sources.storage import stage
from trackform.sources.tables import read_cards, read_results, write_tables

RAW_TABLES = {"results": "raw_results", "card": "raw_cards"}


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "results",
    encoding: str = "latin-1",
    *,
    columns: Mapping[str, str] | None = None,
) -> JobResult:
    """Load a folder or table of delivered CSV files and quarantine malformed records.

    Writes ``raw_results`` or ``raw_cards`` and its quarantine table. Both are overwritten, so
    reruns are idempotent.
    """
    if kind not in RAW_TABLES:
        raise InputError(
            f"Unknown kind of file {kind!r}; use {' or '.join(RAW_TABLES)}"
        )
    table_name = RAW_TABLES[kind]
    files_df = deliveries.read_deliveries(spark, source, kind)
    records_df = deliveries.split_records(files_df, kind, encoding, columns)
    observation = Observation()
    n_accepted = count_if(col("reason").isNull()).alias("accepted_records")
    observed_df = records_df.observe(
        observation, n_accepted, count("reason").alias("quarantined_records")
    )
    records_df = stage(observed_df, "records")
    accepted_df, _ = write_tables(
        {
            table_name: deliveries.get_valid_records(records_df),
            f"{table_name}_quarantine": deliveries.get_quarantined_records(records_df),
        },
        output,
    )
    return write_job_report(f"ingest_{kind}", output, accepted_df, **observation.get)


def validate_rows(
    spark: SparkSession,
    results: str,
    cards: str,
    output: str,
    strict: bool = False,
    encoding: str = "latin-1",
) -> JobResult:
    """Separate raw rows with an unparseable date, trap, prize or race number from valid rows.

    Writes the ``problems`` table, the rejected rows with their problems, and the valid rows
    unchanged. A ``strict`` run then fails if any problem was found.
    """
    raw_results_df = read_results(spark, results, encoding, numbered=True)
    raw_cards_df = read_cards(spark, cards, encoding)
    require_columns(raw_results_df, ["race_date", "trap", "prize"], "the results")

    checked_tables = {
        "results": raw_results_df.withColumn("problems", audits.result_problems()),
        "cards": raw_cards_df.withColumn("problems", audits.card_problems()),
    }
    is_valid = size("problems") == 0
    rejected_tables = {
        f"rejected_{name}": df.filter(~is_valid) for name, df in checked_tables.items()
    }
    valid_tables = {
        f"valid_{name}": df.filter(is_valid).drop("problems")
        for name, df in checked_tables.items()
    }
    rejected_results_df, rejected_cards_df, *_ = write_tables(
        rejected_tables | valid_tables, output
    )
    (problems_df,) = write_tables(
        {"problems": audits.list_problems(rejected_results_df, rejected_cards_df)},
        output,
    )

    counts = dict(sorted(problems_df.groupBy("problem").count().collect()))
    job_result = write_job_report("validate_rows", output, problems_df, problems=counts)
    if strict and counts:
        raise InputError(
            f"Rows were rejected: {counts}; see the problems table in {output}"
        )
    return job_result
