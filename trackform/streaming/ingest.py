"""Streaming jobs that ingest delivered files and clean incoming results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, split, xxhash64

from trackform import schemas
from trackform.operators.audits import arrival_quality
from trackform.operators.cleaning import clean
from trackform.plans.ingest import RAW_TABLES
from trackform.sources import deliveries
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.storage import stage
from trackform.streaming.runner import (
    MicroBatch,
    TriggerSettings,
    run_upsert_stream,
    read_stream,
)


def _read_file_stream(
    spark: SparkSession, source: str, pace: TriggerSettings
) -> DataFrame:
    if deliveries.is_delivery_table(spark, source):
        return read_stream(spark, source, schemas.DELIVERIES_SCHEMA, pace)
    files_df = pace.reader(spark).load(
        source,
        format="binaryFile",
        schema=deliveries.BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    file_id = xxhash64(deliveries.relative_path(spark, source))
    return deliveries.as_deliveries(
        files_df, file_id, element_at(split("path", "/"), -2)
    )


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    encoding: str = "latin-1",
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Ingest result and card files as they arrive, tracking per-file record counts in ``ledger``.

    ``source`` is a deliveries table, or a directory with ``results`` and ``card`` subdirectories.
    Records are appended to ``raw_results``, ``raw_cards`` and ``quarantine``. Spark skips zero-byte
    files when listing a directory, so they only appear in the ledger when ``source`` is a table.
    """

    def ingest_batch(batch: MicroBatch) -> DataFrame:
        files_df = batch.rows
        status_dfs = []
        quarantined_dfs = []
        for kind, table_name in RAW_TABLES.items():
            records_df = deliveries.split_records(
                files_df.filter(col("kind") == kind), kind, encoding
            )
            records_df = stage(records_df, "records")
            batch.append(
                deliveries.get_valid_records(records_df), f"{output}/{table_name}"
            )
            status_dfs.append(
                records_df.select(
                    "file_id", col("reason").isNull().alias("is_accepted")
                )
            )
            quarantined_dfs.append(deliveries.get_quarantined_records(records_df))
        batch.append(reduce(DataFrame.union, quarantined_dfs), f"{output}/quarantine")
        counts_df = (
            reduce(DataFrame.union, status_dfs)
            .groupBy("file_id")
            .agg(
                count_if("is_accepted").alias("n_accepted"),
                count_if(~col("is_accepted")).alias("n_quarantined"),
            )
        )
        file_metadata_df = files_df.select("file_id", "kind", "file_name")
        return file_metadata_df.join(counts_df, "file_id", "left").fillna(0)

    stream_df = _read_file_stream(spark, source, pace).filter(
        col("kind").isin(*RAW_TABLES)
    )
    return run_upsert_stream(
        stream_df, KeyedTable(spark, f"{output}/ledger", "file_id"), ingest_batch, pace
    )


def clean_results(
    spark: SparkSession,
    results: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Clean results as they arrive and count late or unparseable rows per load day.

    Rows are appended to ``cleaned_results``; counts are upserted into ``arrival_quality``.
    """
    quality_table = KeyedTable(spark, f"{output}/arrival_quality", "load_day")

    def clean_and_count(batch: MicroBatch) -> DataFrame:
        counts_df = arrival_quality(
            batch.append(clean(batch.rows), f"{output}/cleaned_results")
        )
        if not quality_table.exists():
            return counts_df
        sum_exprs = (
            F.sum(name).alias(name) for name in counts_df.columns if name != "load_day"
        )
        return (
            counts_df.unionByName(quality_table.read())
            .groupBy("load_day")
            .agg(*sum_exprs)
        )

    stream_df = read_stream(spark, results, schemas.RESULTS_SCHEMA, pace)
    return run_upsert_stream(stream_df, quality_table, clean_and_count, pace)
