"""Jobs to upsert corrections and late-arriving results into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackform.errors import InputError, require_columns
from trackform.operators.history import process_results
from trackform.operators.updates import (
    has_distinct_ids,
    require_per_dog_form,
    split_stale_rows,
    resolve_updates,
)
from trackform.plans.outcome import JobResult, write_job_report
from trackform.schemas import RESULTS_SCHEMA
from trackform.settings import ProcessSettings
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.storage import exists, stage
from trackform.sources.tables import read_results


def _read_full_results(
    spark: SparkSession,
    path: str,
    *id_columns: str,
    settings: ProcessSettings = ProcessSettings(),
) -> DataFrame:
    df = read_results(spark, path, settings.encoding, settings.columns)
    require_columns(df, [*id_columns, *RESULTS_SCHEMA], path)
    return df.select(
        *(col(name).cast("bigint") for name in id_columns), *RESULTS_SCHEMA
    )


def merge_updates(
    spark: SparkSession, results: str, updates: str, output: str
) -> JobResult:
    """Upsert new versions of results into the keyed table ``<output>/results``.

    The table is initialised from ``results`` if it does not exist. The returned ``outcome`` column
    shows whether this run kept, updated or inserted each row.
    """
    table = KeyedTable(spark, f"{output}/results", "entry_id")
    if not table.exists():
        table.replace(_read_full_results(spark, results))
    updates_df = _read_full_results(spark, updates, "update_id")
    resolved_df = stage(resolve_updates(table.read(), updates_df), "winners")
    n_stored = table.read().count()
    table.upsert(resolved_df.select(*RESULTS_SCHEMA))

    merged_df = table.read().join(
        resolved_df.select("entry_id", "outcome"), "entry_id", "left"
    )
    counts = {"updated": 0, "inserted": 0} | dict(
        resolved_df.groupBy("outcome").count().collect()
    )
    return write_job_report(
        "merge",
        output,
        merged_df.fillna({"outcome": "kept"}),
        kept=n_stored - counts["updated"],
        **counts,
    )


def refresh_history(
    spark: SparkSession,
    results: str,
    updates: str,
    output: str,
    settings: ProcessSettings = ProcessSettings(),
) -> JobResult:
    """Apply updates to the keyed table ``<output>/history``, recomputing only the affected dogs.

    The table is initialised from the processed ``results`` if it does not exist. The returned
    ``is_refreshed`` column shows whether this run rewrote each row.
    """
    require_per_dog_form(settings)
    table = KeyedTable(spark, f"{output}/history", "entry_id")
    if exists(spark, f"{table.path}.progress"):
        raise InputError(
            f"{table.path} is kept by a stream, which must stay its only writer"
        )
    if not table.exists():
        raw_df = _read_full_results(spark, results, settings=settings)
        table.replace(process_results(raw_df, settings))
    stored_df = table.read()
    updates_df = _read_full_results(spark, updates, "update_id", settings=settings)
    resolved_df = stage(resolve_updates(stored_df, updates_df), "winners")
    stale_df, unaffected_df = split_stale_rows(stored_df, resolved_df)
    stale_df = stage(stale_df, "stale")
    table.upsert(process_results(stale_df, settings))

    refreshed_df = table.last_upsert()
    refreshed_flag = lit(True).alias("is_refreshed")
    if refreshed_df is not None and has_distinct_ids(stored_df, resolved_df):
        # Same rows as table.read(), but avoids shuffling the whole table by entry_id.
        history_df = unaffected_df.unionByName(
            refreshed_df.select("*", refreshed_flag), allowMissingColumns=True
        )
    else:
        history_df = table.read().join(
            stale_df.select("entry_id", refreshed_flag), "entry_id", "left"
        )
    history_df = history_df.fillna({"is_refreshed": False})
    return write_job_report(
        "refresh",
        output,
        history_df,
        applied_updates=resolved_df.count(),
        refreshed_rows=stale_df.count(),
    )
