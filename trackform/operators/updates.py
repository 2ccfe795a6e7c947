"""Resolve corrections and late-arriving results, and recompute the form they invalidate."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, row_number, when

from trackform.errors import InputError
from trackform.operators.form import CAREER_TIMELINE
from trackform.operators.history import cleaned_results, process_results
from trackform.operators.skew import (
    repartition_by_keys,
    salted_join,
    build_sort_key,
    split_by_keys,
)
from trackform.schemas import DOG_COLUMN, RESULT_FIELDS, RESULTS_SCHEMA
from trackform.settings import ProcessSettings
from trackform.sources.storage import stage


def resolve_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updates to apply, deduplicated by ``entry_id``, with their ``outcome``.

    The latest ``loaded_at`` wins. On a tie, an update takes precedence over the stored row, and a
    higher ``update_id`` over a lower one. ``replaced_dog`` is the dog name on the replaced row.
    """
    # Each task keeps only its latest version of an entry before the shuffle.
    newest_first = Window.partitionBy("entry_id").orderBy(
        desc("loaded_at"), desc("update_id")
    )
    latest_df = updates_df.withColumn("_age", row_number().over(newest_first)).filter(
        "_age = 1"
    )
    current_df = stored_df.select(
        "entry_id",
        col("loaded_at").alias("_stored_at"),
        col(DOG_COLUMN).alias("replaced_dog"),
    )
    is_new = col("_stored_at").isNull()
    return (
        latest_df.join(current_df, "entry_id", "left")
        .filter(is_new | (col("loaded_at") >= col("_stored_at")))
        .select(
            *RESULTS_SCHEMA,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
            "replaced_dog",
        )
    )


def require_per_dog_form(settings: ProcessSettings) -> None:
    """Raise ``InputError`` if any enabled setting requires a full run.

    Form can be recomputed per dog only if dogs are independent and every row is stored.
    """
    full_run_options = {
        "legacy_arithmetic": settings.legacy_arithmetic,
        "remove_invalid_positions": settings.timed_only,
        "skip_empty_features": settings.skip_empty_features,
        "date_layouts: infer": settings.dates.is_inferred,
        "strict": settings.strict,
    }
    if enabled := [name for name, is_enabled in full_run_options.items() if is_enabled]:
        raise InputError(
            f"Only a full run of the processing job offers {', '.join(enabled)}"
        )


def split_stale_rows(
    history_df: DataFrame, resolved_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows to reprocess and the rows of ``history_df`` that are unaffected.

    The rows to reprocess are the resolved updates and all other rows of the affected dogs.
    """
    affected_dogs_df = (
        resolved_df.select(explode(array(DOG_COLUMN, "replaced_dog")).alias(DOG_COLUMN))
        .dropna()
        .distinct()
    )
    matched_df, unmatched_df = split_by_keys(
        history_df, stage(affected_dogs_df, "touched"), row_key=["entry_id"]
    )
    updated_ids_df = resolved_df.select("entry_id")
    unchanged_df = matched_df.select(*RESULTS_SCHEMA).join(
        updated_ids_df, "entry_id", "left_anti"
    )
    # Replacing a row affects its dog, so an unmatched row can only be replaced if its dog is null.
    null_dog_df = history_df.filter(col(DOG_COLUMN).isNull()).join(
        updated_ids_df, "entry_id", "left_anti"
    )
    unaffected_df = null_dog_df.unionByName(
        unmatched_df.filter(col(DOG_COLUMN).isNotNull())
    )
    return resolved_df.select(*RESULTS_SCHEMA).unionByName(unchanged_df), unaffected_df


def has_distinct_ids(history_df: DataFrame, resolved_df: DataFrame) -> bool:
    """Return whether ``entry_id`` is non-null in both inputs and unique in ``history_df``."""
    ids_df = history_df.select("entry_id").union(
        resolved_df.select("entry_id").filter("entry_id IS NULL")
    )
    counts_df = (
        repartition_by_keys(ids_df, history_df.count(), "entry_id")
        .groupBy("entry_id")
        .count()
    )
    return counts_df.filter("count > 1 OR entry_id IS NULL").count() == 0


def recompute_form_for_new_results(
    history_df: DataFrame, new_results_df: DataFrame, settings: ProcessSettings
) -> DataFrame:
    """Compute form for the new results and for the stored rows that they invalidate.

    A dog's rows before its earliest new result keep their form. They are used only as history, with
    their stored cleaned columns and without their raw text.
    """
    sort_key = build_sort_key(CAREER_TIMELINE.order)
    cleaned_df = cleaned_results(new_results_df.select(*RESULTS_SCHEMA), settings)
    earliest_df = cleaned_df.groupBy(DOG_COLUMN).agg(F.min(sort_key).alias("_from"))
    affected_df = salted_join(
        history_df, earliest_df, [DOG_COLUMN], "inner", row_key=["entry_id"]
    )

    is_stale = sort_key > col("_from")
    raw_columns = {
        name: when(is_stale, col(name)) for name in RESULT_FIELDS if name != DOG_COLUMN
    }
    combined_df = cleaned_df.withColumn("_is_stale", lit(True)).unionByName(
        affected_df.withColumns(raw_columns).select(
            *cleaned_df.columns, is_stale.alias("_is_stale")
        )
    )
    recomputed_df = process_results(
        stage(combined_df, "stale"), replace(settings, cleaned=())
    )
    return recomputed_df.filter("_is_stale").drop("_is_stale")
