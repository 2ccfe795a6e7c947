"""Data quality checks that report invalid, corrected and anomalous raw and processed rows."""

import unicodedata
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    decode,
    explode,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trackform.functions import fields
from trackform.functions.identifiers import RACE_KEY_COLUMNS, format_month, race_id
from trackform.functions.text import WHITESPACE_PATTERN, finite_or_null, has_content
from trackform.operators.cleaning import CLEANERS, clean
from trackform.operators.quantiles import exact_quantiles
from trackform.operators.skew import repartition_by_keys, sketch_shard
from trackform.operators.summaries import aggregate_per_column
from trackform.schemas import CLEANED_SCHEMA, DOG_COLUMN, FEATURE_COLUMNS
from trackform.session import run_concurrently
from trackform.sources.storage import stage

_SKETCH_BITS = 14


def _raw_place_column(legacy: bool) -> Column:
    return fields.strip_zeros_and_periods(col("pos")) if legacy else col("pos")


def is_replaced_place(*, legacy: bool = False) -> Column:
    return fields.is_place_out_of_range(_raw_place_column(legacy))


def replaced_places(
    results_df: DataFrame,
    row_key: Sequence[str] = ("entry_id",),
    *,
    legacy: bool = False,
) -> DataFrame:
    """Return the results whose finishing place is out of range, with the replacement value."""
    return results_df.filter(is_replaced_place(legacy=legacy)).select(
        *row_key,
        "pos",
        fields.parse_raw_place(_raw_place_column(legacy)).alias("parsed_position"),
        lit(fields.LAST_PLACE).alias("clean_position"),
    )


def _build_problems_array(checks: Mapping[str, tuple[str, Column]]) -> Column:
    problem_structs = (
        when(
            failed,
            struct(lit(problem).alias("problem"), col(source_col).alias("raw_value")),
        )
        for problem, (source_col, failed) in checks.items()
    )
    return array_compact(array(*problem_structs))


def _invalid_date_check(parsed_date: Column | None = None) -> tuple[str, Column]:
    raw_date = col("race_date")
    parsed_date = fields.race_date(raw_date) if parsed_date is None else parsed_date
    return "race_date", parsed_date.isNull() & has_content(raw_date)


def result_problems() -> Column:
    """Return an array of a result's ``(problem, raw_value)`` errors, which strict mode rejects."""
    prize = col("prize")
    return _build_problems_array(
        {
            "bad_date": _invalid_date_check(),
            "bad_trap": ("trap", fields.trap(col("trap")).isNull()),
            "bad_prize": ("prize", fields.prize(prize).isNull() & has_content(prize)),
        }
    )


def card_problems(parsed_date: Column | None = None) -> Column:
    """Return an array of a card's ``(problem, raw_value)`` errors, which strict mode rejects.

    Pass ``parsed_date`` if the card's date was parsed with non-default formats.
    """
    missing_race_number = fields.race_number(col("race_name")).isNull()
    return _build_problems_array(
        {
            "bad_date": _invalid_date_check(parsed_date),
            "no_race_number": ("race_name", missing_race_number),
        }
    )


def list_problems(results_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Explode ``problems`` into rows of ``source``, ``row_id``, ``problem`` and ``raw_value``."""

    def explode_problems(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), col(id_col).alias("row_id"), inline("problems")
        )

    return explode_problems(results_df, "result", "entry_id").union(
        explode_problems(cards_df, "card", "card_id")
    )


def cleaning_coverage(results_df: DataFrame) -> DataFrame:
    """Count the null, unparseable and valid source values for each cleaned column."""

    def build_metrics(name: str) -> dict[str, Column]:
        n_non_null = count(CLEANERS[name].source)
        n_valid = count(name)
        return {
            "n_source_null": count("*") - n_non_null,
            "n_unreadable": n_non_null - n_valid,
            "n_clean": n_valid,
            "has_values": n_valid > 0,
        }

    return aggregate_per_column(
        clean(results_df), CLEANED_SCHEMA, "column_name", build_metrics
    )


def arrival_quality(cleaned_df: DataFrame) -> DataFrame:
    """Count the total, unparseable, corrected and late-arriving results per load date."""
    load_day = col("loaded_at").cast("date")
    return cleaned_df.groupBy(load_day.alias("load_day")).agg(
        count("*").alias("n_rows"),
        count_if(col("clean_date").isNull()).alias("n_undated"),
        count_if(col("clean_position").isNull()).alias("n_unplaced"),
        count_if(col("clean_est_time").isNull()).alias("n_untimed"),
        count_if(fields.is_place_out_of_range(col("pos"))).alias("n_replaced"),
        count_if(datediff(load_day, "clean_date") >= 2).alias("n_late"),
    )


def find_suspect_races(cleaned_df: DataFrame) -> DataFrame:
    """Find races with too many runners, duplicate dogs, no single winner or mixed distances."""
    return (
        cleaned_df.groupBy(*RACE_KEY_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            (count(DOG_COLUMN) - count_distinct(DOG_COLUMN)).alias("n_repeated"),
            count_if(col("clean_position") == 1).alias("n_winners"),
            count_distinct("clean_distance").alias("n_distances"),
            least(*map(count, RACE_KEY_COLUMNS)).alias("n_identified"),
        )
        .filter(col("n_identified") > 0)
        .filter(
            (col("n_rows") > fields.LAST_PLACE)
            | (col("n_repeated") > 0)
            | (col("n_winners") != 1)
            | (col("n_distances") > 1)
        )
        .select(
            race_id().alias("race_id"),
            "n_rows",
            "n_repeated",
            "n_winners",
            "n_distances",
        )
    )


def _normalise_name(name: Column) -> Column:
    """Normalise a name's Unicode form (NFC), whitespace and case."""

    @arrow_udf("string")
    def to_nfc(names: pa.Array) -> pa.Array:
        normalised = [
            name and unicodedata.normalize("NFC", name) for name in names.to_pylist()
        ]
        return pa.array(normalised, names.type)

    return lower(trim(regexp_replace(to_nfc(name), f"{WHITESPACE_PATTERN}+", " ")))


def _to_mojibake(name: Column) -> Column:
    """Decode a name's UTF-8 bytes as Latin-1 to reproduce an encoding error."""
    return decode(name.cast("binary"), "ISO-8859-1")


def find_unmatched_card_dogs(results_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Find dogs on cards with no exact name match in the results, and count their near matches.

    Both tables are first aggregated to distinct names. Near matches are found with an equi-join on
    normalised and mojibake variants of each name.
    """
    name = col(DOG_COLUMN)

    def count_by_name(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.filter(name.isNotNull())
            .groupBy(DOG_COLUMN)
            .agg(count("*").alias(count_col))
        )

    def explode_join_keys(**variants: Column) -> Column:
        map_args = (
            arg
            for match_type, variant in variants.items()
            for arg in (lit(match_type), variant)
        )
        return explode(create_map(*map_args)).alias("way", "spelling")

    def count_matches(*match_types: str) -> Column:
        return zeroifnull(F.sum(when(col("way").isin(*match_types), col("n_results"))))

    normalised = col("alike")
    mojibake = _to_mojibake(name)
    result_counts_df = (
        count_by_name(results_df, "n_results")
        .withColumn("alike", _normalise_name(name))
        .select(
            "n_results",
            explode_join_keys(
                exact=name, alike=normalised, card_misread=mojibake, misread=name
            ),
        )
        .groupBy("way", "spelling")
        .agg(F.sum("n_results").alias("n_results"))
    )
    return (
        count_by_name(cards_df, "n_cards")
        .withColumn("alike", _normalise_name(name))
        .select(
            DOG_COLUMN,
            "n_cards",
            explode_join_keys(
                exact=name, alike=normalised, card_misread=name, misread=mojibake
            ),
        )
        .join(result_counts_df, ["way", "spelling"], "left")
        .groupBy(DOG_COLUMN, "n_cards")
        .agg(
            count_matches("exact").alias("n_exact"),
            count_matches("alike").alias("n_lookalike_results"),
            count_matches("card_misread", "misread").alias("n_misread_results"),
        )
        .filter(col("n_exact") == 0)
        .drop("n_exact")
    )


def compare_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    join_key: str = "entry_id",
    tolerance: float = 1e-6,
    n_rows: int | None = None,
) -> DataFrame:
    """Compare the numeric columns of two versions of the same rows.

    Reports match and mismatch counts and the largest finite difference for each column.
    Partitioning depends on the row count; pass an approximate ``n_rows`` to avoid counting.
    """
    n_rows = left_df.count() if n_rows is None else n_rows
    renamed_df = right_df.select(
        join_key, *(col(name).alias(f"_their_{name}") for name in columns)
    )

    def build_metrics(name: str) -> dict[str, Column]:
        left = col(name).cast("double")
        right = col(f"_their_{name}").cast("double")
        abs_diff = F.abs(left - right)
        is_mismatch = (left != right) & (abs_diff > tolerance)
        n_null_diffs = count_if(left.isNull() != right.isNull())
        n_value_diffs = count_if(is_mismatch)
        return {
            "n_equal": count("*") - n_null_diffs - n_value_diffs,
            "n_null_differs": n_null_diffs,
            "n_value_differs": n_value_diffs,
            "max_difference": F.max(when(is_mismatch, finite_or_null(abs_diff))),
        }

    joined_df = repartition_by_keys(
        left_df.select(join_key, *columns), n_rows, join_key
    ).join(repartition_by_keys(renamed_df, n_rows, join_key), join_key)
    return aggregate_per_column(joined_df, columns, "column_name", build_metrics)


def feature_drift(
    history_df: DataFrame,
    cards_df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compare each feature's missing rate and exact median between history and prepared cards."""
    datasets = {"history": history_df, "card": cards_df}

    def profile_dataset(dataset_name: str) -> DataFrame:
        n_missing = col("n_gaps")
        staged_df = stage(datasets[dataset_name].select(*features), dataset_name)
        return exact_quantiles(staged_df, features, [0.5]).select(
            col("name").alias("feature"),
            try_divide(n_missing, n_missing + col("n_finite")).alias(
                f"{dataset_name}_missing_share"
            ),
            col("quantiles")[0].alias(f"{dataset_name}_median"),
        )

    history_stats_df, card_stats_df = run_concurrently(
        history_df.sparkSession, profile_dataset, datasets, len(datasets)
    )
    return history_stats_df.join(card_stats_df, "feature").select(
        "feature",
        "history_missing_share",
        "card_missing_share",
        "history_median",
        "card_median",
    )


def estimate_distinct_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count dated rows and estimate their distinct dogs and races, per month and overall (``all``).

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect an estimate.
    They are exact up to 16,384 distinct values and have a standard error of 0.8% beyond that.
    """
    sketch_inputs = {"approx_dogs": col(DOG_COLUMN), "approx_races": race_id()}
    sketches = (
        theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS).alias(
            name
        )
        for name, value in sketch_inputs.items()
    )
    return (
        cleaned_df.withColumn("shard", sketch_shard())
        .groupBy(format_month(col("clean_date")).alias("month"), "shard")
        .agg(count("clean_date").alias("n_rows"), *sketches)
        .filter(col("n_rows") > 0)
        .withColumn("race_month", explode(array("month", lit("all"))))
        .groupBy("race_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
