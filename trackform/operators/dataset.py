"""Build and validate the training dataset: features, targets and identifiers keyed by ``entry_id``."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from trackform.errors import InputError, require_columns
from trackform.functions.text import finite_or_null, number
from trackform.operators.quantiles import approximate_quantiles, exact_quantiles
from trackform.operators.summaries import aggregate_per_column
from trackform.schemas import FEATURE_COLUMNS
from trackform.settings import LabelSettings
from trackform.sources.tables import create_small_dataframe

LABEL = "actual_time"
KEPT = "kept"
ABSENT = "absent"
NOT_NUMERIC = "not_numeric"

_DEFAULT_LABEL_SETTINGS = LabelSettings()
_N_EXAMPLES = 5
# Approximate medians have a relative rank error of at most 1 / accuracy.
_MEDIAN_ACCURACY = 2_000


def get_feature_statuses(
    df: DataFrame, approved_features: Sequence[str]
) -> dict[str, str]:
    """Classify each approved feature as kept, absent or not numeric, using only the schema."""
    column_types = {field.name: field.dataType for field in df.schema}

    def get_status(name: str) -> str:
        if name not in column_types:
            return ABSENT
        return KEPT if isinstance(column_types[name], NumericType) else NOT_NUMERIC

    return {name: get_status(name) for name in approved_features}


def screen_features(df: DataFrame, statuses: Mapping[str, str]) -> DataFrame:
    """Return a status table, with the first five distinct values of each non-numeric feature."""
    status_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, position, status)
            for position, (name, status) in enumerate(statuses.items(), 1)
        ],
        "feature string, feature_no int, status string",
    )
    non_numeric = [name for name, status in statuses.items() if status == NOT_NUMERIC]
    if not non_numeric:
        return status_df.withColumn("examples", lit(None).cast("array<string>"))
    # Spark applies the top-five filter in every task before it shuffles by feature.
    example_rank = row_number().over(
        Window.partitionBy("feature").orderBy("first_entry")
    )
    examples_df = (
        df.select("entry_id", *(col(name).cast("string") for name in non_numeric))
        .unpivot("entry_id", non_numeric, "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.min("entry_id").alias("first_entry"))
        .withColumn("place", example_rank)
        .filter(col("place") <= _N_EXAMPLES)
        .groupBy("feature")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias(
                "examples"
            )
        )
    )
    examples_or_empty = coalesce("examples", array().cast("array<string>"))
    return status_df.join(examples_df, "feature", "left").withColumn(
        "examples", when(col("status") == NOT_NUMERIC, examples_or_empty)
    )


def find_misaligned_entries(
    features_df: DataFrame, targets_df: DataFrame, identifiers_df: DataFrame
) -> DataFrame:
    """Return entries missing from any table, or whose IDs differ between targets and identifiers."""
    ids = struct("unique_id", "race_id")
    joined_df = (
        features_df.select("entry_id", lit(True).alias("featured"))
        .join(
            targets_df.select("entry_id", ids.alias("target_ids")), "entry_id", "full"
        )
        .join(
            identifiers_df.select("entry_id", ids.alias("own_ids")), "entry_id", "full"
        )
    )
    return joined_df.select(
        "entry_id",
        col("featured").isNotNull().alias("in_features"),
        col("target_ids").isNotNull().alias("in_targets"),
        col("own_ids").isNotNull().alias("in_identifiers"),
        coalesce(col("target_ids") != col("own_ids"), lit(False)).alias("ids_differ"),
    ).filter("ids_differ OR NOT (in_features AND in_targets AND in_identifiers)")


def count_unmatched(
    left_df: DataFrame, right_df: DataFrame, join_key: str = "entry_id"
) -> tuple[int, int]:
    """Return the number of left-only and right-only join keys."""
    joined_df = left_df.select(join_key, lit(1).alias("left")).join(
        right_df.select(join_key, lit(1).alias("right")), join_key, "full"
    )
    return tuple(
        joined_df.agg(*(count("*") - count(side) for side in ("right", "left"))).first()
    )


def label_targets(
    targets_df: DataFrame, label_settings: LabelSettings = _DEFAULT_LABEL_SETTINGS
) -> DataFrame:
    """Add ``actual_time`` and ``was_filled``. Missing labels stay null unless a fill value is set."""
    require_columns(targets_df, [label_settings.column], "the targets")
    label_text = col(label_settings.column).cast("string")
    if dict(targets_df.dtypes)[label_settings.column] == "double":
        # Doubles round-trip through strings, so only cast values numerically equal to the marker.
        value = col(label_settings.column)
        marker = lit(label_settings.missing_marker)
        is_marker = value.eqNullSafe(marker.try_cast("double")) & (label_text == marker)
        parsed_label = when(~is_marker, finite_or_null(value))
    else:
        parsed_label = number(
            when(label_text != label_settings.missing_marker, label_text)
        )
    fill_value = lit(label_settings.fill_value).cast("double")
    return targets_df.withColumns(
        {
            LABEL: coalesce(parsed_label, fill_value),
            "was_filled": parsed_label.isNull() & fill_value.isNotNull(),
        }
    )


def select_features(
    df: DataFrame, feature_names: Sequence[str], key: str = "entry_id"
) -> DataFrame:
    """Select the key and the features as doubles. Raise if the list is empty or a column is missing."""
    if not feature_names:
        raise InputError("The feature list is empty")
    require_columns(df, [key, *feature_names], "the features")
    return df.select(key, *(col(name).cast("double") for name in feature_names))


def build_labelled_rows(
    features_df: DataFrame,
    targets_df: DataFrame,
    feature_names: Sequence[str] = FEATURE_COLUMNS,
    label_settings: LabelSettings = _DEFAULT_LABEL_SETTINGS,
) -> DataFrame:
    """Inner join the features to ``entry_id``, ``race_id`` and non-null ``actual_time`` labels."""
    require_columns(targets_df, ["entry_id", "race_id"], "the targets")
    labels_df = label_targets(targets_df, label_settings).select(
        "entry_id", "race_id", LABEL
    )
    return labels_df.filter(col(LABEL).isNotNull()).join(
        select_features(features_df, feature_names), "entry_id"
    )


def count_missing_features(feature_names: Sequence[str]) -> Column:
    """Count the null, NaN or infinite features in each row."""
    return reduce(
        add,
        (finite_or_null(col(name)).isNull().cast("bigint") for name in feature_names),
    )


def summarise_dataset(
    features_df: DataFrame,
    targets_df: DataFrame,
    feature_names: Sequence[str] = FEATURE_COLUMNS,
    label_settings: LabelSettings = _DEFAULT_LABEL_SETTINGS,
) -> DataFrame:
    """Return a one-row summary of dataset size, unmatched entries and missing values.

    A dataset is valid if it has at least one sample and no unmatched entries.
    """
    missing_counts_df = select_features(features_df, feature_names).select(
        "entry_id", count_missing_features(feature_names).alias("gaps")
    )
    labels_df = label_targets(targets_df, label_settings).select(
        "entry_id", "race_id", col(LABEL).isNotNull().alias("labelled")
    )
    is_matched = col("gaps").isNotNull() & col("labelled").isNotNull()
    is_sample = is_matched & col("labelled")
    return (
        missing_counts_df.join(labels_df, "entry_id", "full")
        .agg(
            count("gaps").alias("n_feature_rows"),
            count("labelled").alias("n_target_rows"),
            count_if(~is_matched).alias("n_unmatched"),
            count_if(is_matched & ~is_sample).alias("n_unlabelled"),
            count_if(is_sample).alias("n_samples"),
            lit(len(feature_names)).alias("n_features"),
            count_distinct(when(is_sample, col("race_id"))).alias("n_races"),
            zeroifnull(F.sum(when(is_sample, col("gaps")))).alias("n_gaps"),
        )
        .withColumn("is_valid", (col("n_samples") > 0) & (col("n_unmatched") == 0))
    )


def profile_features(
    df: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each feature's missing, infinite and finite counts, and its finite min and max."""

    def build_aggregates(name: str) -> dict[str, Column]:
        finite_value = finite_or_null(col(name))
        n_infinite = count_if(F.abs(name) == float("inf"))
        return {
            "n_missing": count("*") - n_infinite - count(finite_value),
            "n_infinite": n_infinite,
            "n_finite": count(finite_value),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
        }

    return aggregate_per_column(df, feature_names, "feature", build_aggregates)


def exact_medians(
    df: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each feature's median over finite values (0 if none) and its count of values to impute."""
    return exact_quantiles(df, feature_names, [0.5]).select(
        col("name").alias("feature"),
        zeroifnull(col("quantiles")[0]).alias("median_value"),
        col("n_gaps").alias("n_filled"),
    )


def approximate_medians(
    df: DataFrame, feature_names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Like :func:`exact_medians`, but estimated from fixed-size sketches in a single scan."""
    feature_names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    unpivoted_df = (
        df.select(*(finite_or_null(col(name)).alias(name) for name in feature_names))
        .unpivot([], list(feature_names), "feature", "value")
        .unionByName(feature_names_df, allowMissingColumns=True)
    )
    return approximate_quantiles(
        unpivoted_df, "feature", "value", [0.5], _MEDIAN_ACCURACY
    ).select(
        "feature",
        zeroifnull(col("quantiles")[0]).alias("median_value"),
        col("n_values").alias("n_finite"),
    )


def collect_fill_values(medians_df: DataFrame) -> dict[str, float]:
    """Collect per-feature medians into the mapping that :func:`impute_missing` takes."""
    return dict(medians_df.select("feature", "median_value").collect())


def impute_column(name: str, fill_values: Mapping[str, float | None]) -> Column:
    """Replace null, NaN and infinity with the feature's fill value, or 0 if it has none."""
    return coalesce(finite_or_null(col(name)), lit(fill_values.get(name) or 0.0))


def impute_missing(
    df: DataFrame,
    fill_values: Mapping[str, float | None],
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Impute the given features, defaulting to all those in ``fill_values``."""
    return df.withColumns(
        {
            name: impute_column(name, fill_values)
            for name in feature_names or fill_values
        }
    )


def require_no_missing(df: DataFrame, feature_names: Sequence[str]) -> None:
    """Raise ``InputError`` if any of the given features is null, NaN or infinite in any row."""
    n_missing = df.agg(F.sum(count_missing_features(feature_names))).first()[0]
    if n_missing:
        raise InputError(
            f"{n_missing} missing or infinite feature values are left after filling"
        )
