"""Apply the configured cleaning steps and form features to results and upcoming race cards."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from trackform.errors import require_columns
from trackform.operators import dates, form, legacy_form
from trackform.operators.cleaning import CARD_COLUMNS, clean_cards, build_cleaning_exprs
from trackform.operators.preference import PREFERENCE_COLUMNS, add_preferred_distance
from trackform.operators.skew import prune_to_keys
from trackform.operators.timeline import Timeline
from trackform.schemas import (
    CLEANED_SCHEMA,
    DOG_COLUMN,
    FEATURE_COLUMNS,
    FORM_SCHEMA,
    column,
)
from trackform.settings import ProcessSettings, FeatureGroupConfig

log = logging.getLogger(__name__)

# Cards have a null entry_id, so they sort after results with the same date.
CAREER_TIMELINE_WITH_CARDS = Timeline(DOG_COLUMN, ("clean_date", "entry_id", "card_id"))

_DEFAULT_SETTINGS = ProcessSettings()
# These columns are stale if the input is an already processed history.
_COMPUTED_COLUMNS = (
    *FORM_SCHEMA,
    *PREFERENCE_COLUMNS,
    "is_preferred_distance",
    "races_at_distance",
    "avg_position_at_distance",
    "win_rate_at_distance",
)


def _row_level_cleaning_exprs(
    results_df: DataFrame, settings: ProcessSettings
) -> dict[str, Column]:
    """Return row-level cleaning expressions. Inferred dates depend on other rows and are excluded."""
    exprs = build_cleaning_exprs(
        results_df, settings.cleaned, legacy=settings.legacy_arithmetic
    )
    if settings.dates.is_inferred:
        exprs.pop("clean_date", None)
    elif "clean_date" in exprs and settings.dates.layouts:
        exprs["clean_date"] = dates.parse_declared_date(
            col("race_date"), settings.dates
        )
    return exprs


def cleaned_results(results_df: DataFrame, settings: ProcessSettings) -> DataFrame:
    """Return all results with the cleaned columns enabled in ``settings``."""
    if settings.dates.is_inferred and "clean_date" in settings.cleaned:
        results_df = dates.with_clean_date(results_df, settings.dates)
    return results_df.drop(*_COMPUTED_COLUMNS).withColumns(
        _row_level_cleaning_exprs(results_df, settings)
    )


def declared_runners(cards_df: DataFrame, settings: ProcessSettings) -> DataFrame:
    """Return cards with the cleaned columns that are available before the race."""
    non_date_cols = (name for name in CARD_COLUMNS if name != "clean_date")
    return clean_cards(
        dates.with_clean_date(cards_df, settings.card_dates), non_date_cols
    )


def is_valid_result(cleaned_df: DataFrame, settings: ProcessSettings) -> Column:
    """Return the filter for results used in form: all, or those with a time if ``timed_only``."""
    if not settings.timed_only:
        return lit(True)
    require_columns(cleaned_df, ["clean_est_time"], "the cleaned results")
    return col("clean_est_time").isNotNull()


def get_valid_results(results_df: DataFrame, settings: ProcessSettings) -> DataFrame:
    """Clean the results and keep those used to compute form features."""
    cleaned_df = cleaned_results(results_df, settings)
    return cleaned_df.filter(is_valid_result(cleaned_df, settings))


def _disable_empty_feature_groups(
    cleaned_df: DataFrame, settings: ProcessSettings
) -> ProcessSettings:
    for group, source_col in (
        ("weight", "clean_weight"),
        ("distance", "clean_distance"),
    ):
        if (
            source_col in cleaned_df.columns
            and cleaned_df.dropna(subset=source_col).isEmpty()
        ):
            log.warning(
                "No row has a %s, so the %s features are skipped", source_col, group
            )
            settings = replace(settings, **{group: FeatureGroupConfig(enabled=False)})
    return settings


def resolve_features(cleaned_df: DataFrame, settings: ProcessSettings) -> list:
    """Return the features enabled in ``settings``, validating that their input columns exist."""
    form_module = legacy_form if settings.legacy_arithmetic else form
    position_col = "clean_position"
    distance_col = "clean_distance"
    distance_lookback = settings.distance.lookback
    features, required_cols = [], ["clean_date"]

    def add_features(input_cols: Sequence[str], *new_features) -> None:
        required_cols.extend(input_cols)
        features.extend(new_features)

    if settings.race_count:
        add_features([], form_module.race_count())
    if settings.dog_grade_count:
        add_features(["clean_grade"], form_module.dog_grade_count())
    if settings.race_grade_count:
        add_features(["race_grade"], form_module.race_grade_count())
    if settings.win_rate.enabled:
        add_features(
            [position_col], form_module.win_rate(lookback=settings.win_rate.lookback)
        )
    if settings.average_position.enabled:
        add_features(
            [position_col],
            form_module.average_position(lookback=settings.average_position.lookback),
        )
    if settings.weight.enabled:
        add_features(
            ["clean_weight"],
            form_module.weight_change(),
            form_module.average_weight(settings.weight.lookback),
        )
    if settings.distance.enabled:
        add_features(
            [position_col, distance_col],
            form_module.race_count(distance_col),
            form_module.win_rate(distance_col, distance_lookback),
            form_module.average_position(distance_col, distance_lookback),
        )
    if settings.distance_record:
        add_features(
            [position_col, distance_col], form_module.distance_record(distance_lookback)
        )
    if settings.preferred_distance:
        add_features([position_col, distance_col])
    require_columns(
        cleaned_df, required_cols, "the cleaned rows (is a cleaning step switched off?)"
    )
    return features


def reorder_columns(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Put the ``inputs`` columns first, then the standard form columns, then any others."""
    leading_cols = [*inputs, *(name for name in FORM_SCHEMA if name in df.columns)]
    return df.select(*map(column, dict.fromkeys([*leading_cols, *df.columns])))


def process_results(
    results_df: DataFrame,
    settings: ProcessSettings = _DEFAULT_SETTINGS,
    *,
    row_key: Sequence[str] = ("entry_id",),
    sort: bool = False,
    place: Column | None = None,
) -> DataFrame:
    """Build the processed history by adding cleaned columns and form features to raw results.

    ``row_key`` breaks ties between a dog's races on the same date. If ``sort`` is set, the output
    is ordered by dog and date. See :meth:`Timeline.scan` for ``place``.
    """
    cleaned_df = get_valid_results(results_df, settings)
    if settings.skip_empty_features:
        settings = _disable_empty_feature_groups(cleaned_df, settings)
    features = resolve_features(cleaned_df, settings)
    timeline = Timeline(DOG_COLUMN, ("clean_date", *row_key))
    df = cleaned_df
    if settings.preferred_distance:
        df = add_preferred_distance(
            df,
            min_races=settings.min_races,
            row_key=row_key,
            legacy=settings.legacy_arithmetic,
        )
    form_module = legacy_form if settings.legacy_arithmetic else form
    # The raw text is shuffled anyway, so it is cheaper to clean it after the shuffle.
    history_df = form_module.add_form(
        df,
        features,
        timeline,
        derived=_row_level_cleaning_exprs(results_df, settings),
        passengers=[
            name
            for name in results_df.columns
            if name not in (DOG_COLUMN, *row_key, *CLEANED_SCHEMA)
        ],
        sort=sort,
        place=place,
    )
    return reorder_columns(history_df, cleaned_df.columns)


def prepare_cards(
    results_df: DataFrame,
    cards_df: DataFrame,
    settings: ProcessSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Add cleaned columns and pre-race form features to race cards.

    Each card uses its dog's results up to and including the card's date. Cards never count as
    history, so they do not affect each other. For legacy arithmetic see :func:`_prepare_legacy_cards`.
    """
    runners_df = declared_runners(cards_df, settings)
    if settings.legacy_arithmetic:
        return _prepare_legacy_cards(
            get_valid_results(results_df, settings), runners_df, settings
        )

    history_df = prune_to_keys(
        get_valid_results(results_df, settings), cards_df, DOG_COLUMN
    )
    features = resolve_features(history_df, settings)
    df = runners_df
    if settings.preferred_distance:
        df = add_preferred_distance(
            runners_df, history_df, min_races=settings.min_races
        )
    past_results_df = history_df.select(
        "entry_id",
        DOG_COLUMN,
        *(name for name in CLEANED_SCHEMA if name in history_df.columns),
    )
    prepared_df = form.add_form(
        df.unionByName(
            past_results_df.filter(col(DOG_COLUMN).isNotNull()),
            allowMissingColumns=True,
        ),
        features,
        CAREER_TIMELINE_WITH_CARDS,
        counted=col("card_id").isNull(),
    )
    history_only_cols = set(past_results_df.columns) - set(df.columns)
    prepared_df = prepared_df.filter(col("card_id").isNotNull()).drop(
        *history_only_cols
    )
    return reorder_columns(prepared_df, runners_df.columns)


def _prepare_legacy_cards(
    history_df: DataFrame, runners_df: DataFrame, settings: ProcessSettings
) -> DataFrame:
    """Union cards with the history as ungraded losses, and return every row on a card's date.

    ``source`` and ``row_id`` distinguish cards from results on the same dates. Legacy cards use
    means over all preceding rows, regardless of the lookbacks used to process the history.
    """
    feature_groups = ("win_rate", "average_position", "weight", "distance")
    unbounded_configs = {
        group: FeatureGroupConfig(getattr(settings, group).enabled)
        for group in feature_groups
    }
    features = resolve_features(history_df, replace(settings, **unbounded_configs))
    shared_cols = [
        name
        for name in (DOG_COLUMN, "track", *CLEANED_SCHEMA)
        if name in history_df.columns
    ]
    combined_df = runners_df.withColumn(
        "race_grade", lit(None).cast("string")
    ).unionByName(history_df.select("entry_id", *shared_cols), allowMissingColumns=True)
    input_cols = combined_df.columns
    if settings.preferred_distance:
        combined_df = add_preferred_distance(
            combined_df, history_df, min_races=settings.min_races, legacy=True
        )
    prepared_df = legacy_form.add_form(
        combined_df, features, CAREER_TIMELINE_WITH_CARDS
    )
    # Four-digit years allow fewer than four million dates, so this broadcast is bounded.
    card_dates_df = broadcast(
        runners_df.select(col("clean_date").alias("_card_date")).distinct()
    )
    matched_df = prepared_df.join(
        card_dates_df, col("clean_date").eqNullSafe(col("_card_date")), "semi"
    )
    return reorder_columns(matched_df, input_cols).select(
        when(col("card_id").isNull(), "result").otherwise("card").alias("source"),
        coalesce("card_id", "entry_id").alias("row_id"),
        "*",
    )


def add_missing_features(
    df: DataFrame, required_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add each missing feature column with a value of 0. Nulls in existing columns are preserved."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        log.warning(
            "Features absent from the prepared cards are set to 0: %s",
            ", ".join(missing_cols),
        )
    return df.withColumns({name: lit(0.0) for name in missing_cols})
