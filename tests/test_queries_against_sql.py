"""Every query that SQL can state gives the same columns, types and rows as that SQL."""

import pytest

from tests.helpers import assert_same_rows, run_sql
from trackform.operators.skew import HEAVY_KEY_ROWS_SETTING
from trackform.queries import (
    cleaning,
    cleaning_sql,
    dataset,
    dataset_sql,
    form,
    form_sql,
    legacy,
    legacy_sql,
    preference,
    preference_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from trackform.session import run_concurrently

SQL_BY_QUERY = {
    cleaning.clean_results: cleaning_sql.TYPED_RESULTS,
    cleaning.parse_race_names: cleaning_sql.RACE_NAME_PARTS,
    cleaning.clean_all_columns: cleaning_sql.TYPED_RESULT_SHEET,
    cleaning.audit_positions: cleaning_sql.REPLACED_PLACES,
    cleaning.validate_raw_rows: cleaning_sql.RAW_ROW_PROBLEMS,
    cleaning.cleaning_coverage: cleaning_sql.CLEANING_COVERAGE,
    cleaning.audit_races: cleaning_sql.SUSPECT_RACES,
    cleaning.card_dogs_without_history: cleaning_sql.UNKNOWN_CARD_DOGS,
    cleaning.stage_csv_roundtrip: cleaning_sql.RESULTS_THROUGH_CSV,
    cleaning.sort_chronological: cleaning_sql.RACING_ORDER,
    form.process_races: form_sql.PROCESSED_HISTORY,
    form.process_timed_races: form_sql.PROCESSED_TIMED_RUNS,
    form.future_features: form_sql.PREPARED_CARDS,
    form.recent_card_form: form_sql.RECENT_CARD_FORM,
    form.previous_race_counts: form_sql.EARLIER_RACE_COUNTS,
    form.career_form: form_sql.CAREER_FORM,
    form.recent_form: form_sql.RECENT_FORM,
    form.weight_trends: form_sql.WEIGHT_TRENDS,
    form.recent_weight: form_sql.RECENT_WEIGHT,
    form.grade_counts_by_distance: form_sql.GRADE_COUNTS_BY_DISTANCE,
    form.form_by_track_and_trap: form_sql.FORM_BY_TRACK_AND_TRAP,
    form.distance_performance: form_sql.RECORD_AT_DISTANCE,
    form.card_feature_drift: form_sql.FEATURE_DRIFT,
    preference.asof_history: preference_sql.RECORD_BEFORE_EACH_DAY,
    preference.distance_stats: preference_sql.PROVEN_DISTANCES,
    preference.overall_stats: preference_sql.CAREER_RECORDS,
    preference.best_distance: preference_sql.BEST_DISTANCE,
    preference.unqualified_runners: preference_sql.RUNNERS_WITHOUT_PROVEN_DISTANCE,
    preference.preferred_distance: preference_sql.PREFERRED_DISTANCE,
    preference.card_preferred_distance: preference_sql.CARD_PREFERRED_DISTANCE,
    legacy.clean_position_as_written: legacy_sql.LEGACY_PLACES,
    legacy.table_expanding_means: legacy_sql.TABLE_EXPANDING_MEANS,
    legacy.table_rolling_means: legacy_sql.TABLE_ROLLING_MEANS,
    legacy.weight_trends_as_written: legacy_sql.LEGACY_WEIGHT_TRENDS,
    legacy.recent_weight_as_written: legacy_sql.LEGACY_RECENT_WEIGHT,
    legacy.distance_performance_as_written: legacy_sql.LEGACY_RECORD_AT_DISTANCE,
    legacy.process_races_as_written: legacy_sql.LEGACY_HISTORY,
    legacy.future_features_as_written: legacy_sql.LEGACY_PREPARED_CARDS,
    legacy.preferred_distance_as_written: legacy_sql.LEGACY_PREFERRED_DISTANCE,
    legacy.form_parity_report: legacy_sql.FORM_PARITY,
    dataset.export_ml_dataset: dataset_sql.EXPORTED_DATASET,
    dataset.screen_approved_features: dataset_sql.FEATURE_SCREENING,
    dataset.align_dataset: dataset_sql.MISALIGNED_ENTRIES,
    dataset.validate_dataset: dataset_sql.DATASET_SUMMARY,
    dataset.profile_features: dataset_sql.FEATURE_PROFILE,
    dataset.fit_medians: dataset_sql.FEATURE_MEDIANS,
    dataset.fill_missing_targets: dataset_sql.FILLED_TARGETS,
    dataset.apply_stored_medians: dataset_sql.FILLED_FEATURES,
    dataset.holdout_latest_dates: dataset_sql.LATEST_DAYS_HELD_OUT,
    dataset.folds_chronological: dataset_sql.CHRONOLOGICAL_BLOCKS,
    scoring.predict_and_rank: scoring_sql.RANKED_RUNNERS,
    scoring.forecast_race_cards: scoring_sql.CARD_FORECASTS,
    scoring.evaluate_saved_model: scoring_sql.MODEL_METRICS,
    scoring.compare_saved_models: scoring_sql.MODEL_RANKING,
    scoring.backtest_saved_model: scoring_sql.ERRORS_BY_TRACK_AND_YEAR,
    scoring.boosting_error_curve: scoring_sql.ERRORS_BY_TREE,
    scoring.actual_vs_predicted: scoring_sql.ACTUAL_AND_PREDICTED_TIMES,
    scoring.residual_histogram: scoring_sql.RESIDUAL_HISTOGRAM,
    scoring.residual_density: scoring_sql.RESIDUAL_DENSITY,
    scoring.winner_hit_rate: scoring_sql.WINNER_HIT_RATE,
    scoring.feature_importance: scoring_sql.FEATURE_IMPORTANCE,
    updates.merge_result_updates: updates_sql.MERGED_RESULTS,
    updates.refresh_form_after_updates: updates_sql.REFRESHED_HISTORY,
    streams.stream_clean_results: streams_sql.ARRIVAL_QUALITY,
    streams.stream_process_races: form_sql.PROCESSED_HISTORY,
    streams.stream_dog_form: streams_sql.CURRENT_FORM,
    streams.stream_card_forecasts: scoring_sql.CARD_FORECASTS,
    streams.stream_model_errors: streams_sql.MONTHLY_ERRORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_on_ordinary_awkward_and_empty_tables(
    spark, query, small_data, awkward_data, empty_data
):
    splitting = spark.newSession()
    splitting.conf.set(HEAVY_KEY_ROWS_SETTING, "25")
    sessions = {small_data: spark, awkward_data: splitting, empty_data: spark}

    def compare(data_dir):
        actual = query(sessions[data_dir], data_dir).toArrow()
        expected = run_sql(data_dir, SQL_BY_QUERY[query])
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert actual.num_rows > 0 or data_dir != awkward_data
        assert_same_rows(actual, expected)

    run_concurrently(spark, compare, sessions, len(sessions))
