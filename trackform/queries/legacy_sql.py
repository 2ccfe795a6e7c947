"""DuckDB SQL for the queries in :mod:`trackform.queries.legacy`."""

from trackform.queries.cleaning_sql import CLEANED_CTE, CLEANED_CARDS_CTE
from trackform.queries.form_sql import (
    HISTORY,
    PROCESSED_COLUMNS,
    WON,
    WON_IF_PLACED,
    prior_window_sql,
    processed_sql,
)
from trackform.queries.preference_sql import preferences_sql
from trackform.schemas import FORM_SCHEMA

_LEGACY_POSITION_CTE = (
    "misread AS (SELECT * REPLACE (legacy_position AS clean_position) FROM cleaned)"
)
_TABLE_ORDER = "ORDER BY greyhound, clean_date, entry_id"


def _global_avg_sql(expr: str, preceding: int | str = "UNBOUNDED") -> str:
    return f"avg({expr}) OVER ({_TABLE_ORDER} ROWS {preceding} PRECEDING)"


def _legacy_form_ctes(source: str) -> str:
    return f"""lagged AS (
        SELECT *, {prior_window_sql(f"last_value({WON})")} AS win,
            {prior_window_sql("last_value(clean_position)")} AS place,
            {prior_window_sql(f"last_value({WON})", "clean_distance")} AS win_there,
            {prior_window_sql(f"last_value({WON_IF_PLACED})", "clean_distance")} AS placed_win_there,
            {prior_window_sql("last_value(clean_position)", "clean_distance")} AS place_there,
            CASE WHEN weight_before <> 0 THEN change_pct
                WHEN change <> 0 THEN sign(change) * 'inf'::DOUBLE END AS pct
        FROM {processed_sql(source)}),
    running AS (SELECT *, {_global_avg_sql("weight_before")} AS table_weight FROM lagged),
    legacy AS (
        SELECT * REPLACE (
            previous_race - 1 AS previous_race,
            previous_same_dog_grade_count - 1 AS previous_same_dog_grade_count,
            previous_same_race_grade_count - 1 AS previous_same_race_grade_count,
            previous_race_by_clean_distance - 1 AS previous_race_by_clean_distance,
            {_global_avg_sql("win")} AS win_rate,
            {_global_avg_sql("place")} AS avg_position,
            {_global_avg_sql("win_there")} AS win_rate_by_clean_distance,
            {_global_avg_sql("place_there")} AS avg_position_by_clean_distance,
            coalesce(pct, {prior_window_sql("last_value(pct IGNORE NULLS)")}, zero) AS weight_change_pct,
            usual AS avg_weight,
            clean_weight - usual AS weight_dev_from_avg)
        FROM (SELECT *, {_AVG_WEIGHT} AS usual FROM running))"""


_AVG_WEIGHT = f"""coalesce(
    CASE WHEN greyhound IS NOT NULL THEN first_value(table_weight IGNORE NULLS) OVER (
        {_TABLE_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) END,
    {prior_window_sql("last_value(table_weight IGNORE NULLS)")},
    clean_weight)"""
_LEGACY_CTES = f"{CLEANED_CTE}, {_LEGACY_POSITION_CTE}, {_legacy_form_ctes('misread')}"

LEGACY_PLACES = f"""
WITH {CLEANED_CTE}
SELECT entry_id, legacy_position AS clean_position,
    legacy_position IS DISTINCT FROM cleaned.clean_position AS differs
FROM cleaned"""

TABLE_EXPANDING_MEANS = f"""
WITH {_LEGACY_CTES}
SELECT entry_id, win_rate, avg_position, win_rate_by_clean_distance, avg_position_by_clean_distance
FROM legacy"""

TABLE_ROLLING_MEANS = f"""
WITH {_LEGACY_CTES}
SELECT entry_id,
    {_global_avg_sql("win", 4)} AS win_rate,
    {_global_avg_sql("place", 4)} AS avg_position,
    {_global_avg_sql("win_there", 4)} AS win_rate_by_clean_distance,
    {_global_avg_sql("place_there", 4)} AS avg_position_by_clean_distance
FROM lagged"""

LEGACY_WEIGHT_TRENDS = f"""
WITH {_LEGACY_CTES}
SELECT entry_id, weight_change, weight_change_pct, avg_weight, weight_dev_from_avg FROM legacy"""

LEGACY_RECENT_WEIGHT = f"""
WITH {_LEGACY_CTES}
SELECT entry_id, usual AS avg_weight, clean_weight - usual AS weight_dev_from_avg
FROM (
    SELECT *, {_AVG_WEIGHT} AS usual
    FROM (SELECT *, {_global_avg_sql("weight_before", 4)} AS table_weight FROM lagged))"""

LEGACY_RECORD_AT_DISTANCE = f"""
WITH {_LEGACY_CTES}
SELECT entry_id, previous_race_by_clean_distance AS races_at_distance,
    coalesce({_global_avg_sql("place_there")}, 0) AS avg_position_at_distance,
    coalesce({_global_avg_sql("placed_win_there")}, 0) AS win_rate_at_distance,
    coalesce({_global_avg_sql("place_there", 4)}, 0) AS recent_avg_position_at_distance,
    coalesce({_global_avg_sql("placed_win_there", 4)}, 0) AS recent_win_rate_at_distance
FROM lagged"""

LEGACY_HISTORY = f"WITH {_LEGACY_CTES} SELECT {PROCESSED_COLUMNS} FROM legacy"

LEGACY_PREPARED_CARDS = f"""
WITH {CLEANED_CTE}, {_LEGACY_POSITION_CTE}, {CLEANED_CARDS_CTE},
combined AS (
    SELECT *, row_number() OVER (ORDER BY source DESC, row_id) AS entry_id
    FROM (
        SELECT 'result' AS source, entry_id AS row_id, * EXCLUDE (entry_id) FROM misread
        UNION ALL BY NAME
        SELECT 'card' AS source, card_id AS row_id, * EXCLUDE (race_grade) FROM cards)),
{_legacy_form_ctes("combined")}
SELECT source, row_id, greyhound, clean_date, clean_weight, clean_distance, race_number,
    {", ".join(FORM_SCHEMA)}
FROM legacy
WHERE EXISTS (FROM cards WHERE cards.clean_date IS NOT DISTINCT FROM legacy.clean_date)"""

LEGACY_PREFERRED_DISTANCE = f"""
WITH {CLEANED_CTE}, placed AS (
    SELECT *, {prior_window_sql("last_value(legacy_position)")} AS place FROM cleaned
    WHERE greyhound IS NOT NULL AND clean_date IS NOT NULL AND legacy_position IS NOT NULL),
{preferences_sql("cleaned", "entry_id")}"""

FORM_PARITY = (
    f"WITH {HISTORY}, {_LEGACY_POSITION_CTE}, {_legacy_form_ctes('misread')} "
    + " UNION ALL ".join(
        f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (a IS NULL AND b IS NULL OR abs(a - b) <= 1e-6) AS n_equal,
        count(*) FILTER ((a IS NULL) <> (b IS NULL)) AS n_null_differs,
        count(*) FILTER (abs(a - b) > 1e-6) AS n_value_differs,
        max(abs(a - b)) FILTER (abs(a - b) > 1e-6 AND isfinite(a - b)) AS max_difference
    FROM (
        SELECT history.{name}::DOUBLE AS a, legacy.{name}::DOUBLE AS b
        FROM history JOIN legacy USING (entry_id))"""
        for name in ("clean_position", *FORM_SCHEMA)
    )
)
