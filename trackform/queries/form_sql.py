"""DuckDB SQL for the queries in :mod:`trackform.queries.form`. DuckDB sorts nulls last."""

from trackform.queries.cleaning_sql import CLEANED_CTE, CLEANED_CARDS_CTE
from trackform.queries.inputs import PROCESSED
from trackform.schemas import FEATURE_COLUMNS

PROCESSED_COLUMNS = ", ".join(["entry_id", *PROCESSED])
WON = "CASE WHEN clean_position = 1 THEN 1 ELSE 0 END"
WON_IF_PLACED = "(clean_position = 1)::INT"


def prior_window_sql(
    aggregate: str, *within: str, last: int | str = "UNBOUNDED"
) -> str:
    """Apply ``aggregate`` to prior rows partitioned by dog and ``within``; null if any key is null."""
    partition_keys = ["greyhound", *within]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in partition_keys)
    return f"""CASE WHEN {keys_not_null} THEN {aggregate} OVER (
        PARTITION BY {", ".join(partition_keys)} ORDER BY clean_date, entry_id
        ROWS BETWEEN {last} PRECEDING AND 1 PRECEDING) END"""


def processed_sql(source: str) -> str:
    """Build a subquery that adds the twelve form columns to the cleaned ``source``."""
    return f"""(
    SELECT *,
        {prior_window_sql("count(*)")} AS previous_race,
        {prior_window_sql("count(*)", "clean_grade")} AS previous_same_dog_grade_count,
        {prior_window_sql("count(*)", "race_grade")} AS previous_same_race_grade_count,
        {prior_window_sql("count(*)", "clean_distance")} AS previous_race_by_clean_distance,
        {prior_window_sql(f"avg({WON})")} AS win_rate,
        {prior_window_sql("avg(clean_position)")} AS avg_position,
        {prior_window_sql(f"avg({WON})", "clean_distance")} AS win_rate_by_clean_distance,
        {prior_window_sql("avg(clean_position)", "clean_distance")} AS avg_position_by_clean_distance,
        coalesce(change, {prior_window_sql("last_value(change IGNORE NULLS)")}, zero) AS weight_change,
        coalesce(change_pct, {prior_window_sql("last_value(change_pct IGNORE NULLS)")}, zero)
            AS weight_change_pct,
        coalesce({prior_window_sql("avg(clean_weight)")}, clean_weight) AS avg_weight,
        clean_weight - avg_weight AS weight_dev_from_avg
    FROM (
        SELECT *, {prior_window_sql("last_value(clean_weight)")} AS weight_before,
            clean_weight - weight_before AS change,
            change / nullif(weight_before, 0) * 100 AS change_pct,
            CASE WHEN greyhound IS NOT NULL THEN 0 END AS zero
        FROM {source}))"""


HISTORY = f"{CLEANED_CTE}, history AS {processed_sql('cleaned')}"

PROCESSED_HISTORY = f"WITH {HISTORY} SELECT {PROCESSED_COLUMNS} FROM history"

PROCESSED_TIMED_RUNS = f"""
WITH {CLEANED_CTE}, timed AS (SELECT * FROM cleaned WHERE clean_est_time IS NOT NULL)
SELECT {PROCESSED_COLUMNS} FROM {processed_sql("timed")}"""

EARLIER_RACE_COUNTS = f"""
WITH {HISTORY}
SELECT entry_id, previous_race, previous_same_dog_grade_count, previous_same_race_grade_count,
    previous_race_by_clean_distance
FROM history"""

CAREER_FORM = f"""
WITH {HISTORY}
SELECT entry_id, win_rate, avg_position, win_rate_by_clean_distance, avg_position_by_clean_distance
FROM history"""

WEIGHT_TRENDS = f"""
WITH {HISTORY}
SELECT entry_id, weight_change, weight_change_pct, avg_weight, weight_dev_from_avg FROM history"""

RECENT_FORM = f"""
WITH {CLEANED_CTE}
SELECT entry_id,
    {prior_window_sql(f"avg({WON})", last=5)} AS win_rate,
    {prior_window_sql("avg(clean_position)", last=5)} AS avg_position,
    {prior_window_sql(f"avg({WON})", "clean_distance", last=5)} AS win_rate_by_clean_distance,
    {prior_window_sql("avg(clean_position)", "clean_distance", last=5)} AS avg_position_by_clean_distance
FROM cleaned"""

RECENT_WEIGHT = f"""
WITH {CLEANED_CTE}
SELECT entry_id,
    coalesce(recent, {prior_window_sql("last_value(recent IGNORE NULLS)")}, clean_weight) AS avg_weight,
    clean_weight - avg_weight AS weight_dev_from_avg
FROM (SELECT *, {prior_window_sql("avg(clean_weight)", last=5)} AS recent FROM cleaned)"""

GRADE_COUNTS_BY_DISTANCE = f"""
WITH {CLEANED_CTE}
SELECT entry_id,
    {prior_window_sql("count(*)", "clean_grade", "clean_distance")}
        AS previous_same_dog_grade_count_by_clean_distance,
    {prior_window_sql("count(*)", "race_grade", "clean_distance")}
        AS previous_same_race_grade_count_by_clean_distance
FROM cleaned"""

FORM_BY_TRACK_AND_TRAP = f"""
WITH {CLEANED_CTE}
SELECT entry_id,
    {prior_window_sql("count(*)", "track")} AS previous_race_by_track,
    {prior_window_sql(f"avg({WON})", "track")} AS win_rate_by_track,
    {prior_window_sql("avg(clean_position)", "track")} AS avg_position_by_track,
    {prior_window_sql("count(*)", "clean_trap")} AS previous_race_by_clean_trap,
    {prior_window_sql(f"avg({WON})", "clean_trap")} AS win_rate_by_clean_trap,
    {prior_window_sql("avg(clean_position)", "clean_trap")} AS avg_position_by_clean_trap
FROM cleaned"""

RECORD_AT_DISTANCE = f"""
WITH {CLEANED_CTE}
SELECT entry_id,
    {prior_window_sql("count(*)", "clean_distance")} AS races_at_distance,
    coalesce({prior_window_sql("avg(clean_position)", "clean_distance")}, 0) AS avg_position_at_distance,
    coalesce({prior_window_sql(f"avg({WON_IF_PLACED})", "clean_distance")}, 0) AS win_rate_at_distance,
    coalesce({prior_window_sql("avg(clean_position)", "clean_distance", last=5)}, 0)
        AS recent_avg_position_at_distance,
    coalesce({prior_window_sql(f"avg({WON_IF_PLACED})", "clean_distance", last=5)}, 0)
        AS recent_win_rate_at_distance
FROM cleaned"""


def _prepared_cards_ctes(lookback: int | None) -> str:
    """Build CTEs that join each card to its dog's results as of the card date and aggregate them."""
    lookback_filter = f"age <= {lookback}" if lookback else "age IS NOT NULL"
    distance_lookback_filter = (
        f"same_distance AND age_there <= {lookback}" if lookback else "same_distance"
    )
    return f"""{HISTORY}, {CLEANED_CARDS_CTE},
    seen AS (
        SELECT c.card_id, h.clean_position AS place, {WON} AS won, h.clean_weight AS pounds,
            h.weight_change AS last_change, h.weight_change_pct AS last_pct,
            h.clean_grade = c.clean_grade AS same_dog_grade,
            h.race_grade = c.race_grade AS same_race_grade,
            h.clean_distance = c.clean_distance AS same_distance,
            row_number() OVER (
                PARTITION BY card_id ORDER BY h.clean_date DESC NULLS FIRST, entry_id DESC) AS age,
            row_number() OVER (
                PARTITION BY card_id, h.clean_distance
                ORDER BY h.clean_date DESC NULLS FIRST, entry_id DESC) AS age_there
        FROM cards c JOIN history h ON h.greyhound = c.greyhound
        WHERE c.clean_date IS NULL OR h.clean_date <= c.clean_date),
    prepared AS MATERIALIZED (
        SELECT card_id, greyhound, track, clean_date, clean_grade, clean_weight, clean_distance,
            race_number, race_grade,
            if(greyhound IS NULL, NULL, count(age)) AS previous_race,
            if(greyhound IS NULL OR clean_grade IS NULL, NULL, count(*) FILTER (same_dog_grade))
                AS previous_same_dog_grade_count,
            if(greyhound IS NULL OR race_grade IS NULL, NULL, count(*) FILTER (same_race_grade))
                AS previous_same_race_grade_count,
            if(greyhound IS NULL OR clean_distance IS NULL, NULL, count(*) FILTER (same_distance))
                AS previous_race_by_clean_distance,
            avg(won) FILTER ({lookback_filter}) AS win_rate,
            avg(place) FILTER ({lookback_filter}) AS avg_position,
            avg(won) FILTER ({distance_lookback_filter}) AS win_rate_by_clean_distance,
            avg(place) FILTER ({distance_lookback_filter}) AS avg_position_by_clean_distance,
            coalesce(clean_weight - max(pounds) FILTER (age = 1),
                max(last_change) FILTER (age = 1), if(greyhound IS NULL, NULL, 0)) AS weight_change,
            coalesce((clean_weight - max(pounds) FILTER (age = 1))
                    / nullif(max(pounds) FILTER (age = 1), 0) * 100,
                max(last_pct) FILTER (age = 1), if(greyhound IS NULL, NULL, 0))
                AS weight_change_pct,
            coalesce(avg(pounds) FILTER ({lookback_filter}), arg_min(pounds, age), clean_weight)
                AS avg_weight,
            clean_weight - avg_weight AS weight_dev_from_avg
        FROM cards LEFT JOIN seen USING (card_id)
        GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9)"""


PREPARED_CTES = _prepared_cards_ctes(None)

PREPARED_CARDS = f"WITH {PREPARED_CTES} SELECT * FROM prepared"

RECENT_CARD_FORM = f"WITH {_prepared_cards_ctes(5)} SELECT * FROM prepared"

FEATURE_DRIFT = f"WITH {PREPARED_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature,
        (SELECT avg(({name} IS NULL)::INT) FROM history) AS history_missing_share,
        (SELECT avg(({name} IS NULL)::INT) FROM prepared) AS card_missing_share,
        (SELECT median({name}::DOUBLE) FROM history) AS history_median,
        (SELECT median({name}::DOUBLE) FROM prepared) AS card_median"""
    for name in FEATURE_COLUMNS
)
