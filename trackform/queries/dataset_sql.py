"""DuckDB SQL for the queries in :mod:`trackform.queries.dataset`."""

from trackform.queries.cleaning_sql import CLEANED_CTE, RACE_ID, number
from trackform.queries.form_sql import HISTORY
from trackform.schemas import FEATURE_COLUMNS

LABELLED_CTE = f"""labelled AS MATERIALIZED (
    SELECT *, {number("est_time")} AS actual_time
    FROM archive_features JOIN archive_targets USING (entry_id) WHERE actual_time IS NOT NULL)"""
LATEST_MODEL_CTE = "model AS (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
RACE_DAY = """CASE WHEN race_id NOT LIKE '0000%'
    THEN TRY_CAST(regexp_extract(race_id, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END"""

_DATED_CTES = f"""{LABELLED_CTE},
dated AS (SELECT *, {RACE_DAY} AS race_day FROM labelled WHERE race_day NOTNULL)"""

EXPORTED_DATASET = f"""
WITH {HISTORY}
SELECT entry_id, {RACE_ID} || '_' || greyhound AS unique_id, {RACE_ID} AS race_id, clean_position,
    est_time, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_COLUMNS)}
FROM history"""


def _example_values_sql(name: str) -> str:
    return f"""(SELECT coalesce(list({name} ORDER BY earliest)[:5], []) FROM (
        SELECT {name}, min(entry_id) AS earliest FROM cleaned WHERE {name} NOTNULL GROUP BY 1))"""


FEATURE_SCREENING = f"""
WITH {CLEANED_CTE}
SELECT feature, feature_no::INT AS feature_no, 'kept' AS status, NULL::VARCHAR[] AS examples
FROM unnest({[*FEATURE_COLUMNS, "clean_going"]}) WITH ORDINALITY AS listed(feature, feature_no)
UNION ALL SELECT 'clean_grade', 17, 'not_numeric', {_example_values_sql("clean_grade")}
UNION ALL SELECT 'race_grade', 18, 'not_numeric', {_example_values_sql("race_grade")}
UNION ALL SELECT 'track', 19, 'not_numeric', {_example_values_sql("track")}
UNION ALL SELECT 'clean_trap', 20, 'absent', NULL"""

MISALIGNED_ENTRIES = """
SELECT entry_id, f.entry_id NOTNULL AS in_features, t.entry_id NOTNULL AS in_targets,
    i.entry_id NOTNULL AS in_identifiers,
    in_targets AND in_identifiers AND (
        t.unique_id IS DISTINCT FROM i.unique_id OR t.race_id IS DISTINCT FROM i.race_id
    ) AS ids_differ
FROM archive_features f
FULL JOIN archive_targets t USING (entry_id)
FULL JOIN archive_identifiers i USING (entry_id)
WHERE ids_differ OR NOT (in_features AND in_targets AND in_identifiers)"""

DATASET_SUMMARY = f"""
WITH {LABELLED_CTE}, sizes AS (
    SELECT (SELECT count(*) FROM archive_features) AS n_feature_rows,
        (SELECT count(*) FROM archive_targets) AS n_target_rows,
        (SELECT count(*) FROM archive_features JOIN archive_targets USING (entry_id)) AS n_matched,
        count(*) AS n_samples, count(DISTINCT race_id) AS n_races,
        {" + ".join(f"count(*) FILTER (isfinite({name}) IS NOT TRUE)" for name in FEATURE_COLUMNS)}
            AS n_gaps
    FROM labelled)
SELECT n_feature_rows, n_target_rows, n_feature_rows + n_target_rows - 2 * n_matched AS n_unmatched,
    n_matched - n_samples AS n_unlabelled, n_samples, 15 AS n_features, n_races, n_gaps,
    n_samples > 0 AND n_unmatched = 0 AS is_valid
FROM sizes"""

FEATURE_PROFILE = f"WITH {LABELLED_CTE} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing,
        count(*) FILTER (isinf(x)) AS n_infinite, count(*) FILTER (isfinite(x)) AS n_finite,
        min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value
    FROM (SELECT {name} AS x FROM labelled)""" for name in FEATURE_COLUMNS)

FEATURE_MEDIANS = f"WITH {LABELLED_CTE} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, coalesce(median(x) FILTER (isfinite(x)), 0) AS median_value,
        count(*) FILTER (isfinite(x) IS NOT TRUE) AS n_filled
    FROM (SELECT {name} AS x FROM labelled)""" for name in FEATURE_COLUMNS)

FILLED_TARGETS = f"""
SELECT entry_id, race_id, clean_position, coalesce(seconds, 30) AS target_time,
    seconds IS NULL AS was_filled
FROM (SELECT *, {number("est_time")} AS seconds FROM archive_targets)"""


def _impute_sql(name: str) -> str:
    return f"""coalesce(if(isfinite({name}), {name}, NULL), (
        SELECT stored_median FROM model JOIN model_features USING (model_id)
        WHERE feature = '{name}'), 0) AS {name}"""


FILLED_FEATURES = f"""
WITH {LATEST_MODEL_CTE} SELECT entry_id, {", ".join(map(_impute_sql, FEATURE_COLUMNS))} FROM archive_features"""

LATEST_DAYS_HELD_OUT = f"""
WITH {_DATED_CTES}
SELECT entry_id, race_day, race_day >= (
    SELECT max(race_day) FROM (
        SELECT race_day FROM dated
        QUALIFY 5 * count(*) OVER (ORDER BY race_day DESC) >= count(*) OVER ())) AS is_test
FROM dated"""

CHRONOLOGICAL_BLOCKS = f"""
WITH {_DATED_CTES}, days AS (
    SELECT race_day, row_number() OVER (ORDER BY race_day DESC) - 1 AS n_later,
        count(*) OVER () // 6 AS block_days
    FROM dated GROUP BY race_day)
SELECT entry_id, race_day,
    if(n_later < 5 * block_days, 5 - n_later // nullif(block_days, 0), 0)::INT AS block_no
FROM dated JOIN days USING (race_day)"""
