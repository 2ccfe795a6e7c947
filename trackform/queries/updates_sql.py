"""DuckDB SQL for the queries in :mod:`trackform.queries.updates`."""

from trackform.queries.cleaning_sql import cleaned
from trackform.queries.form_sql import PROCESSED_COLUMNS, processed_sql

_MERGED_CTE = """merged AS (
    SELECT * EXCLUDE (update_id, loaded_at),
        CASE WHEN update_id IS NULL THEN 'kept'
            WHEN entry_id IN (SELECT entry_id FROM race_results) THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM (FROM race_results UNION ALL BY NAME FROM result_updates)
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY loaded_at DESC, update_id DESC NULLS LAST) = 1)"""

MERGED_RESULTS = f"WITH {_MERGED_CTE} SELECT * FROM merged"

REFRESHED_HISTORY = f"""
WITH {_MERGED_CTE}, touched AS (
    SELECT greyhound FROM merged WHERE outcome <> 'kept'
    UNION SELECT greyhound FROM race_results
    WHERE entry_id IN (SELECT entry_id FROM merged WHERE outcome = 'updated'))
SELECT {PROCESSED_COLUMNS},
    outcome <> 'kept' OR coalesce(greyhound IN (FROM touched), false) AS is_refreshed
FROM {processed_sql(cleaned("merged"))}"""
