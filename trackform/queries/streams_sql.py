"""DuckDB SQL for the final output of the streaming jobs in :mod:`trackform.queries.streams`."""

from trackform.queries.cleaning_sql import CLEANED_CTE, IS_REPLACED
from trackform.queries.form_sql import WON
from trackform.queries.scoring_sql import ERROR_AGGREGATES, RACE_MONTH, RESIDUALS_CTES

ARRIVAL_QUALITY = f"""
WITH {CLEANED_CTE}
SELECT loaded_at::DATE AS load_day, count(*) AS n_rows,
    n_rows - count(clean_date) AS n_undated,
    n_rows - count(clean_position) AS n_unplaced,
    n_rows - count(clean_est_time) AS n_untimed,
    count(*) FILTER ({IS_REPLACED}) AS n_replaced,
    count(*) FILTER (loaded_at::DATE - clean_date >= 2) AS n_late
FROM cleaned GROUP BY 1"""

CURRENT_FORM = f"""
WITH {CLEANED_CTE}
SELECT greyhound, count(*) AS n_races, avg({WON}) AS win_rate, avg(clean_position) AS avg_position,
    avg(clean_weight) AS avg_weight, max(clean_date) AS last_race_date,
    last(clean_weight ORDER BY clean_date, entry_id) AS last_weight
FROM cleaned WHERE greyhound IS NOT NULL GROUP BY 1"""

MONTHLY_ERRORS = f"""
WITH RECURSIVE {RESIDUALS_CTES} SELECT {RACE_MONTH} AS race_month, {ERROR_AGGREGATES} FROM residuals GROUP BY 1"""
