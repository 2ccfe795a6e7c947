"""DuckDB SQL for the queries in :mod:`trackform.queries.scoring`."""

from trackform.queries.cleaning_sql import RACE_ID
from trackform.queries.dataset_sql import LABELLED_CTE, LATEST_MODEL_CTE, RACE_DAY
from trackform.queries.form_sql import HISTORY, PREPARED_CTES
from trackform.schemas import FEATURE_COLUMNS

RACE_MONTH = f"coalesce(strftime({RACE_DAY}, '%Y-%m'), 'unknown')"
ERROR_AGGREGATES = """count(*) AS n_rows, avg(residual) AS bias, avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse"""

_RANK = (
    "rank() OVER (PARTITION BY race_id ORDER BY predicted_time)::INT AS predicted_rank"
)
_METRICS = """count(residual) AS n_rows, avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(residual)) AS mae,
    if(min(actual_time) < max(actual_time), 1 - mse / var_pop(actual_time), NULL) AS r2"""


def scored(source: str, key: str = "entry_id", models: str = LATEST_MODEL_CTE) -> str:
    """Build CTEs that traverse every tree for each row of ``source``, ending in ``scored``."""
    return f"""{models},
    filled AS MATERIALIZED (
        SELECT model_id, {key}, feature_no, feature,
            coalesce(if(isfinite(x), x, NULL), stored_median, 0) AS feature_value
        FROM (
            SELECT {key}, unnest({list(FEATURE_COLUMNS)}) AS feature,
                unnest([{", ".join(FEATURE_COLUMNS)}]::DOUBLE[]) AS x
            FROM {source})
        JOIN model_features USING (feature) SEMI JOIN model USING (model_id)),
    walk AS (
        SELECT model_id, {key}, tree_no, node_no
        FROM {source}, model JOIN model_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT model_id, {key}, tree_no, if(feature_value < threshold, left_node, right_node)
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no)
        JOIN filled USING (model_id, {key}, feature) WHERE NOT is_leaf),
    reached AS (
        SELECT model_id, {key}, tree_no, leaf_value
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE is_leaf),
    scored AS MATERIALIZED (
        SELECT {source}.*, model_id, model_name, base_score + leaves AS predicted_time
        FROM (SELECT model_id, {key}, sum(leaf_value) AS leaves FROM reached GROUP BY 1, 2)
        JOIN model USING (model_id) JOIN {source} USING ({key}))"""


_WITH_RESIDUAL_CTE = (
    "residuals AS (SELECT *, predicted_time - actual_time AS residual FROM scored)"
)
RESIDUALS_CTES = f"{LABELLED_CTE}, {scored('labelled')}, {_WITH_RESIDUAL_CTE}"
FORECAST_CTES = f"""{PREPARED_CTES}, {scored("prepared", "card_id")}, forecast AS (
    SELECT card_id, race_id || '_' || greyhound AS unique_id, race_id, model_name, predicted_time,
        {_RANK}
    FROM (SELECT *, {RACE_ID} AS race_id FROM scored))"""

RANKED_RUNNERS = f"""
WITH RECURSIVE {scored("archive_features")}
SELECT entry_id, unique_id, race_id, model_name, predicted_time, {_RANK}
FROM scored JOIN archive_identifiers USING (entry_id)"""

CARD_FORECASTS = f"WITH RECURSIVE {FORECAST_CTES} SELECT * FROM forecast"

MODEL_METRICS = f"""
WITH RECURSIVE {RESIDUALS_CTES}
SELECT (SELECT model_name FROM model) AS model_name, {_METRICS} FROM residuals"""

MODEL_RANKING = f"""
WITH RECURSIVE {LABELLED_CTE}, {scored("labelled", models="model AS (FROM saved_models)")},
{_WITH_RESIDUAL_CTE},
baseline AS (
    SELECT actual_time - avg(actual_time) OVER (
        PARTITION BY if(isfinite(clean_distance), clean_distance, NULL)) AS error
    FROM labelled)
SELECT model_id, model.model_name, {_METRICS},
    (SELECT sqrt(avg(error ** 2)) FROM baseline) AS baseline_rmse,
    if(n_rows > 0, rank() OVER (ORDER BY mse), NULL)::INT AS model_rank
FROM model LEFT JOIN residuals USING (model_id) GROUP BY 1, 2"""

ERRORS_BY_TRACK_AND_YEAR = f"""
WITH RECURSIVE {HISTORY}, {scored("history")}
SELECT track, year(clean_date)::INT AS race_year, {ERROR_AGGREGATES}
FROM (SELECT *, predicted_time - clean_est_time AS residual FROM scored)
WHERE track IS NOT NULL AND clean_date IS NOT NULL AND residual IS NOT NULL GROUP BY 1, 2"""

ERRORS_BY_TREE = f"""
WITH RECURSIVE {RESIDUALS_CTES}, staged AS (
    SELECT tree_no,
        base_score + sum(leaf_value) OVER (PARTITION BY entry_id ORDER BY tree_no) - actual_time
            AS error
    FROM reached JOIN model USING (model_id) JOIN labelled USING (entry_id))
SELECT tree_no, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT DISTINCT tree_no FROM model JOIN model_nodes USING (model_id))
LEFT JOIN staged USING (tree_no) GROUP BY 1"""

ACTUAL_AND_PREDICTED_TIMES = f"""
WITH RECURSIVE {RESIDUALS_CTES}
SELECT entry_id, actual_time, predicted_time, residual, min(actual_time) OVER () AS min_actual,
    max(actual_time) OVER () AS max_actual
FROM residuals"""

RESIDUAL_HISTOGRAM = f"""
WITH RECURSIVE {RESIDUALS_CTES}, spread AS (
    SELECT count(*) AS n, min(residual) AS low, max(residual) - low AS span,
        quantile_cont(residual, 0.75) - quantile_cont(residual, 0.25) AS iqr
    FROM residuals),
bins AS (
    SELECT low, span / k AS width, k FROM (
        SELECT *, if(span = 0, 1, ceil(greatest(log2(n) + 1, span / nullif(2 * iqr / cbrt(n), 0))))
            AS k
        FROM spread WHERE n > 0))
SELECT bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
    count(*) AS n_rows
FROM (
    SELECT *, least(floor((residual - low) / nullif(width, 0)) + 1, k)::BIGINT AS bin_no
    FROM residuals, bins)
GROUP BY ALL"""

RESIDUAL_DENSITY = f"""
WITH RECURSIVE {RESIDUALS_CTES}, grid AS (
    SELECT point_no::INT AS point_no, low + (point_no - 1) * (high - low) / 199 AS x, h
    FROM range(1, 201) AS points(point_no), (
        SELECT min(residual) AS low, max(residual) AS high,
            stddev_samp(residual) * nullif(count(*), 0) ** -0.2 AS h
        FROM residuals)
    WHERE low < high)
SELECT point_no, x AS residual,
    avg(exp(-0.5 * ((x - residuals.residual) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM grid, residuals GROUP BY 1, 2"""

WINNER_HIT_RATE = f"""
SELECT {RACE_MONTH} AS race_month, count(*) AS n_races, count(*) FILTER (is_hit) AS n_hits,
    n_hits / n_races AS hit_rate
FROM (
    SELECT ranked.race_id, bool_or(predicted_rank = 1) AS is_hit
    FROM ({RANKED_RUNNERS}) ranked JOIN archive_targets USING (entry_id)
    WHERE clean_position = 1 GROUP BY 1)
GROUP BY 1"""

FEATURE_IMPORTANCE = f"""
WITH {LATEST_MODEL_CTE}, scores AS (
    SELECT feature, feature_no, count(gain) AS n_splits, coalesce(avg(gain), 0) AS score
    FROM model JOIN model_features USING (model_id)
    LEFT JOIN (FROM model_nodes WHERE NOT is_leaf) USING (model_id, feature) GROUP BY 1, 2)
SELECT feature, n_splits, importance,
    row_number() OVER (ORDER BY importance DESC, feature_no)::INT AS importance_rank
FROM (SELECT *, coalesce(score / nullif(sum(score) OVER (), 0), 0) AS importance FROM scores)"""
