"""DuckDB SQL for the queries in :mod:`trackform.queries.preference`."""

from trackform.queries.cleaning_sql import CLEANED_CTE, CLEANED_CARDS_CTE

_PLACED_CTES = f"""{CLEANED_CTE}, placed AS (
    SELECT *, clean_position AS place FROM cleaned
    WHERE greyhound IS NOT NULL AND clean_date IS NOT NULL AND clean_position IS NOT NULL)"""
_PERFORMANCE_AGGREGATES = (
    "avg(place) AS avg_position, avg(CASE WHEN place = 1 THEN 1 ELSE 0 END) AS win_rate"
)
_FIRST_DISTANCE = """first(clean_distance ORDER BY placed.clean_date, entry_id)
    FILTER (clean_distance IS NOT NULL) AS first_distance"""


def _as_of_ctes(source: str) -> str:
    """Build the point-in-time ``overall`` and ``best`` CTEs for each dog and date in ``source``."""
    return f"""
    days AS (
        SELECT greyhound, clean_date AS day, count(*) AS n_runs FROM {source}
        WHERE greyhound IS NOT NULL AND clean_date IS NOT NULL GROUP BY 1, 2),
    overall AS (
        SELECT greyhound, day, count(*) AS n_placed, max(clean_date) AS last_placed_date,
            {_FIRST_DISTANCE}, {_PERFORMANCE_AGGREGATES}
        FROM days JOIN placed USING (greyhound) WHERE clean_date < day GROUP BY 1, 2),
    best AS (
        SELECT greyhound, day, clean_distance AS distance, {_PERFORMANCE_AGGREGATES}
        FROM days JOIN placed USING (greyhound)
        WHERE clean_date < day AND clean_distance IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(place) >= 3
        QUALIFY row_number() OVER (
            PARTITION BY greyhound, day ORDER BY avg_position, distance) = 1)"""


def preferences_sql(source: str, key: str) -> str:
    """Build the trailing CTEs and SELECT for the preferred distance of each row in ``source``."""
    return f"""{_as_of_ctes(source)}
    SELECT {key}, coalesce(b.distance, o.first_distance) AS clean_distance_preferred,
        coalesce(b.avg_position, o.avg_position) AS avg_position_preferred,
        coalesce(b.win_rate, o.win_rate) AS win_rate_preferred,
        if(clean_distance = clean_distance_preferred, 1, 0) AS is_preferred_distance
    FROM {source} r
    LEFT JOIN overall o ON o.greyhound = r.greyhound AND o.day = r.clean_date
    LEFT JOIN best b ON b.greyhound = r.greyhound AND b.day = r.clean_date"""


RECORD_BEFORE_EACH_DAY = f"""
WITH {_PLACED_CTES}, {_as_of_ctes("cleaned")}
SELECT greyhound, day AS clean_date, n_runs, coalesce(n_placed, 0) AS n_placed, avg_position,
    win_rate, last_placed_date
FROM days LEFT JOIN overall USING (greyhound, day)"""

_DISTANCE_STATS_SQL = f"""
SELECT greyhound, clean_distance, count(*) AS total_races, {_PERFORMANCE_AGGREGATES}
FROM placed WHERE clean_distance IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3"""
_CAREER_STATS_SQL = f"""
SELECT greyhound, count(*) AS total_races, {_FIRST_DISTANCE}, {_PERFORMANCE_AGGREGATES} FROM placed GROUP BY 1"""

PROVEN_DISTANCES = f"WITH {_PLACED_CTES} {_DISTANCE_STATS_SQL}"

CAREER_RECORDS = f"WITH {_PLACED_CTES} {_CAREER_STATS_SQL}"

BEST_DISTANCE = f"""
WITH {_PLACED_CTES}, best AS ({_DISTANCE_STATS_SQL}
    QUALIFY row_number() OVER (PARTITION BY greyhound ORDER BY avg_position, clean_distance) = 1)
SELECT greyhound, clean_distance IS NOT NULL AS is_qualified,
    coalesce(clean_distance, first_distance) AS clean_distance_preferred,
    coalesce(best.avg_position, careers.avg_position) AS avg_position_preferred,
    coalesce(best.win_rate, careers.win_rate) AS win_rate_preferred
FROM ({_CAREER_STATS_SQL}) careers LEFT JOIN best USING (greyhound)"""

RUNNERS_WITHOUT_PROVEN_DISTANCE = f"""
WITH {_PLACED_CTES}, {_as_of_ctes("cleaned")}
SELECT greyhound, day AS clean_date, coalesce(n_placed, 0) AS n_placed, first_distance,
    avg_position, win_rate
FROM days LEFT JOIN overall USING (greyhound, day) ANTI JOIN best USING (greyhound, day)"""

PREFERRED_DISTANCE = f"WITH {_PLACED_CTES}, {preferences_sql('cleaned', 'entry_id')}"

CARD_PREFERRED_DISTANCE = (
    f"WITH {_PLACED_CTES}, {CLEANED_CARDS_CTE}, {preferences_sql('cards', 'card_id')}"
)
