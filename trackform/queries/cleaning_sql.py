"""DuckDB SQL for the queries in :mod:`trackform.queries.cleaning`."""

WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    return rf"""list_transform([{trim_sql(expr)}], lambda t: CASE
        WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END)[1]"""


def place(expr: str) -> str:
    return f"""list_transform([{number(expr)}], lambda p: CASE
        WHEN p <> floor(p) THEN NULL WHEN p < 1 OR p > 6 THEN 6 ELSE p::INT END)[1]"""


_PRE_RACE_COLUMNS = rf"""
    list_transform([{trim_sql("race_date")}], lambda t: CASE
        WHEN t LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(t, '[0-9][0-9]?-[A-Za-z]{{3}}-[0-9]{{4}}')
            THEN try_strptime(t, '%d-%b-%Y')::DATE
        WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN TRY_CAST(t AS DATE)
    END)[1] AS clean_date,
    nullif(nullif(nullif(upper({trim_sql("grade")}), ''), 'NAN'), 'NONE') AS clean_grade,
    TRY_CAST(left(regexp_extract(race_name, '[0-9]{{3,}}'), 4) AS INT) AS clean_distance,
    TRY_CAST(regexp_extract(race_name, 'Race{WHITESPACE_PATTERN}+([0-9]+)', 1) AS INT) AS race_number,
    {trim_sql(rf"nullif(regexp_extract(race_name, '\(Grade{WHITESPACE_PATTERN}*:([^)]+)\)', 1), '')")}
        AS race_grade"""

RACE_ID = """concat_ws('_', coalesce(clean_date::VARCHAR, 'nan'), coalesce(track, 'nan'),
    coalesce(race_number::VARCHAR, 'nan'))"""


def cleaned(source: str) -> str:
    """Build a subquery that selects all columns of ``source`` plus the cleaned columns."""
    return rf"""(
    SELECT *, {_PRE_RACE_COLUMNS},
        {number("pos")} AS stated_place,
        {place("pos")} AS clean_position,
        {place("replace(replace(pos, '0', ''), '.', '')")} AS legacy_position,
        {number("wt")} AS clean_weight,
        {number("est_time")} AS clean_est_time,
        {number("win_time")} AS clean_time,
        {number(f"regexp_split_to_array({trim_sql('going')}, '{WHITESPACE_PATTERN}')[1]")} AS clean_going,
        {number(r"regexp_replace(prize, '[€£$,\x{80}]', '', 'g')")} AS clean_prize,
        TRY_CAST(regexp_extract(trap, '[0-9]+') AS INT) AS clean_trap
    FROM {source})"""


CLEANED_CTE = f"cleaned AS MATERIALIZED {cleaned('race_results')}"
CLEANED_CARDS_CTE = f"""cards AS MATERIALIZED (
    SELECT *, {_PRE_RACE_COLUMNS}, {number("weight")} AS clean_weight FROM race_cards)"""
IS_REPLACED = "stated_place = floor(stated_place) AND stated_place NOT BETWEEN 1 AND 6"

_TYPED_COLUMNS = "clean_date, clean_position, clean_weight, clean_est_time, clean_going"

TYPED_RESULTS = (
    f"WITH {CLEANED_CTE} SELECT entry_id, {_TYPED_COLUMNS}, clean_grade FROM cleaned"
)

RACE_NAME_PARTS = f"""
WITH {CLEANED_CTE} SELECT entry_id, clean_distance, race_number, race_grade FROM cleaned"""

TYPED_RESULT_SHEET = f"""
WITH {CLEANED_CTE}
SELECT entry_id, clean_date, clean_position, clean_trap, clean_prize, clean_time, clean_going,
    clean_weight
FROM cleaned"""

REPLACED_PLACES = f"""
WITH {CLEANED_CTE}
SELECT entry_id, pos, stated_place AS parsed_position, clean_position
FROM cleaned WHERE {IS_REPLACED}"""

RAW_ROW_PROBLEMS = f"""
WITH {CLEANED_CTE}, {CLEANED_CARDS_CTE}
SELECT 'result' AS source, entry_id AS row_id, 'bad_date' AS problem, race_date AS raw_value
FROM cleaned WHERE clean_date IS NULL AND {trim_sql("race_date")} <> ''
UNION ALL SELECT 'result', entry_id, 'bad_trap', trap FROM cleaned WHERE clean_trap IS NULL
UNION ALL SELECT 'result', entry_id, 'bad_prize', prize
FROM cleaned WHERE clean_prize IS NULL AND {trim_sql("prize")} <> ''
UNION ALL SELECT 'card', card_id, 'bad_date', race_date
FROM cards WHERE clean_date IS NULL AND {trim_sql("race_date")} <> ''
UNION ALL SELECT 'card', card_id, 'no_race_number', race_name
FROM cards WHERE race_number IS NULL"""

CLEANING_COVERAGE = f"WITH {CLEANED_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({raw_column} IS NULL) AS n_source_null,
        count(*) FILTER ({raw_column} IS NOT NULL AND {name} IS NULL) AS n_unreadable,
        count({name}) AS n_clean, count({name}) > 0 AS has_values
    FROM cleaned"""
    for name, raw_column in {
        "clean_date": "race_date",
        "clean_position": "pos",
        "clean_weight": "wt",
        "clean_est_time": "est_time",
        "clean_going": "going",
        "clean_grade": "grade",
        "clean_distance": "race_name",
        "race_number": "race_name",
        "race_grade": "race_name",
    }.items()
)

SUSPECT_RACES = f"""
WITH {CLEANED_CTE}
SELECT {RACE_ID} AS race_id, count(*) AS n_rows,
    count(greyhound) - count(DISTINCT greyhound) AS n_repeated,
    count(*) FILTER (clean_position = 1) AS n_winners,
    count(DISTINCT clean_distance) AS n_distances
FROM cleaned
WHERE clean_date IS NOT NULL AND track IS NOT NULL AND race_number IS NOT NULL
GROUP BY 1
HAVING n_rows > 6 OR n_repeated > 0 OR n_winners <> 1 OR n_distances > 1"""

_NAME_VARIANT_COLUMNS = f"""greyhound, count(*) AS n,
    lower(trim(regexp_replace(nfc_normalize(greyhound), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')) AS plain,
    array_to_string(list_transform(
        regexp_extract_all(hex(greyhound), '..'), lambda b: chr(('0x' || b)::INT)
    ), '') AS misread"""

UNKNOWN_CARD_DOGS = f"""
WITH r AS (SELECT {_NAME_VARIANT_COLUMNS} FROM race_results WHERE greyhound IS NOT NULL GROUP BY 1),
c AS (SELECT {_NAME_VARIANT_COLUMNS} FROM race_cards WHERE greyhound IS NOT NULL GROUP BY 1)
SELECT greyhound, n AS n_cards,
    (SELECT coalesce(sum(n), 0) FROM r WHERE r.plain = c.plain)::BIGINT AS n_lookalike_results,
    (SELECT coalesce(sum(n), 0) FROM r
     WHERE r.misread = c.greyhound OR r.greyhound = c.misread)::BIGINT AS n_misread_results
FROM c WHERE greyhound NOT IN (SELECT greyhound FROM r)"""


def _null_if_missing_sql(name: str) -> str:
    return f"""CASE WHEN {name} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
        '-1.#QNAN') THEN {name} END AS {name}"""


RESULTS_THROUGH_CSV = f"""
WITH {CLEANED_CTE}
SELECT entry_id, {", ".join(map(_null_if_missing_sql, ["track", "race_name", "greyhound", "prize"]))},
    {_TYPED_COLUMNS}, {_null_if_missing_sql("clean_grade")}
FROM cleaned"""

RACING_ORDER = f"""
WITH {CLEANED_CTE}
SELECT entry_id, row_number() OVER (ORDER BY clean_date, track, race_number, entry_id) AS row_no,
    clean_date, track, race_number
FROM cleaned"""
