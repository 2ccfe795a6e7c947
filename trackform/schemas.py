"""Schemas of the tables shared between jobs. The grain is one row per dog per race."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

DOG_COLUMN = "greyhound"
FILE_NAME_COLUMN = "file_name"
RECORD_KEY = ("file_id", "record_no")

RESULT_FIELDS = (
    "race_date",
    "track",
    "race_name",
    "greyhound",
    "pos",
    "trap",
    "prize",
    "win_time",
    "going",
    "wt",
    "grade",
    "est_time",
)
CARD_FIELDS = ("race_date", "track", "race_name", "greyhound", "grade", "weight")

RESULTS_SCHEMA = {
    "entry_id": "bigint",
    **dict.fromkeys(RESULT_FIELDS, "string"),
    "loaded_at": "timestamp_ntz",
}
CARDS_SCHEMA = {
    "card_id": "bigint",
    **dict.fromkeys(CARD_FIELDS, "string"),
    "loaded_at": "timestamp_ntz",
}
DELIVERIES_SCHEMA = {
    "file_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "file_bytes": "binary",
}
TARGETS_SCHEMA = {
    "entry_id": "bigint",
    "unique_id": "string",
    "race_id": "string",
    "clean_position": "int",
    "est_time": "string",
}

CLEANED_SCHEMA = {
    "clean_date": "date",
    "clean_position": "int",
    "clean_weight": "double",
    "clean_est_time": "double",
    "clean_going": "double",
    "clean_grade": "string",
    "clean_distance": "int",
    "race_number": "int",
    "race_grade": "string",
}
FORM_SCHEMA = {
    "previous_race": "bigint",
    "previous_same_dog_grade_count": "bigint",
    "previous_same_race_grade_count": "bigint",
    "previous_race_by_clean_distance": "bigint",
    "win_rate": "double",
    "avg_position": "double",
    "win_rate_by_clean_distance": "double",
    "avg_position_by_clean_distance": "double",
    "weight_change": "double",
    "weight_change_pct": "double",
    "avg_weight": "double",
    "weight_dev_from_avg": "double",
}
HISTORY = {
    **RESULTS_SCHEMA,
    **dict.fromkeys(RECORD_KEY, "bigint"),
    **CLEANED_SCHEMA,
    **FORM_SCHEMA,
}

# The approved model features, in the order the models expect.
FEATURE_COLUMNS = (
    "clean_weight",
    "clean_distance",
    "race_number",
    "previous_race",
    "previous_same_dog_grade_count",
    "previous_same_race_grade_count",
    "win_rate",
    "avg_position",
    "weight_change",
    "weight_change_pct",
    "avg_weight",
    "weight_dev_from_avg",
    "previous_race_by_clean_distance",
    "avg_position_by_clean_distance",
    "win_rate_by_clean_distance",
)


def column(name: str) -> Column:
    """Return a column by its quoted name, since input column names may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
