"""Check that a refresh returns the stored rows without shuffling the unchanged ones."""

import pytest
from pyspark.sql.functions import col, nullifzero

from tests.helpers import assert_same_rows, task_metrics
from trackform.operators import skew
from trackform.operators.updates import has_distinct_ids
from trackform.plans.updates import refresh_history
from trackform.queries import inputs
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.tables import create_small_dataframe


def test_rows_of_named_dogs_are_returned_without_a_shuffle(
    spark, awkward_data, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    paths = inputs.results_path(awkward_data), inputs.updates_path(awkward_data)
    history_df, report = refresh_history(spark, *paths, str(tmp_path))
    with task_metrics(spark, tmp_path / "log") as tasks:
        rows = history_df.toArrow()
    n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    n_null_keys = (
        inputs.results(spark, awkward_data).filter("greyhound IS NULL").count()
    )
    assert n_shuffled <= n_null_keys + report["applied_updates"] < len(rows)
    assert sum(rows["is_refreshed"].to_pylist()) == report["refreshed_rows"]
    stored_df = KeyedTable.open(spark, f"{tmp_path}/history").read()
    assert_same_rows(rows.drop_columns("is_refreshed"), stored_df)


@pytest.mark.parametrize("limit", [0, 10])
def test_split_by_keys_is_independent_of_broadcast_limit(spark, limit):
    spark = spark.newSession()
    spark.conf.set(skew.BROADCAST_KEYS_SETTING, str(limit))
    spark.conf.set(skew.HEAVY_KEY_ROWS_SETTING, "25")
    df = spark.range(90).withColumn("key", nullifzero(col("id") % 3))
    splits = skew.split_by_keys(df, spark.range(1, 2).toDF("key"), row_key=["id"])
    matched_ids, unmatched_ids = (
        sorted(row.id for row in split.collect()) for split in splits
    )
    assert matched_ids == list(range(1, 90, 3))
    assert unmatched_ids == [row_id for row_id in range(90) if row_id % 3 != 1]


@pytest.mark.parametrize(
    ("stored", "winning", "expected"),
    [
        ([1, 2], [2], True),
        ([1, 1], [2], False),
        ([1, None], [2], False),
        ([1], [None], False),
    ],
)
def test_detects_duplicate_and_null_ids(spark, stored, winning, expected):
    dfs = (
        create_small_dataframe(spark, zip(ids), "entry_id bigint")
        for ids in (stored, winning)
    )
    assert has_distinct_ids(*dfs) is expected
