"""Test that each slice's carry-over rows are computed without sorting whole input partitions."""

import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import assert_same_rows, task_metrics
from trackform.operators import measures, timeline
from trackform.operators.timeline import Timeline

N_ROWS, TASK_ROWS = 6_000, 1_000


@pytest.fixture
def runs(spark):
    """Return synthetic runs in one partition, half of them under the skewed key ``Unnamed``."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.trackform.taskRows", str(TASK_ROWS))
    spark.conf.set("spark.trackform.heavyKeyRows", "2000")
    return spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id",
        "if(id % 2 = 0, 'Unnamed', string(id % 199)) AS dog",
        "nullif(id % 7, 0) AS place",
    )


@pytest.fixture
def scan(runs, monkeypatch, tmp_path):
    """Return a function that adds a measure as the ``found`` column.

    It also asserts that computing the carry-over rows sorts only individual slices.
    """
    plans, original_stage = {}, timeline.stage

    def spy_stage(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(df, label)

    def scan_and_verify(key, measure, **options):
        with task_metrics(runs.sparkSession, tmp_path / "log") as tasks:
            result_df = Timeline(key, ("id",)).scan(runs, {"found": measure}, **options)
        before_first_shuffle = plans["opening-rows"].rpartition("Exchange")[2]
        assert "Sort" not in before_first_shuffle
        assert (
            max(t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks)
            < 2 * TASK_ROWS
        )
        return result_df

    monkeypatch.setattr(timeline, "stage", spy_stage)
    return scan_and_verify


def test_rolling_mean_without_partition_key(runs, scan):
    expected_mean = expr(
        "avg(place) OVER (ORDER BY id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
    )
    actual = scan(None, measures.running_mean(col("place"), 5))
    assert_same_rows(actual, runs.withColumn("found", expected_mean))


def test_previous_value_with_skewed_key(runs, scan):
    actual = scan("dog", measures.previous_value(col("place")))
    expected_lag = expr("lag(place) OVER (PARTITION BY dog ORDER BY id)")
    assert_same_rows(actual, runs.withColumn("found", expected_lag))


def test_rolling_mean_with_uncounted_rows_and_skewed_key(runs, scan):
    rolling_mean = measures.mean(col("place"), lookback=5)
    is_counted = col("id") % 5 > 0
    actual = scan("dog", rolling_mean, counted=is_counted).toArrow()
    runs.sparkSession.conf.unset("spark.trackform.heavyKeyRows")
    assert_same_rows(
        actual,
        Timeline("dog", ("id",)).scan(
            runs, {"found": rolling_mean}, counted=is_counted
        ),
    )
