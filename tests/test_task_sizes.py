"""Check that rows sorted per task stay bounded, even with one shuffle partition configured."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.helpers import assert_same_rows, task_metrics
from trackform.operators import audits, measures, preference, skew
from trackform.operators.timeline import Timeline

N_ROWS, TASK_ROWS = 20_000, 1_000


@pytest.fixture
def runs(spark):
    """Return skewed runs: 10% share the key "Unnamed", and other dogs have about ten each."""
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.trackform.taskRows", str(TASK_ROWS))
    spark.conf.set("spark.trackform.heavyKeyRows", "400")
    return spark.range(N_ROWS).selectExpr(
        "id AS entry_id",
        "if(id % 10 = 0, 'Unnamed', string(id % 1999)) AS greyhound",
        "DATE '2020-01-01' + int(id div 200) AS clean_date",
        "int(id % 6) + 1 AS clean_position",
        "525 AS clean_distance",
    )


def assert_balanced_tasks(df):
    """Assert that each partition has under 2 * TASK_ROWS rows and return the rows as Arrow."""
    rows = df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(rows["task"].to_pylist()).values()) < 2 * TASK_ROWS
    return rows.drop_columns("task")


@pytest.mark.parametrize(
    "key, sort", [("greyhound", False), ("greyhound", True), (None, False)]
)
def test_running_measures_have_balanced_partitions(runs, key, sort):
    counts_df = Timeline(key, ("entry_id",)).scan(
        runs, {"n": measures.count()}, sort=sort
    )
    expected_count = expr(
        f"row_number() OVER (PARTITION BY {key or 0} ORDER BY entry_id) - 1"
    )
    assert_same_rows(
        assert_balanced_tasks(counts_df), runs.withColumn("n", expected_count)
    )


def test_heavy_key_slices_are_spread_across_partitions(runs):
    runs = runs.withColumn(
        "greyhound", expr("if(entry_id % 4 = 0, 'Unnamed', greyhound)")
    )
    counts_df = Timeline("greyhound", ("entry_id",)).scan(runs, {"n": measures.count()})
    rows = (
        counts_df.withColumn("task", spark_partition_id()).toArrow().sort_by("entry_id")
    )
    heavy_key_tasks = (
        row["task"] for row in rows.to_pylist() if row["greyhound"] == "Unnamed"
    )
    # Skip the first slice: it stays in the partition that the unsplit key would be assigned to.
    _, *later_slice_tasks = (task for task, _ in groupby(heavy_key_tasks))
    n_tasks = len(rows["task"].unique())
    assert len(set(later_slice_tasks)) == min(len(later_slice_tasks), n_tasks) > 10


def test_sort_heavy_plans_use_smaller_partitions(runs):
    runs = runs.withColumns({"trap": col("entry_id") % 6, "grade": col("entry_id") % 3})
    rolling_means = {
        f"recent_{index}": measures.mean(col("clean_position"), within, lookback=5)
        for index, within in enumerate([[], ["trap"], ["grade"], ["trap", "grade"]])
    }
    timeline = Timeline("greyhound", ("entry_id",))
    is_result = col("entry_id") % 7 > 0
    result_df = timeline.scan(runs, rolling_means, counted=is_result)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 8)
    rows = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(rows["task"].to_pylist()).values()) < TASK_ROWS
    runs.sparkSession.conf.unset("spark.trackform.taskRows")
    runs.sparkSession.conf.unset("spark.trackform.heavyKeyRows")
    assert_same_rows(
        rows.drop_columns("task"), timeline.scan(runs, rolling_means, counted=is_result)
    )


def test_pruning_applies_broadcast_limit_to_distinct_keys(runs):
    runs.sparkSession.conf.set(skew.BROADCAST_KEYS_SETTING, "2")
    cards_df = runs.filter(col("greyhound").isin("1", "2"))
    assert_same_rows(skew.prune_to_keys(runs, cards_df, "greyhound"), cards_df)


def test_daily_summary_has_balanced_partitions(runs):
    summary = assert_balanced_tasks(preference.compute_daily_summary(runs))
    runs.sparkSession.conf.unset("spark.trackform.taskRows")
    assert_same_rows(summary, preference.compute_daily_summary(runs))


def test_compare_columns_has_bounded_shuffle_reads(runs, tmp_path):
    shifted_df = runs.withColumn("clean_position", col("clean_position") + 1)
    with task_metrics(runs.sparkSession, tmp_path / "log") as tasks:
        (report,) = audits.compare_columns(
            runs, shifted_df, ["clean_position"]
        ).collect()
    assert (report.n_value_differs, report.max_difference) == (N_ROWS, 1)
    max_join_input_rows = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert max_join_input_rows < 3 * TASK_ROWS


def test_daily_summary_has_bounded_shuffle_reads(runs, tmp_path):
    summary_df = preference.compute_daily_summary(runs)
    with task_metrics(runs.sparkSession, tmp_path / "log") as tasks:
        rows = summary_df.toArrow()
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2 * TASK_ROWS
    )
    runs.sparkSession.conf.unset("spark.trackform.heavyKeyRows")
    assert_same_rows(rows, preference.compute_daily_summary(runs))


def test_preferred_distance_join_has_bounded_shuffle_reads(runs, tmp_path):
    preferred_df = preference.add_preferred_distance(runs, legacy=True)
    with task_metrics(runs.sparkSession, tmp_path / "log") as tasks:
        assert len(assert_balanced_tasks(preferred_df)) == N_ROWS
    max_join_input_rows = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert max_join_input_rows < 3 * TASK_ROWS
