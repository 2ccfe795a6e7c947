"""Check how many times jobs scan and shuffle their input, using Spark task metrics."""

from tests.helpers import read_rows, task_metrics
from trackform.queries import cleaning, legacy


def test_global_expanding_means_shuffle_input_once(spark, medium_data, tmp_path):
    with task_metrics(spark, tmp_path / "log") as tasks:
        n_rows = legacy.table_expanding_means(spark, medium_data).toArrow().num_rows
    n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert n_rows <= n_shuffled < 1.01 * n_rows


def test_feed_files_are_parsed_once(spark, small_data, tmp_path):
    n_files = len(read_rows(small_data, "feed_files"))
    with task_metrics(spark, tmp_path / "log") as tasks:
        cleaning.ingest_result_files(spark, small_data)
    assert [task["Input Metrics"]["Records Read"] for task in tasks].count(n_files) == 1
