"""Test that margin training uses numeric targets and drops the raw text result columns."""

import pytest
from pyspark.sql.functions import col

from tests.awkward import INF, NAN
from tests.helpers import as_rows
from trackform.operators.dataset import label_targets
from trackform.plans.margins import train_margin_model
from trackform.queries import inputs
from trackform.settings import LabelSettings, TrainSettings, TreeSettings
from trackform.sources.tables import table_path


@pytest.mark.parametrize("marker", ["-", "-1.0", "-1", "0.0", "NaN"])
def test_numeric_target_labels_match_string_labels_without_parsing(spark, marker):
    values = [0.0, -0.0, -1.0, 0.1 + 0.2, -3e-15, 1e300, INF, -INF, NAN, None]
    targets = spark.createDataFrame([(value,) for value in values], "margin double")
    label_settings = LabelSettings("margin", marker, fill_value=9.0)
    from_numeric = label_targets(targets, label_settings).drop("margin")
    from_string = label_targets(
        targets.select(col("margin").cast("string")), label_settings
    ).drop("margin")
    assert repr(as_rows(from_numeric)) == repr(as_rows(from_string))
    assert "regexp" not in from_numeric._jdf.queryExecution().optimizedPlan().toString()


def test_margins_table_includes_only_exported_columns(spark, small_data, tmp_path):
    output_dir = str(tmp_path)
    training = TrainSettings(features=("avg_position", "grade", "colour"))
    _, report = train_margin_model(
        spark,
        inputs.results_path(small_data),
        output_dir,
        training=training,
        trees=TreeSettings(1),
    )
    assert report["left_out"] == {"grade": "not_numeric", "colour": "absent"}
    assert len(report["examples"]["grade"]) == 5
    assert "race_name" in spark.read.parquet(table_path(output_dir, "history")).columns
    assert (
        "race_name" not in spark.read.parquet(table_path(output_dir, "margins")).columns
    )
