"""Test that hyperparameter search avoids unnecessary computation, using synthetic data."""

import sys

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.awkward import INF, NAN
from trackform.functions.text import finite_or_null

FEATURES = ("distance", "form", "weight")


def make_runners_df(spark, n_rows):
    """Build synthetic runners whose ``actual_time`` is constant at the shorter distance."""
    features_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS entry_id",
        "double(325 + id % 2 * 200) AS distance",
        "double(id % 7) AS form",
        "double(id % 31) AS weight",
    )
    return features_df.withColumn(
        "actual_time", expr("if(distance < 400, 16, 28 + form + rand(1))")
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_finite_or_null_preserves_finite_values_exactly(spark, sign):
    finite_values = [sign * value for value in (0.0, 5e-324, 29.41, sys.float_info.max)]
    df = spark.createDataFrame(
        [(x,) for x in [*finite_values, sign * INF, NAN, None]], "x double"
    )
    actual = [value for (value,) in df.select(finite_or_null(col("x"))).collect()]
    assert repr(actual) == repr([*finite_values, None, None, None])
