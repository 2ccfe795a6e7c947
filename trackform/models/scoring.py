"""Batch scoring: predictions, feature contributions and error metrics per boosting iteration.

Spark imputes missing values and partitions the rows; NumPy evaluates the trees on each Arrow batch.
Compiling the trees into SQL expressions would fail long before reaching a thousand deep trees.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, sqrt, try_divide

from trackform.errors import require_columns
from trackform.models import trees as tree_arithmetic
from trackform.models.model import TreeModel
from trackform.operators.dataset import LABEL, impute_column
from trackform.operators.evaluation import PREDICTION_COLUMN
from trackform.sources.tables import create_small_dataframe

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_arithmetic)


def _imputed_feature_columns(model: TreeModel) -> list[Column]:
    return [impute_column(name, model.medians).alias(name) for name in model.features]


def prediction_column(model: TreeModel) -> Column:
    """Return the predicted time, imputing missing features with the model's stored medians."""
    trees, base_score = model.trees, model.base_score

    @arrow_udf("double")
    def predict(*feature_arrays: pa.Array) -> pa.Array:
        batch = np.stack(feature_arrays)
        return pa.array(sum((tree.predict(batch) for tree in trees), base_score))

    return predict(*_imputed_feature_columns(model))


def score(
    df: DataFrame, model: TreeModel, output_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Append the model's predicted time, raising an error if a feature column is missing."""
    require_columns(df, model.features, f"the rows to score with {model.name}")
    return df.withColumn(output_col, prediction_column(model))


def contributions_column(model: TreeModel, features: list[str] | None = None) -> Column:
    """Return an array column of Shapley values for ``features`` (default: all model features)."""
    trees = model.trees
    feature_indices = [
        model.features.index(name) for name in features or model.features
    ]

    @arrow_udf("array<double>")
    def explain(*feature_arrays: pa.Array) -> pa.Array:
        batch = np.stack(feature_arrays)
        contributions = np.zeros((len(feature_indices), batch.shape[1]))
        for tree in trees:
            tree.add_contributions(
                batch, dict(zip(feature_indices, contributions, strict=True))
            )
        offsets = np.arange(
            0, contributions.size + 1, len(feature_indices), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, contributions.T.ravel())

    return explain(*_imputed_feature_columns(model))


def base_value(model: TreeModel) -> float:
    """Return the model's expected output; adding a row's contributions gives its prediction."""
    return float(model.base_score + sum(tree.expected_value() for tree in model.trees))


def error_curve(labelled_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute ``rmse`` and ``mae`` after each ``tree_no`` in one pass, using per-batch sums."""
    trees, base_score = model.trees, model.base_score
    totals_schema = "tree_no int, n_rows bigint, squared double, absolute double"

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, *feature_arrays in (batch.columns for batch in batches):
            batch, error = np.stack(feature_arrays), base_score - labels.to_numpy()
            squared_sums, absolute_sums = [], []
            for tree in trees:
                error += tree.predict(batch)
                squared_sums.append(np.square(error).sum())
                absolute_sums.append(np.abs(error).sum())
            yield pa.record_batch(
                {
                    "tree_no": pa.array([tree.number for tree in trees], pa.int32()),
                    "n_rows": [len(error)] * len(trees),
                    "squared": squared_sums,
                    "absolute": absolute_sums,
                }
            )

    zero_totals_df = create_small_dataframe(
        labelled_df.sparkSession,
        [(tree.number, 0, 0.0, 0.0) for tree in trees],
        totals_schema,
    )
    n_rows = F.sum("n_rows")
    return (
        labelled_df.select(LABEL, *_imputed_feature_columns(model))
        .mapInArrow(sum_errors, totals_schema)
        .union(zero_totals_df)
        .groupBy("tree_no")
        .agg(
            sqrt(try_divide(F.sum("squared"), n_rows)).alias("rmse"),
            try_divide(F.sum("absolute"), n_rows).alias("mae"),
        )
    )
