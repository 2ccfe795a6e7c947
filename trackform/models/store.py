"""Model persistence as three Parquet tables that any engine can read.

``saved_models`` has one row per model, ``model_features`` holds its ordered features and medians,
and ``model_nodes`` holds its trees. A store is a folder that contains these tables, either directly
or in its sub-folders.
"""

import secrets
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from trackform.errors import InputError
from trackform.models.model import MAX_NODES, NODE_TYPES, TreeModel
from trackform.schemas import to_ddl
from trackform.sources import storage
from trackform.sources.tables import create_small_dataframe, table_path, write_table

_SCHEMAS = {
    "saved_models": (
        "model_id bigint, model_name string, saved_at timestamp_ntz, base_score double, "
        "target string"
    ),
    "model_features": "model_id bigint, feature_no int, feature string, stored_median double",
    "model_nodes": to_ddl({"model_id": "bigint", **NODE_TYPES}),
}


@dataclass(frozen=True)
class ModelStore:
    """Reader for the models under ``folder``. The folder listing is cached on first access."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[Row]:
        """Return the catalogue entries, one per saved model."""
        entries = self._table("saved_models").collect()
        if not entries:
            raise InputError(f"No saved model in {self.folder}")
        return entries

    def find(self, name: str | None = None, model_id: int | None = None) -> Row:
        """Return the catalogue entry of the latest model, optionally filtered by name and ID."""
        filters = {"model_name": name, "model_id": model_id}
        filters = {
            column: value for column, value in filters.items() if value is not None
        }
        models_df = self._table("saved_models")
        for column, value in filters.items():
            models_df = models_df.where(col(column) == value)
        entry = models_df.orderBy(desc("saved_at"), desc("model_id")).first()
        if entry is None:
            raise InputError(f"No saved model in {self.folder} matches {filters}")
        return entry

    def features(self) -> list[str]:
        """Return the distinct feature names across all saved models."""
        features_df = self._table("model_features").select("feature").distinct()
        return [row.feature for row in features_df.collect()]

    def medians(self, entry: Row) -> dict[str, float | None]:
        """Map a model's features, in order, to their stored medians (``None`` if absent)."""
        feature_rows = self._table("model_features", entry).drop("model_id").collect()
        if not feature_rows:
            raise InputError(f"Model {entry.model_name} has no stored feature list")
        return {
            row.feature: row.stored_median
            for row in sorted(feature_rows, key=lambda row: row[:2])
        }

    def load(self, entry: Row) -> TreeModel:
        # Reading one node past the limit is enough for TreeModel to reject an oversized model.
        nodes = (
            self._table("model_nodes", entry).select(*NODE_TYPES).limit(MAX_NODES + 1)
        )
        nodes = nodes.toArrow().to_pandas()
        target = entry.target or TreeModel.target
        return TreeModel(
            entry.model_name, entry.base_score, self.medians(entry), nodes, target
        )

    def importance(self, entry: Row) -> DataFrame:
        """Compute :func:`feature_importance` for a saved model."""
        return feature_importance(
            self._table("model_features", entry), self._table("model_nodes", entry)
        )

    @cached_property
    def _folders(self) -> list[str]:
        # The catalogue is written last, so a partially saved model has no entry in it.
        catalogue_paths = [
            *storage.find(self.spark, self.folder, "saved_models.parquet"),
            *storage.find(self.spark, self.folder, "*/saved_models.parquet"),
        ]
        if not catalogue_paths:
            raise InputError(f"No saved model in {self.folder}")
        return [path.rpartition("/")[0] for path in catalogue_paths]

    def _table(self, table_name: str, entry: Row | None = None) -> DataFrame:
        paths = (table_path(folder, table_name) for folder in self._folders)
        df = self.spark.read.schema(_SCHEMAS[table_name]).parquet(*paths)
        return df if entry is None else df.where(col("model_id") == entry.model_id)


def load_model(spark: SparkSession, folder: str, name: str | None = None) -> TreeModel:
    """Load the latest model from a store, optionally filtered by name."""
    store = ModelStore(spark, folder)
    return store.load(store.find(name))


def save_model(spark: SparkSession, model: TreeModel, folder: str) -> TreeModel:
    """Save the model to ``<folder>/model_<timestamp>`` and return a copy with that name."""
    saved_at = datetime.now(UTC).replace(tzinfo=None)
    model = replace(model, name=f"model_{saved_at:%Y%m%d_%H%M%S_%f}")
    model_id = secrets.randbits(63)
    nodes_df = spark.createDataFrame(_nodes_to_arrow(model))
    tables = {
        "model_nodes": nodes_df.select(
            lit(model_id).cast("bigint").alias("model_id"), "*"
        ),
        "model_features": create_small_dataframe(
            spark,
            [
                (model_id, feature_no, *item)
                for feature_no, item in enumerate(model.medians.items(), 1)
            ],
            _SCHEMAS["model_features"],
        ),
        "saved_models": create_small_dataframe(
            spark,
            [(model_id, model.name, saved_at, model.base_score, model.target)],
            _SCHEMAS["saved_models"],
        ),
    }
    for table_name, df in tables.items():
        write_table(df.coalesce(1), f"{folder}/{model.name}", table_name)
    return model


def model_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Compute :func:`feature_importance` for an in-memory model."""
    features_df = create_small_dataframe(
        spark, enumerate(model.features, 1), "feature_no int, feature string"
    )
    return feature_importance(
        features_df, spark.createDataFrame(_nodes_to_arrow(model))
    )


def _nodes_to_arrow(model: TreeModel) -> pa.Table:
    return pa.Table.from_pandas(model.nodes, preserve_index=False)


def feature_importance(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Rank one model's features by mean split gain, normalised to sum to 1."""
    split_stats_df = (
        nodes_df.where(~col("is_leaf"))
        .groupBy("feature")
        .agg(count("*").alias("n_splits"), avg("gain").alias("score"))
    )
    # Unpartitioned windows are safe here because there is only one row per feature.
    normalised_gain = try_divide("score", F.sum("score").over(Window.partitionBy()))
    rank = row_number().over(Window.orderBy(desc("importance"), "feature_no"))
    return (
        features_df.join(split_stats_df, "feature", "left")
        .withColumn("importance", zeroifnull(normalised_gain))
        .select(
            "feature",
            zeroifnull("n_splits").alias("n_splits"),
            "importance",
            rank.alias("importance_rank"),
        )
    )
