"""Helpers for adding results to document tables with arbitrary extra columns and duplicate IDs."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOC_KEY = ("doc_id", "text_hash")


def key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _key_struct() -> Column:
    # Match the type of a stored key, so that joins add no implicit cast and preserve partitioning.
    return struct(*key_columns()).cast("struct<doc_id: long, text_hash: long>")


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(name for i in count() if (name := f"_spare{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as top-level columns, evaluating the struct only once."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on :data:`DOC_KEY`, onto ``docs``."""
    join_key = unused_column_name(docs, results)
    value_cols = [name for name in results.columns if name not in DOC_KEY]
    keyed_docs = docs.withColumn(join_key, _key_struct()).drop(*value_cols)
    return keyed_docs.join(
        results.select(struct(*DOC_KEY).alias(join_key), *value_cols), join_key, "left"
    ).drop(join_key)


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each :data:`DOC_KEY` in ``keys``.

    Among duplicates, the row whose non-text columns sort first as JSON is kept, so the result is
    deterministic across runs and partitionings.
    """
    keyed_docs = docs.select(_key_struct().alias("key"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"), {"ignoreNullFields": "false"})
    deduplicated = keyed_docs.groupBy("key").agg(min_by("row", tiebreaker).alias("row"))
    return deduplicated.join(keys.select(struct(*DOC_KEY).alias("key")), "key").select(
        "row.*"
    )


def hash_to_unit_interval(seed: int, *columns: str) -> Column:
    """Hash ``columns`` to a value in [0, 1) that is deterministic across runs and partitionings."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
