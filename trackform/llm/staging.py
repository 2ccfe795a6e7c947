"""Helpers for staging and joining corpus-sized intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackform.operators.skew import salted_join
from trackform.sources import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and clean up the shuffle files used to compute it.

    Downstream steps recover from the staged table, so they never need those files. Spark would
    otherwise keep them until the next garbage collection, and a job would need enough disk for all
    of its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return storage.stage(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_back(
    df: DataFrame, summary_df: DataFrame, join_key: str, row_key: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to the per-key ``summary_df`` on ``join_key``, handling data skew.

    Heavily skewed keys are salted. Staging the summary first lets Spark split moderately skewed
    partitions, which it cannot do in a join that reuses the partitioning of an aggregation.
    """
    return salted_join(
        df, stage(summary_df, f"by-{join_key}"), [join_key], "inner", row_key=row_key
    )
