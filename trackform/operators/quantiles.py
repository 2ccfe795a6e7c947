"""Exact and approximate quantiles, computed without shuffling or collecting the raw values."""

import json
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    count,
    count_if,
    floor,
    from_json,
    isnull,
    lit,
    ln,
    percentile,
    percentile_approx,
    posexplode,
    posexplode_outer,
    signum,
    when,
)

from trackform.functions.text import finite_or_null
from trackform.operators.skew import sketch_shard
from trackform.sources.tables import create_small_dataframe

# After the first pass, each bucket spans fewer than 2**45 doubles, which three more passes can resolve.
_BUCKETS_PER_DOUBLING = 256
_BUCKETS_PER_RANGE = 65_536
_RANGES_SCHEMA = "column_no int, n_finite bigint, n_gaps bigint, before bigint, low double, high double"


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per column, with its ``name``, ``n_finite``, ``n_gaps`` and ``quantiles`` array.

    Quantile p is linearly interpolated at sorted position ``p * (n - 1)`` of the finite values,
    and is null if there are none. Spark's ``percentile`` gathers a column's distinct values in a
    single task. This function instead uses a histogram to locate the buckets containing the target
    positions, then refines them until each holds one distinct value. That usually takes two scans
    and at most four, so ``df`` should be materialized.
    """
    buckets = _collect_target_buckets(_coarse_histogram(df, columns), probabilities)
    while unresolved := [bucket for bucket in buckets if bucket.low != bucket.high]:
        buckets = [bucket for bucket in buckets if bucket.low == bucket.high]
        buckets += _collect_target_buckets(
            _refine_histogram(df, columns, unresolved), probabilities
        )

    def summarize_column(column_no: int) -> tuple:
        col_buckets = [bucket for bucket in buckets if bucket.column_no == column_no]
        n_finite, n_gaps = (
            (col_buckets[0].n_finite, col_buckets[0].n_gaps) if col_buckets else (0, 0)
        )

        def get_value_at(position: int) -> float:
            return max(
                bucket.low for bucket in col_buckets if bucket.before <= position
            )

        def compute_quantile(probability: float) -> float:
            position = (n_finite - 1) * probability
            low = get_value_at(math.floor(position))
            high = get_value_at(math.ceil(position))
            return low + (high - low) * (position % 1)

        quantiles = [
            compute_quantile(probability) if n_finite else None
            for probability in probabilities
        ]
        return columns[column_no], n_finite, n_gaps, quantiles

    schema = "name string, n_finite bigint, n_gaps bigint, quantiles array<double>"
    return create_small_dataframe(
        df.sparkSession, map(summarize_column, range(len(columns))), schema
    )


def _bucket_aggregates() -> list[Column]:
    agg_funcs = {"size": count, "low": F.min, "high": F.max}
    return [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]


def _count_values_below(*partition_cols: str) -> Column:
    """Count the values in all lower buckets. Each window partition has a bounded number of buckets."""
    window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("low"))
    return F.sum("size").over(window) - F.col("size")


def _coarse_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bucket values by sign and log magnitude, which needs no known range and is robust to outliers."""
    values = posexplode(array(*(finite_or_null(F.col(name)) for name in columns)))
    magnitude = floor(ln(F.abs("value")) * (_BUCKETS_PER_DOUBLING / math.log(2)))
    column_window = Window.partitionBy("column_no")
    return (
        df.select(values.alias("column_no", "value"))
        .groupBy("column_no", signum("value").cast("int"), magnitude)
        .agg(*_bucket_aggregates(), count_if(isnull("value")).alias("gaps"))
        .withColumns(
            {
                "n_finite": F.sum("size").over(column_window),
                "n_gaps": F.sum("gaps").over(column_window),
                "before": _count_values_below("column_no"),
            }
        )
    )


def _refine_histogram(
    df: DataFrame, columns: Sequence[str], ranges: Sequence[Row]
) -> DataFrame:
    """Split each of ``ranges`` into equal-width buckets. There are at most two ranges per quantile."""
    target_indices = {value_range.column_no for value_range in ranges}
    value_cols = (
        F.col(name) if index in target_indices else lit(None)
        for index, name in enumerate(columns)
    )
    values = posexplode(array(*(col.cast("double") for col in value_cols)))
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bucket = floor((value - low) / (high - low) * _BUCKETS_PER_RANGE)
    return (
        df.select(values.alias("column_no", "value"))
        .join(
            broadcast(create_small_dataframe(df.sparkSession, ranges, _RANGES_SCHEMA)),
            "column_no",
        )
        .filter(value.between(low, high))
        .groupBy("column_no", "n_finite", "n_gaps", "before", bucket)
        .agg(*_bucket_aggregates())
        .withColumn(
            "before", F.col("before") + _count_values_below("column_no", "before")
        )
    )


def _collect_target_buckets(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect the buckets on either side of each quantile's position, plus the null-value bucket."""

    def overlaps_quantile(probability: float) -> Column:
        position = (F.col("n_finite") - 1) * probability
        n_below = F.col("before")
        return (n_below <= ceil(position)) & (floor(position) < n_below + F.col("size"))

    targets_df = histogram_df.filter(
        reduce(or_, map(overlaps_quantile, probabilities), F.col("size") == 0)
    )
    return targets_df.select(
        "column_no", "n_finite", "n_gaps", "before", "low", "high"
    ).collect()


def approximate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return ``n_values`` and a ``quantiles`` array per group, with rank error within ``1 / accuracy``.

    Each shard of a group is sketched and reduced to ``accuracy`` evenly spaced quantiles, which are
    then merged, weighted by the shard's value count. This takes one scan and shuffles no raw values.
    """
    sketch_probabilities = [(index + 0.5) / accuracy for index in range(accuracy)]
    probability_array = from_json(
        lit(json.dumps(sketch_probabilities)), "array<double>"
    )
    n_values = F.col("n_values")
    return (
        df.withColumn("shard", sketch_shard())
        .groupBy(group_col, "shard")
        .agg(
            count(value_col).alias("n_values"),
            percentile_approx(value_col, probability_array, 2 * accuracy).alias(
                "points"
            ),
        )
        .select(
            group_col, n_values, posexplode_outer("points").alias("point_no", "point")
        )
        .groupBy(group_col)
        .agg(
            F.sum(when(F.col("point_no") == 0, n_values).otherwise(0)).alias(
                "n_values"
            ),
            percentile("point", list(probabilities), n_values).alias("quantiles"),
        )
    )
