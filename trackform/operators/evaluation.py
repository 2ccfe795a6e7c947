"""Model evaluation metrics for DataFrames with ``actual_time`` and ``predicted_time``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from trackform.functions.identifiers import race_month
from trackform.functions.text import finite_or_null
from trackform.operators.dataset import LABEL
from trackform.operators.ordering import rank_within_group
from trackform.operators.quantiles import approximate_quantiles, exact_quantiles
from trackform.sources.storage import stage
from trackform.sources.tables import create_small_dataframe

PREDICTION_COLUMN = "predicted_time"

# Beyond this many bandwidths a normal density is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def residual(prediction_col: str = PREDICTION_COLUMN) -> Column:
    """Return predicted minus actual time, positive when the dog ran faster than predicted."""
    return col(prediction_col) - col(LABEL)


def fit_metrics(prediction_col: str = PREDICTION_COLUMN) -> list[Column]:
    """Return aggregates ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` (null for a constant label)."""
    error = residual(prediction_col)
    mse = avg(error * error)
    label_variance = when(F.min(LABEL) < F.max(LABEL), var_pop(LABEL))
    return [
        count(error).alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(mse, label_variance)).alias("r2"),
    ]


def aggregate_errors(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_rows``, ``bias``, ``mae`` and ``rmse`` per group."""
    error = residual()
    return scored_df.groupBy(*group_cols).agg(
        count(error).alias("n_rows"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def merge_error_aggregates(partials_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial results of :func:`aggregate_errors`, weighting each by its row count."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n_rows") * value) / F.sum("n_rows")

    return partials_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        weighted_mean(col("bias")).alias("bias"),
        weighted_mean(col("mae")).alias("mae"),
        sqrt(weighted_mean(col("rmse") ** 2)).alias("rmse"),
    )


def distance_baseline(labelled_df: DataFrame) -> DataFrame:
    """Compute ``baseline_rmse`` for a model that predicts the mean time for each distance."""
    return (
        labelled_df.groupBy(finite_or_null(col("clean_distance")))
        .agg(count("*").alias("n_rows"), var_pop(LABEL).alias("variance"))
        .agg(
            sqrt(
                try_divide(F.sum(col("n_rows") * col("variance")), F.sum("n_rows"))
            ).alias("baseline_rmse")
        )
    )


def rank_runners(scored_df: DataFrame, row_id: str) -> DataFrame:
    """Add ``predicted_rank`` within each race, fastest first, with ties ranked 1, 1, 3."""
    scored_df = stage(scored_df, "scored")
    return rank_within_group(
        scored_df, "race_id", PREDICTION_COLUMN, "predicted_rank", row_id=row_id
    )


def count_winner_hits(scored_df: DataFrame) -> DataFrame:
    """Count, per month, the races with a winner and those won by a runner predicted fastest."""
    min_winner_prediction = F.min(
        when(col("clean_position") == 1, col(PREDICTION_COLUMN))
    )
    return (
        scored_df.groupBy("race_id")
        .agg((min_winner_prediction == F.min(PREDICTION_COLUMN)).alias("is_hit"))
        .filter(col("is_hit").isNotNull())
        .groupBy(race_month(col("race_id")).alias("race_month"))
        .agg(count("*").alias("n_races"), count_if("is_hit").alias("n_hits"))
        .withColumn("hit_rate", col("n_hits") / col("n_races"))
    )


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Return actual and predicted times with their ``residual`` and the range of actual times."""
    min_actual, max_actual = scored_df.agg(F.min(LABEL), F.max(LABEL)).first()
    return scored_df.select(
        "entry_id",
        LABEL,
        PREDICTION_COLUMN,
        residual().alias("residual"),
        lit(min_actual).cast("double").alias("min_actual"),
        lit(max_actual).cast("double").alias("max_actual"),
    )


def bin_count(n_rows: int, value_range: float, iqr: float) -> int:
    """Return the larger of the bin counts given by the Sturges and Freedman-Diaconis rules."""
    if value_range == 0:
        return 1
    sturges = math.log2(n_rows) + 1
    freedman_diaconis = value_range / (2 * iqr / n_rows ** (1 / 3)) if iqr else 0
    return math.ceil(max(sturges, freedman_diaconis))


def residual_histogram(scored_df: DataFrame) -> DataFrame:
    """Count residuals in equal-width bins, omitting empty ones. The last bin includes the maximum."""
    residuals_df = scored_df.select(residual().alias("residual"))
    stats = exact_quantiles(residuals_df, ["residual"], [0, 0.25, 0.75, 1]).first()
    low, lower_quartile, upper_quartile, high = (
        value or 0.0 for value in stats.quantiles
    )
    n_bins = bin_count(stats.n_finite, high - low, upper_quartile - lower_quartile)
    bin_width = (high - low) / n_bins

    bin_index = zeroifnull(floor(try_divide(col("residual") - low, lit(bin_width))))
    bin_no = col("bin_no")
    return (
        residuals_df.groupBy(least(bin_index + 1, lit(n_bins)).alias("bin_no"))
        .agg(count("*").alias("n_rows"))
        .select(
            bin_no,
            (low + (bin_no - 1) * bin_width).alias("bin_low"),
            when(bin_no == n_bins, high)
            .otherwise(low + bin_no * bin_width)
            .alias("bin_high"),
            "n_rows",
        )
    )


def residual_density(scored_df: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE of the residuals on a uniform grid, using Scott's bandwidth.

    Each residual contributes only to grid points within the kernel's cutoff radius. The radius
    shrinks as the row count grows, and the sums are partially aggregated within each task.
    """
    error = residual()
    n_rows, low, high, stddev = scored_df.agg(
        count(error), F.min(error), F.max(error), stddev_samp(error)
    ).first()
    spark = scored_df.sparkSession
    if low == high:
        return create_small_dataframe(
            spark, [], "point_no int, residual double, density double"
        )
    bandwidth = stddev * n_rows**-0.2
    step = (high - low) / (n_points - 1)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)

    nearest_point = rint((error - low) / step).cast("int")
    nearby_points = sequence(
        greatest(nearest_point - radius, lit(0)),
        least(nearest_point + radius, lit(n_points - 1)),
    )
    point = col("point")
    grid_value = when(point == n_points - 1, high).otherwise(low + point * step)
    scaled_offset = (grid_value - col("error")) / bandwidth
    kernels_df = scored_df.select(
        error.alias("error"), explode(nearby_points).alias("point")
    ).select(point, exp(-0.5 * scaled_offset * scaled_offset).alias("kernel"))
    grid_df = create_small_dataframe(
        spark, [(index, 0.0) for index in range(n_points)], "point int, k double"
    )
    normaliser = n_rows * bandwidth * math.sqrt(2 * math.pi)
    return (
        kernels_df.union(grid_df)
        .groupBy(point)
        .agg((F.sum("kernel") / normaliser).alias("density"))
        .select((point + 1).alias("point_no"), grid_value.alias("residual"), "density")
    )


def residual_quantiles(
    scored_df: DataFrame, group_col: str, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute ``n_rows`` and approximate residual quantiles such as ``q05`` per group, in one scan."""
    probabilities = [percentile / 100 for percentile in percentiles]
    residuals_df = scored_df.select(group_col, residual().alias("residual"))
    return approximate_quantiles(
        residuals_df, group_col, "residual", probabilities, _QUANTILE_ACCURACY
    ).select(
        group_col,
        col("n_values").alias("n_rows"),
        *(
            col("quantiles")[i].alias(f"q{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ),
    )
