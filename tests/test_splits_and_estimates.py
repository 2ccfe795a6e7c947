"""Check that random splits and sketches meet their error bounds regardless of row order."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, make_date

from tests.helpers import as_rows, assert_same_rows, run_sql
from trackform.operators.audits import estimate_distinct_counts
from trackform.queries import cleaning, cleaning_sql, dataset, dataset_sql, scoring


def is_about_a_fifth(count, total):
    return abs(count - total / 5) <= 2 * math.sqrt(total) + 1


@pytest.fixture(scope="module")
def labelled(medium_data):
    return run_sql(
        medium_data, f"WITH {dataset_sql.LABELLED_CTE} FROM labelled"
    ).to_pandas()


@pytest.mark.parametrize(
    ("query", "unit", "column", "parts"),
    [
        (dataset.holdout_by_row, "entry_id", "is_test", [True]),
        (dataset.holdout_by_race, "race_id", "is_test", [True]),
        (dataset.folds_random, "entry_id", "fold_no", [1, 2, 3, 4, 5]),
        (dataset.folds_by_race, "race_id", "fold_no", [1, 2, 3, 4, 5]),
    ],
)
def test_random_splits_are_complete_and_balanced(
    spark, medium_data, labelled, query, unit, column, parts
):
    splits_pdf = query(spark, medium_data).toPandas()
    assert sorted(splits_pdf.entry_id) == sorted(labelled.entry_id)
    assert (splits_pdf.groupby(unit)[column].nunique() == 1).all()
    units_pdf = splits_pdf.merge(labelled[["entry_id", "race_id"]]).drop_duplicates(
        unit
    )
    for group in [
        units_pdf,
        *(year_pdf for _, year_pdf in units_pdf.groupby(units_pdf.race_id.str[:4])),
    ]:
        assert all(
            is_about_a_fifth((group[column] == part).sum(), len(group))
            for part in parts
        )


def test_approx_medians_are_within_rank_error(spark, medium_data, labelled):
    estimates = as_rows(dataset.approx_medians(spark, medium_data))
    assert len(estimates) == 15
    for row in estimates:
        values = labelled[row["feature"]].pipe(
            lambda column: column[np.isfinite(column)]
        )
        tail_counts = (
            (values < row["approx_median"]).sum(),
            (values > row["approx_median"]).sum(),
        )
        assert row["n_finite"] == len(values)
        assert max(tail_counts) <= 0.501 * len(values) + 1


def test_approx_residual_quantiles_are_within_rank_error(spark, medium_data, labelled):
    predictions_pdf = (
        scoring.actual_vs_predicted(spark, medium_data).toPandas().merge(labelled)
    )
    valid_pdf = predictions_pdf[np.isfinite(predictions_pdf.clean_distance)]
    residuals_by_distance = dict(list(valid_pdf.groupby("clean_distance").residual))
    estimates = as_rows(scoring.approx_error_quantiles(spark, medium_data))
    assert {row["clean_distance"] for row in estimates} == set(residuals_by_distance)
    for row in estimates:
        residuals = residuals_by_distance[row["clean_distance"]]
        assert row["n_rows"] == len(residuals)
        for name, probability in {"q05": 0.05, "q50": 0.5, "q95": 0.95}.items():
            assert (residuals < row[name]).sum() <= (probability + 0.005) * len(
                residuals
            ) + 1
            assert (residuals > row[name]).sum() <= (1.005 - probability) * len(
                residuals
            ) + 1


def test_small_distinct_counts_are_exact(spark, awkward_data):
    exact_sql = f"""
        WITH {cleaning_sql.CLEANED_CTE}
        SELECT coalesce(month, 'all') AS race_month, count(*) AS n_rows,
            count(DISTINCT greyhound) AS approx_dogs,
            count(DISTINCT {cleaning_sql.RACE_ID}) AS approx_races
        FROM (SELECT *, left(clean_date::VARCHAR, 7) AS month FROM cleaned WHERE month NOTNULL)
        GROUP BY ROLLUP (month)"""
    estimates_df = cleaning.approx_distinct_counts(spark, awkward_data)
    assert_same_rows(estimates_df, run_sql(awkward_data, exact_sql))


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    month = (col("id") / 150_000 + 1).cast("int")
    df = spark.range(200_000).select(
        col("id").cast("string").alias("greyhound"),
        make_date(lit(2023), month, lit(1)).alias("clean_date"),
        lit("North").alias("track"),
        floor(col("id") / 2).alias("race_number"),
    )
    estimates_df = estimate_distinct_counts(df).drop("n_rows")
    overall = estimates_df.where("race_month = 'all'").first()
    assert overall[1:] == pytest.approx((200_000, 100_000), rel=0.03)
    assert_same_rows(
        estimate_distinct_counts(df.union(df).repartition(5)).drop("n_rows"),
        estimates_df,
    )
