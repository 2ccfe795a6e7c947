"""Check running measures, ranks, quantiles and joins against reference results under key skew."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tests.helpers import as_rows, assert_same_rows
from trackform.operators import measures, skew
from trackform.operators.ordering import add_row_number, rank_within_group
from trackform.operators.quantiles import exact_quantiles
from trackform.operators.timeline import Timeline
from trackform.sources.tables import create_small_dataframe

SCHEMA = "id bigint, key string, day int, a string, b int, x double, counts boolean"


def make_random_df(spark, seed, n_rows=600):
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(n_rows), n_rows):
        day = rng.choice([None, 5, rng.randrange(12)])
        rows.append(
            (
                row_id,
                rng.choice(["hot", "hot", "warm", None, f"k{rng.randrange(30)}"]),
                day,
                rng.choice(["p", "p", "p", "q", None]),
                rng.choice([1, 1, 1, 1, 1, 2, None]),
                # State must carry across slices that have only nulls or no counted rows.
                None if day is None or rng.random() < 0.3 else float(rng.randrange(9)),
                day != 5 and rng.random() < 0.8,
            )
        )
    return create_small_dataframe(spark, rows, SCHEMA).repartition(3)


def sort_chronologically(rows):
    return sorted(rows, key=lambda row: (row["day"] is None, row["day"], row["id"]))


def mean_of(rows):
    values = [row["x"] for row in rows if row["x"] is not None]
    return fmean(values) if values else None


def last_non_null(values):
    return next((value for value in reversed(list(values)) if value is not None), None)


@pytest.mark.parametrize("with_onlookers", [False, True])
@pytest.mark.parametrize("heavy_rows", [3, 40, 10_000])
def test_measures_do_not_depend_on_slicing(
    spark, tiny_slices, heavy_rows, with_onlookers
):
    spark.conf.set(skew.HEAVY_KEY_ROWS_SETTING, str(heavy_rows))
    df = make_random_df(spark, heavy_rows)
    x = F.col("x")
    first_pass = {
        "n": (measures.count(), len),
        "n_ab": (measures.count("ab"), len),
        "mean_a": (measures.mean(x, "a"), mean_of),
        "last_2": (
            measures.mean(x, lookback=2),
            lambda preceding: mean_of(preceding[-2:]),
        ),
        "last_30": (
            measures.mean(x, lookback=30),
            lambda preceding: mean_of(preceding[-30:]),
        ),
        "last_3_b": (
            measures.mean(x, "b", 3),
            lambda preceding: mean_of(preceding[-3:]),
        ),
        "last_4_ab": (
            measures.mean(x, "ba", 4),
            lambda preceding: mean_of(preceding[-4:]),
        ),
        "before": (
            measures.previous_value(x),
            lambda preceding: preceding[-1]["x"] if preceding else None,
        ),
    }
    second_pass = {
        "carried": (
            measures.latest_known(F.col("last_2")),
            lambda preceding: last_non_null(row["last_2"] for row in preceding),
        )
    }

    expected = []
    for row in sort_chronologically(as_rows(df)):
        for name, (measure, reference_fn) in (first_pass | second_pass).items():
            partition_cols = ["key", *measure.within]
            preceding = [
                other
                for other in expected
                if all(other[col] == row[col] for col in partition_cols)
                and (other["counts"] or not with_onlookers)
            ]
            row[name] = (
                reference_fn(preceding)
                if all(row[col] is not None for col in partition_cols)
                else None
            )
        expected.append(row)

    passes = (
        {name: measure for name, (measure, _) in specs.items()}
        for specs in (first_pass, second_pass)
    )
    counted = F.col("counts") if with_onlookers else None
    assert_same_rows(
        Timeline("key", ("day", "id")).scan(df, *passes, counted=counted), expected
    )


@pytest.mark.parametrize("lookback", [None, 1, 2, 50])
def test_running_mean_without_partition_key(spark, lookback):
    df = make_random_df(spark, 7)
    rows = sort_chronologically(as_rows(df))
    expected = [
        row | {"mean": mean_of(rows[: index + 1][-(lookback or 0) :])}
        for index, row in enumerate(rows)
    ]
    means = {"mean": measures.running_mean(F.col("x"), lookback)}
    assert_same_rows(Timeline(None, ("day", "id")).scan(df, means), expected)


def test_heavy_key_on_single_day_is_sliced_evenly(spark, tiny_slices):
    spark.conf.set(skew.HEAVY_KEY_ROWS_SETTING, "5000")
    key = when(F.col("id") < 100_000, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(300_000).withColumns({"key": key, "day": lit(1)})
    slices = skew.slice_heavy_groups(df, "key", ["day", "id"])
    slice_sizes_df = slices.number(df, "slice").groupBy("key", "slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 10_000
    assert df.filter(slices.is_split).count() == 100_000


def test_row_numbers_have_no_gaps(spark):
    df = make_random_df(spark, 1)
    expected = [
        row | {"row_no": row_no}
        for row_no, row in enumerate(sort_chronologically(as_rows(df)), 1)
    ]
    assert_same_rows(add_row_number(df, ["day", "id"]), expected)


def test_ties_share_a_rank_across_slices(spark, tiny_slices):
    df = make_random_df(spark, 2)
    rows = as_rows(df)

    def compute_expected_rank(row):
        if row["key"] is None or row["x"] is None:
            return None
        group_values = (other["x"] for other in rows if other["key"] == row["key"])
        return 1 + sum(value is not None and value < row["x"] for value in group_values)

    ranked_df = rank_within_group(df, "key", "x", "rank", row_id="id")
    assert_same_rows(
        ranked_df, [row | {"rank": compute_expected_rank(row)} for row in rows]
    )


SAMPLES = {
    **{
        n: np.random.default_rng(n).normal(size=n).round(2).tolist()
        for n in (1, 2, 501)
    },
    "crowded": np.random.default_rng(0).normal(-65, 0.01, size=5000).tolist(),
    "extremes": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 1.0, 1e300],
}


def test_quantiles_distinguish_adjacent_doubles(spark):
    values = [1 + ulps * 2.0**-52 for ulps in (*range(9), 2**10, 2**25, 2**40, 2**43)]
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5]).first().quantiles == [
        values[3],
        values[6],
    ]


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_are_exact(spark, sample):
    values = SAMPLES[sample]
    n_values = len(SAMPLES[sample])
    non_finite = [None, float("nan"), float("-inf")]
    df = create_small_dataframe(
        spark, [(value, None) for value in values + non_finite], "x double, y double"
    )
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    actual = {
        row["name"]: row
        for row in as_rows(exact_quantiles(df, ["x", "y"], probabilities))
    }
    assert actual["x"]["quantiles"] == pytest.approx(
        np.quantile(values, probabilities), rel=1e-14
    )
    assert (actual["x"]["n_finite"], actual["x"]["n_gaps"]) == (n_values, 3)
    assert actual["y"]["quantiles"] == [None] * 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, tiny_slices, how):
    df = make_random_df(spark, 3)
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, v int"
    )
    salted_df = skew.salted_join(df, lookup_df, ["key"], how, row_key=["id"])
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_keys_are_broadcast_only_within_limit(spark):
    df = make_random_df(spark, 4)
    keys_df = create_small_dataframe(spark, [("hot",), ("k3",)], "key string")
    key_counts = Counter(row["key"] for row in as_rows(df))
    assert (
        skew.prune_to_keys(df, keys_df, "key").count()
        == key_counts["hot"] + key_counts["k3"]
    )
    spark.conf.set(skew.BROADCAST_KEYS_SETTING, "1")
    try:
        assert skew.prune_to_keys(df, keys_df, "key") is df
    finally:
        spark.conf.unset(skew.BROADCAST_KEYS_SETTING)
