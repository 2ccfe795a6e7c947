"""Test the Shapley queries against a brute-force reference over all feature subsets and trees."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest

from tests.helpers import as_rows, assert_same_rows, run_sql
from trackform.models.store import load_model
from trackform.queries import explanations, scoring, scoring_sql


def expected_output(nodes, node_no, row, known_features):
    node = nodes[node_no]
    if node["is_leaf"]:
        return node["leaf_value"]
    children = (node["left_node"], node["right_node"])
    if node["feature"] in known_features:
        goes_right = row[node["feature"]] >= node["threshold"]
        return expected_output(nodes, children[goes_right], row, known_features)
    outputs = (
        nodes[child]["cover"] * expected_output(nodes, child, row, known_features)
        for child in children
    )
    return sum(outputs) / node["cover"]


def brute_force_shapley(model, imputed, key):
    """Return one Shapley value per ``key`` and feature, from long-format imputed features."""
    by_tree = model.nodes.set_index("node_no").groupby("tree_no")
    trees = [nodes.to_dict("index") for _, nodes in by_tree]
    n_features = len(model.features)
    subsets = [
        frozenset(s)
        for n in range(n_features + 1)
        for s in combinations(model.features, n)
    ]
    wide = imputed.to_pandas().pivot(
        index=key, columns="feature", values="feature_value"
    )
    records = []
    for row_id, row in wide.to_dict("index").items():
        subset_values = {
            s: sum(expected_output(tree, 0, row, s) for tree in trees) for s in subsets
        }
        base_value = model.base_score + subset_values[frozenset()]
        for name in model.features:
            weighted_marginals = (
                (subset_values[s | {name}] - subset_values[s])
                / n_features
                / comb(n_features - 1, len(s))
                for s in subsets
                if name not in s
            )
            records.append(
                (row_id, name, row[name], sum(weighted_marginals), base_value)
            )
    columns = [key, "feature", "feature_value", "contribution", "base_value"]
    return pd.DataFrame(records, columns=columns)


@pytest.fixture(scope="module")
def model(spark, awkward_data):
    return load_model(spark, awkward_data)


@pytest.fixture(scope="module")
def values(model, awkward_data):
    imputed = run_sql(
        awkward_data, f"WITH RECURSIVE {scoring_sql.RESIDUALS_CTES} FROM filled"
    )
    return brute_force_shapley(model, imputed, "entry_id")


@pytest.fixture(scope="module")
def strengths(model, values):
    feature, *partners = model.features
    wide = values.pivot(index="entry_id", columns="feature", values="feature_value")
    wide["effect"] = (
        values[values.feature == feature].set_index("entry_id").contribution
    )
    wide = wide.sort_values([feature, "entry_id"])
    blocks = [
        block
        for _, block in wide.groupby(np.arange(len(wide)) // min(len(wide) // 10, 50))
    ]
    varying_blocks = [block for block in blocks if np.ptp(block.effect) >= 1e-9]
    strength_by_partner = {
        name: sum(
            abs(b[name].corr(b.effect))
            for b in varying_blocks
            if np.ptp(b[name]) >= 1e-9
        )
        for name in partners
    }
    return sorted(strength_by_partner.items(), key=lambda pair: -pair[1])


def test_shapley_values_match_reference(spark, awkward_data, values):
    assert_same_rows(
        explanations.shapley_values(spark, awkward_data), values.to_dict("records")
    )


def test_shapley_summary_matches_reference(
    spark, awkward_data, model, values, tiny_slices
):
    contributions = {
        name: values.contribution[values.feature == name] for name in model.features
    }
    ranking = sorted(contributions, key=lambda name: -contributions[name].abs().mean())
    quantiles = {
        "min_contribution": 0,
        "q25": 0.25,
        "q50": 0.5,
        "q75": 0.75,
        "max_contribution": 1,
    }
    expected = [
        {
            "feature": name,
            "feature_rank": rank,
            "mean_abs_contribution": contributions[name].abs().mean(),
        }
        | {column: contributions[name].quantile(q) for column, q in quantiles.items()}
        for rank, name in enumerate(ranking, 1)
    ]
    assert_same_rows(explanations.shapley_summary(spark, awkward_data), expected)


def test_shapley_interactions_match_reference(spark, awkward_data, model, strengths):
    expected = [
        {
            "partner": name,
            "feature": model.features[0],
            "strength": strength,
            "partner_rank": rank,
        }
        for rank, (name, strength) in enumerate(strengths, 1)
    ]
    assert_same_rows(explanations.shapley_interactions(spark, awkward_data), expected)


def test_shapley_dependence_matches_reference(
    spark, awkward_data, model, values, strengths
):
    partner = strengths[0][0]
    expected = values[values.feature == model.features[0]].drop(columns="base_value")
    partner_values = values.feature_value[values.feature == partner].to_numpy()
    expected = expected.assign(partner=partner, partner_value=partner_values)
    actual = explanations.shapley_dependence(spark, awkward_data)
    assert_same_rows(actual, expected.to_dict("records"))


def test_favourite_explanations_match_reference(
    spark, awkward_data, model, tiny_slices
):
    forecast = run_sql(awkward_data, scoring_sql.CARD_FORECASTS).to_pandas()
    imputed = run_sql(
        awkward_data, f"WITH RECURSIVE {scoring_sql.FORECAST_CTES} FROM filled"
    )
    cards = brute_force_shapley(model, imputed, "card_id").merge(forecast)
    race_mean = cards.groupby(["race_id", "feature"]).contribution.transform("mean")
    expected = cards.assign(edge=cards.contribution - race_mean)[
        cards.predicted_rank == 1
    ]
    actual = explanations.explain_card_favourites(spark, awkward_data)
    assert_same_rows(actual, expected[actual.columns].to_dict("records"))


def test_full_size_model_contributions_sum_to_predictions(spark, small_data):
    by_entry = (
        explanations.shapley_values(spark, small_data).toPandas().groupby("entry_id")
    )
    totals = (by_entry.contribution.sum() + by_entry.base_value.first()).to_dict()
    scored = as_rows(scoring.actual_vs_predicted(spark, small_data))
    assert totals == pytest.approx(
        {r["entry_id"]: r["predicted_time"] for r in scored}, abs=1e-9
    )


@pytest.mark.parametrize(
    "query",
    [
        explanations.shapley_values,
        explanations.shapley_summary,
        explanations.shapley_dependence,
        explanations.explain_card_favourites,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).count() == 0
