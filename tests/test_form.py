"""Tests for form features: hand-computed examples, invariants and query plans."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import as_rows, assert_same_rows
from trackform.errors import InputError
from trackform.operators.history import prepare_cards, process_results
from trackform.operators.skew import HEAVY_KEY_ROWS_SETTING
from trackform.queries import form as form_queries
from trackform.queries import inputs
from trackform.schemas import CLEANED_SCHEMA, FORM_SCHEMA, RESULT_FIELDS
from trackform.settings import ProcessSettings, FeatureGroupConfig
from trackform.sources.tables import create_small_dataframe

ALL_FEATURES_SETTINGS = ProcessSettings(distance_record=True, preferred_distance=True)


@pytest.fixture
def two_dogs(spark):
    runs = [
        (1, "A", "01-Jan-2023", "1.", "60", "Cup 525"),
        (2, "A", "08-Jan-2023", "3.", "63", "Cup 525"),
        (3, "A", "15-Jan-2023", "-", "-", "Cup 550"),
        (4, "A", "22-Jan-2023", "2.", "66", "Cup 525"),
        (5, "A", "29-Jan-2023", "1.", "66", "Cup 525"),
        (6, "B", "01-Jan-2023", "4.", "70", "Cup 525"),
        (7, "B", "08-Jan-2023", "1.", "77", "Cup 550"),
    ]
    columns = ["greyhound", "race_date", "pos", "wt", "race_name"]
    df = create_small_dataframe(
        spark, runs, "entry_id bigint, " + ", ".join(f"{n} string" for n in columns)
    )
    missing_columns = (name for name in RESULT_FIELDS if name not in columns)
    return df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))


def assert_columns(history, expected):
    rows = as_rows(history.orderBy("entry_id"))
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values), name


def test_form_features_match_hand_computed_values(two_dogs):
    assert_columns(
        process_results(two_dogs, ALL_FEATURES_SETTINGS),
        {
            "previous_race": [0, 1, 2, 3, 4, 0, 1],
            "win_rate": [None, 1, 0.5, 1 / 3, 0.25, None, 0],
            "avg_position": [None, 1, 2, 2, 2, None, 4],
            "avg_position_by_clean_distance": [None, 1, None, 2, 2, None, None],
            "races_at_distance": [0, 1, 0, 2, 3, 0, 0],
            "weight_change": [0, 3, 3, 3, 0, 0, 7],
            "weight_change_pct": [0, 5, 5, 5, 0, 0, 10],
            "avg_weight": [60, 60, 61.5, 61.5, 63, 70, 70],
            "clean_distance_preferred": [None, 525, 525, 525, 525, None, 525],
            "avg_position_preferred": [None, 1, 2, 2, 2, None, 4],
            "is_preferred_distance": [0, 1, 0, 1, 1, 0, 0],
        },
    )


def test_legacy_form_features_leak_across_dogs(two_dogs):
    assert_columns(
        process_results(
            two_dogs, replace(ALL_FEATURES_SETTINGS, legacy_arithmetic=True)
        ),
        {
            "previous_race": [-1, 0, 1, 2, 3, -1, 0],
            "win_rate": [None, 1, 0.5, 1 / 3, 0.25, 0.25, 0.2],
            "avg_position": [None, 1, 2, 2, 2, 2, 2.5],
            "avg_position_by_clean_distance": [None, 1, 1, 2, 2, 2, 2],
            "races_at_distance": [0, 1, 0, 2, 3, 0, 0],
            "avg_weight": [60, 60, 61.5, 61.5, 63, 63, 64.75],
            "avg_position_preferred": [None, None, 1, 1, 2, None, None],
        },
    )


@pytest.mark.parametrize(("legacy", "debut_of_b"), [(False, None), (True, 2)])
def test_lookback_is_configured_per_feature_group(two_dogs, legacy, debut_of_b):
    settings = ProcessSettings(
        average_position=FeatureGroupConfig(lookback=2), legacy_arithmetic=legacy
    )
    history = process_results(two_dogs, settings)
    assert_columns(history, {"avg_position": [None, 1, 2, 3, 2, debut_of_b, 4]})
    assert_columns(
        history.filter("greyhound = 'A'"), {"win_rate": [None, 1, 0.5, 1 / 3, 0.25]}
    )


def test_empty_feature_groups_are_skipped_only_when_configured(two_dogs):
    no_weights_df = two_dogs.withColumn("wt", lit("-"))
    assert "avg_weight" in process_results(no_weights_df).columns
    columns = process_results(
        no_weights_df, ProcessSettings(skip_empty_features=True)
    ).columns
    assert "avg_weight" not in columns and "win_rate_by_clean_distance" in columns


def test_feature_requires_its_cleaned_column(two_dogs):
    settings = ProcessSettings(cleaned=tuple(set(CLEANED_SCHEMA) - {"clean_weight"}))
    with pytest.raises(InputError, match="clean_weight"):
        process_results(two_dogs, settings)
    precleaned_df = two_dogs.withColumn("clean_weight", lit(50.0))
    assert_columns(process_results(precleaned_df, settings), {"avg_weight": [50] * 7})


def test_form_ignores_current_race_later_races_and_other_dogs(two_dogs):
    altered_df = two_dogs.withColumn(
        "pos", when(col("entry_id") < 4, col("pos")).otherwise("6")
    )
    before, after = (
        process_results(df).filter("entry_id <= 4").select("entry_id", *FORM_SCHEMA)
        for df in (two_dogs, altered_df.repartition(5))
    )
    assert_same_rows(after, before)


def test_reprocessing_history_matches_processing_raw_results(two_dogs):
    is_later = col("entry_id") > 2
    reprocessed_df = process_results(
        process_results(two_dogs, ALL_FEATURES_SETTINGS).filter(is_later),
        ALL_FEATURES_SETTINGS,
    )
    assert_same_rows(
        reprocessed_df,
        process_results(two_dogs.filter(is_later), ALL_FEATURES_SETTINGS),
    )


@pytest.mark.parametrize("lookback", [None, 2])
def test_card_features_match_result_features(two_dogs, lookback):
    config = FeatureGroupConfig(lookback=lookback)
    settings = replace(
        ALL_FEATURES_SETTINGS, win_rate=config, weight=config, distance=config
    )
    is_upcoming = col("entry_id").isin(5, 7)
    cards = two_dogs.filter(is_upcoming).withColumnsRenamed(
        {"entry_id": "card_id", "wt": "weight"}
    )
    duplicated_cards = cards.union(cards.withColumn("card_id", col("card_id") + 10))

    columns = ["greyhound", *FORM_SCHEMA, "races_at_distance", "avg_position_preferred"]
    expected = process_results(two_dogs, settings).filter(is_upcoming).select(columns)
    prepared = prepare_cards(
        two_dogs.filter(~is_upcoming), duplicated_cards, settings
    ).select(columns)
    assert_same_rows(prepared, expected.union(expected))


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("sort", [False, True])
@pytest.mark.parametrize("split", [False, True])
def test_form_plan_has_one_shuffle_and_no_python_udfs(
    spark, awkward_data, request, capsys, split, sort
):
    if split:
        request.getfixturevalue("tiny_slices")
    plan = get_query_plan(
        process_results(inputs.results(spark, awkward_data), sort=sort), capsys
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("SinglePartition|Python|Join", plan)
    assert ("_slice" in plan) == split


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(HEAVY_KEY_ROWS_SETTING, "25")
    process_results(inputs.results(session, awkward_data)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000, method_sizes


def test_queries_prune_unused_columns(spark, small_data, capsys):
    plan = get_query_plan(form_queries.weight_trends(spark, small_data), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<entry_id:bigint,race_date:string,greyhound:string,wt:string>"
    ]
    history = process_results(inputs.results(spark, small_data)).select(
        "track", "previous_race"
    )
    assert re.findall("ReadSchema: (.*)", get_query_plan(history, capsys)) == [
        "struct<entry_id:bigint,race_date:string,track:string,greyhound:string>"
    ]
