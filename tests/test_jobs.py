"""End-to-end tests for the batch jobs, from input files to output files and reports."""

import csv
import json
import shutil
from pathlib import Path

import pytest
import yaml

from tests.helpers import as_rows, assert_same_rows, read_rows, run_sql
from trackform import cli
from trackform.errors import InputError
from trackform.plans import evaluate, updates
from trackform.queries import inputs, scoring_sql
from trackform.settings import ProcessSettings, TrainSettings

CONF_DIR = Path(__file__).parents[1] / "conf"


def read_csv_folder(folder: Path) -> list[dict]:
    rows = []
    for part in sorted(folder.glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def run(*arguments) -> int:
    return cli.main([str(argument) for argument in arguments])


def test_bundled_config_files_match_defaults():
    assert ProcessSettings.load(CONF_DIR / "processing.yaml") == ProcessSettings()
    assert TrainSettings.load(CONF_DIR / "training.yaml") == TrainSettings()


@pytest.mark.parametrize(
    "content",
    [
        {"features": []},
        {"training": {"cv_strategy": "by_track"}},
        {"target": {"missing_strategy": "guess"}},
        {"hyperparameters": {"max_depth": {"min": 3, "max": 3}}},
    ],
)
def test_rejects_invalid_training_settings(tmp_path, content):
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(content))
    with pytest.raises(InputError):
        TrainSettings.load(tmp_path / "settings.yaml")


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(job, "--help")
    assert job in capsys.readouterr().out


def test_processes_results_and_prepares_cards_from_latin_1_csv(spark, tmp_path, capsys):
    settings = {
        "columns": {"greyhound": "dog", "position": "finish"},
        "cleaning_steps": {"clean_weight": False, "clean_going": False},
        "feature_engineering": {
            "weight_analysis": {"enabled": False},
            "win_rate": {"lookback": 1},
        },
        "remove_invalid_positions": True,
    }
    results_csv = """date,dog,finish,est_time,grade,race_name,sire.name
        9-Jan-2023,Zoé,1.,29.1,A1,Race 1 525,Max
        2-Jan-2023,Zoé,8.,29.9,A1,Race 1 525,Max
        5-Jan-2023,Zoé,-,-,A1,Race 1 525,Max"""
    cards_csv = "date,track,race_name,greyhound,grade,weight\n1-Feb-2023,North,Race 2 525,Zoé,a1,60"
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(settings))
    (tmp_path / "results.csv").write_bytes(results_csv.encode("latin-1"))
    (tmp_path / "cards.csv").write_bytes(cards_csv.encode("latin-1"))
    options = [tmp_path, "--settings", tmp_path / "settings.yaml"]

    assert run("process", tmp_path / "results.csv", *options) == 0
    report = json.loads(capsys.readouterr().out)
    expected_counts = {
        "dropped_rows": 1,
        "remaining_rows": 2,
        "unreadable_dates": 0,
        "replaced_places": 1,
    }
    assert report == expected_counts
    history = read_csv_folder(tmp_path / "history.csv")
    assert [
        (row["clean_date"], row["previous_race"], row["sire.name"]) for row in history
    ] == [
        ("2023-01-02", "0", "Max"),
        ("2023-01-09", "1", "Max"),
    ]

    assert (
        run("prepare-cards", tmp_path / "history.csv", tmp_path / "cards.csv", *options)
        == 0
    )
    assert "avg_weight" in json.loads(capsys.readouterr().out)["features_set_to_zero"]
    (card,) = read_csv_folder(tmp_path / "prepared_cards.csv")
    expected = {
        "greyhound": "Zoé",
        "previous_race": "2",
        "win_rate": "1.0",
        "avg_weight": "0.0",
    }
    assert expected.items() <= card.items()


def test_invalid_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    (tmp_path / "results.csv").write_text("dog\nRex")
    assert run("process", tmp_path / "results.csv", tmp_path) == 1
    assert run("process", tmp_path / "absent.csv", tmp_path) == 1
    assert (
        run("process", tmp_path / "results.csv", tmp_path, "--settings", "absent.yaml")
        == 1
    )
    assert all(
        name in caplog.text for name in ("greyhound", "absent.csv", "absent.yaml")
    )


def test_evaluation_writes_chart_data_tables(spark, awkward_data, tmp_path):
    archive = inputs.open_archive(spark, awkward_data)
    _, report = evaluate.evaluate_model(archive, awkward_data, str(tmp_path))
    for name, sql in {
        "metrics": scoring_sql.MODEL_METRICS,
        "feature_importance": scoring_sql.FEATURE_IMPORTANCE,
        "actual_vs_predicted": scoring_sql.ACTUAL_AND_PREDICTED_TIMES,
        "residual_histogram": scoring_sql.RESIDUAL_HISTOGRAM,
        "residual_density": scoring_sql.RESIDUAL_DENSITY,
    }.items():
        assert_same_rows(read_rows(str(tmp_path), name), run_sql(awkward_data, sql))
    assert len(read_rows(str(tmp_path), "shapley_summary")) == 5
    assert len(read_rows(str(tmp_path), "shapley_dependence")) == report["n_rows"]


@pytest.mark.parametrize(
    ("job", "mark"),
    [(updates.merge_updates, "outcome"), (updates.refresh_history, "is_refreshed")],
)
def test_update_jobs_are_idempotent(spark, awkward_data, tmp_path, job, mark):
    paths = (
        inputs.results_path(awkward_data),
        inputs.updates_path(awkward_data),
        str(tmp_path),
    )
    first_run_rows = as_rows(job(spark, *paths).table.drop(mark))
    assert_same_rows(job(spark, *paths).table.drop(mark), first_run_rows)


def test_models_are_compared_in_batches_of_bounded_size(
    spark, awkward_data, tmp_path, monkeypatch
):
    batch_sizes = []
    original_metrics = evaluate._metrics_of

    def spy_metrics(labelled, models):
        batch_sizes.append(len(models))
        return original_metrics(labelled, models)

    monkeypatch.setattr(evaluate, "_metrics_of", spy_metrics)
    archive = inputs.open_archive(spark, awkward_data)
    ranking, _ = evaluate.compare_models(
        archive, awkward_data, str(tmp_path), max_nodes=10
    )
    assert batch_sizes == [1, 1, 1]
    assert_same_rows(ranking, run_sql(awkward_data, scoring_sql.MODEL_RANKING))


def test_merge_reports_row_count_per_outcome(spark, awkward_data, tmp_path):
    paths = (
        inputs.results_path(awkward_data),
        inputs.updates_path(awkward_data),
        str(tmp_path),
    )
    merged, report = updates.merge_updates(spark, *paths)
    assert report == dict(merged.groupBy("outcome").count().collect())
