"""Tests for streaming jobs across multiple micro-batches, with failures injected around commits."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, run_sql, task_metrics
from trackform.errors import InputError
from trackform.operators.history import process_results
from trackform.queries import (
    cleaning,
    form_sql,
    inputs,
    scoring_sql,
    streams,
    streams_sql,
)
from trackform.schemas import (
    CARDS_SCHEMA,
    FEATURE_COLUMNS,
    RESULTS_SCHEMA,
    TARGETS_SCHEMA,
)
from trackform.sources.clustering import GROUP_ROWS_SETTING
from trackform.sources.keyed_table import KeyedTable
from trackform.streaming import forecasts, form, ingest
from trackform.streaming.runner import TriggerSettings

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


@pytest.fixture
def interrupted(awkward_data, tmp_path, monkeypatch):
    """Return a runner that feeds a job three batches, failing just before and after a commit."""

    def run_with_failures(table_name: str, job):
        rows = pq.read_table(Path(awkward_data) / f"{table_name}.parquet")
        source_dir = tmp_path / "source"
        source_dir.mkdir()
        batch_slices = [
            (0, rows.num_rows // 2),
            (rows.num_rows // 2, 7),
            (rows.num_rows // 2 + 7, None),
        ]
        job_args = (str(source_dir), str(tmp_path / "output"))
        original_upsert = KeyedTable.upsert

        def write_batch(index):
            pq.write_table(
                rows.slice(*batch_slices[index]), source_dir / f"{index}.parquet"
            )

        def fail_before_commit(table, *args):
            if table.path.endswith(".totals"):
                return original_upsert(table, *args)
            raise RuntimeError("stopped")

        def fail_after_commit(*args):
            original_upsert(*args)
            raise RuntimeError("stopped")

        write_batch(0)
        job(*job_args)
        write_batch(1)
        write_batch(2)
        for failing_upsert in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch:
                patch.setattr(KeyedTable, "upsert", failing_upsert)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job(*job_args)
        return job(*job_args)

    return run_with_failures


def test_late_results_update_stored_form(spark, awkward_data, interrupted, tiny_slices):
    history_df = interrupted(
        "race_results",
        lambda *paths: form.process_races(spark, *paths, pace=ONE_FILE_PER_BATCH),
    )
    expected = run_sql(awkward_data, form_sql.PROCESSED_HISTORY)
    assert_same_rows(history_df.select(expected.column_names), expected)


def test_current_form_matches_sql_after_restarts(spark, awkward_data, interrupted):
    form_df = interrupted(
        "race_results", lambda *paths: form.dog_form(spark, *paths, ONE_FILE_PER_BATCH)
    )
    assert_same_rows(form_df, run_sql(awkward_data, streams_sql.CURRENT_FORM))


def test_results_are_cleaned_exactly_once(spark, awkward_data, interrupted, tmp_path):
    quality_df = interrupted(
        "race_results",
        lambda *paths: ingest.clean_results(spark, *paths, ONE_FILE_PER_BATCH),
    )
    assert_same_rows(quality_df, run_sql(awkward_data, streams_sql.ARRIVAL_QUALITY))
    expected_df = cleaning.clean_results(spark, awkward_data)
    appended_df = spark.read.parquet(str(tmp_path / "output" / "cleaned_results"))
    assert_same_rows(appended_df.select(expected_df.columns), expected_df)


def test_files_are_ingested_exactly_once(spark, awkward_data, interrupted, tmp_path):
    ingest_log_df = interrupted(
        "feed_files",
        lambda *paths: ingest.ingest_files(spark, *paths, pace=ONE_FILE_PER_BATCH),
    )
    assert_same_rows(ingest_log_df, streams.stream_ingest_files(spark, awkward_data))
    appended_df = spark.read.parquet(str(tmp_path / "output" / "raw_results")).drop(
        "batch"
    )
    assert_same_rows(appended_df, cleaning.ingest_result_files(spark, awkward_data))


def test_late_cards_update_stored_ranks(spark, awkward_data, interrupted):
    def job(cards_path, output_path):
        paths = (
            f"{awkward_data}/race_results.parquet",
            cards_path,
            awkward_data,
            output_path,
        )
        return forecasts.card_forecasts(spark, *paths, pace=ONE_FILE_PER_BATCH)

    expected = run_sql(awkward_data, scoring_sql.CARD_FORECASTS)
    assert_same_rows(interrupted("race_cards", job), expected)


def test_restart_reuses_original_model(
    spark, awkward_data, small_data, interrupted, tmp_path
):
    def publish_model(data_dir, name):
        for path in Path(data_dir).glob("*model*.parquet"):
            (tmp_path / "models" / name).mkdir(parents=True, exist_ok=True)
            shutil.copyfile(path, tmp_path / "models" / name / path.name)

    def job(targets_path, output_path):
        features_path = f"{awkward_data}/archive_features.parquet"
        models_path = str(tmp_path / "models")
        errors_df = forecasts.model_errors(
            spark,
            features_path,
            targets_path,
            models_path,
            output_path,
            ONE_FILE_PER_BATCH,
        )
        publish_model(small_data, "newer")
        return errors_df

    publish_model(awkward_data, "first")
    expected = run_sql(awkward_data, streams_sql.MONTHLY_ERRORS)
    assert_same_rows(interrupted("archive_targets", job), expected)


def test_ingests_csv_files_from_landing_folders(spark, tmp_path):
    for kind, content in {
        "results": "greyhound\nRex\na,b\n",
        "card": "greyhound\nA\nB",
    }.items():
        (tmp_path / "in" / kind).mkdir(parents=True)
        (tmp_path / "in" / kind / "today.csv").write_text(content)
        ingest_log_df = ingest.ingest_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert sorted(ingest_log_df.drop("file_id").collect()) == [
        ("card", "today.csv", 2, 0),
        ("results", "today.csv", 1, 1),
    ]


@pytest.mark.parametrize("mishap", ["missing", "foreign", "older", "newer", "no table"])
def test_rejects_mismatched_checkpoint_and_table(spark, awkward_data, tmp_path, mishap):
    rows = pq.read_table(inputs.results_path(awkward_data))
    source_dir = tmp_path / "source"
    source_dir.mkdir()

    def run_stream(output_name):
        return ingest.clean_results(
            spark, str(source_dir), str(tmp_path / output_name), ONE_FILE_PER_BATCH
        )

    pq.write_table(rows.slice(0, 5), source_dir / "0.parquet")
    run_stream("late")
    shutil.copytree(tmp_path / "late", tmp_path / "early")
    if mishap == "foreign":
        run_stream("other")
    pq.write_table(rows.slice(5, 5), source_dir / "1.parquet")
    run_stream("late")

    backups_by_scenario = {
        "missing": ("early", None),
        "foreign": ("early", "other"),
        "older": ("late", "early"),
        "newer": ("early", "late"),
        "no table": (None, "late"),
    }
    for backup, name in zip(
        backups_by_scenario[mishap], ("arrival_quality", "arrival_quality.progress")
    ):
        if backup:
            shutil.copytree(tmp_path / backup / name, tmp_path / "restored" / name)
    with pytest.raises(InputError, match="does not belong"):
        run_stream("restored")


def make_synthetic_runs(spark, start: int, stop: int):
    """Generate 60 runs per day, going back in time from id 0.

    A third of the rows share the hot key "Unnamed". Every other dog races for ten days.
    """
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "id AS entry_id",
        "id AS card_id",
        "date_format(DATE '2024-06-30' - int(abs(id) div 60), 'dd-MMM-yyyy') AS race_date",
        "concat('Race ', abs(id) % 10, ' 525 (Grade : A', abs(id) % 4, ')') AS race_name",
        "if(id % 3 = 0, 'Unnamed', concat(abs(id) div 600, ' ', abs(id) % 20)) AS greyhound",
        "string(abs(id) % 7) AS pos",
        *(f"string(60 + id % 11) AS {name}" for name in ("wt", "weight", "est_time")),
        *(
            f"'1' AS {name}"
            for name in ("track", "trap", "prize", "win_time", "going", "grade")
        ),
        *(f"'2024-06-30_1_1' AS {name}" for name in ("unique_id", "race_id")),
        *(f"double(id % 5) AS {name}" for name in FEATURE_COLUMNS),
        "1 AS clean_position",
        "TIMESTAMP_NTZ '2024-07-01' AS loaded_at",
    )


@pytest.mark.parametrize("stream", ["results", "cards", "targets"])
def test_rows_read_per_batch_do_not_scale_with_history_size(
    spark, awkward_data, tmp_path, stream
):
    spark = spark.newSession()
    spark.conf.set(GROUP_ROWS_SETTING, "64")

    def count_second_batch_reads(n_stored):
        static_path, source_path, output_path = (
            str(tmp_path / f"{name}{n_stored}") for name in ("a", "b", "c")
        )
        job, source_schema, static_columns, first_range, second_range = {
            "results": (
                form.process_races,
                RESULTS_SCHEMA,
                (),
                (0, n_stored),
                (-135, -129),
            ),
            "cards": (
                forecasts.card_forecasts,
                CARDS_SCHEMA,
                RESULTS_SCHEMA,
                (120, 129),
                (129, 135),
            ),
            "targets": (
                forecasts.model_errors,
                TARGETS_SCHEMA,
                ("entry_id", *FEATURE_COLUMNS),
                (0, 9),
                (9, 15),
            ),
        }[stream]
        paths = (
            (static_path, source_path, awkward_data, output_path)
            if static_columns
            else (source_path, output_path)
        )
        if static_columns:
            make_synthetic_runs(spark, 0, n_stored).select(
                *static_columns
            ).write.parquet(static_path)
        make_synthetic_runs(spark, *first_range).select(*source_schema).write.parquet(
            source_path
        )
        job(spark, *paths)
        make_synthetic_runs(spark, *second_range).select(*source_schema).write.parquet(
            source_path, mode="append"
        )
        with task_metrics(spark, tmp_path / f"log{n_stored}") as tasks:
            job(spark, *paths)
        return sum(task["Input Metrics"]["Records Read"] for task in tasks)

    n_read_small = count_second_batch_reads(6_000)
    n_read_large = count_second_batch_reads(60_000)
    assert 0 < n_read_large < 1.5 * n_read_small < 6_000


def count_shuffled_rows(tasks) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_results_of_dogs_without_a_card_are_shuffled_once(
    spark, awkward_data, tmp_path
):
    results_path, cards_path, output_path = (
        str(tmp_path / name) for name in ("results", "cards", "output")
    )
    named_runs_df = make_synthetic_runs(spark, 0, 6_000).filter(
        "greyhound != 'Unnamed'"
    )
    named_runs_df.select(*RESULTS_SCHEMA).write.parquet(results_path)
    make_synthetic_runs(spark, 120, 129).select(*CARDS_SCHEMA).write.parquet(cards_path)
    with task_metrics(spark, tmp_path / "log") as tasks:
        forecasts_df = forecasts.card_forecasts(
            spark, results_path, cards_path, awkward_data, output_path
        )
    assert (
        forecasts_df.count() == 9
        and count_shuffled_rows(tasks) < 1.2 * named_runs_df.count()
    )


def test_short_histories_are_shuffled_once_and_totals_are_deferred(spark, tmp_path):
    source_path = str(tmp_path / "source")
    output_path = str(tmp_path / "output")
    runs_df = make_synthetic_runs(spark, 0, 6_000).filter(
        "greyhound != 'Unnamed' OR entry_id < 900"
    )
    runs_df = runs_df.select(*RESULTS_SCHEMA)
    runs_df.filter("entry_id % 400 > 1").write.parquet(source_path)
    with task_metrics(spark, tmp_path / "log") as tasks:
        form.process_races(spark, source_path, output_path)
    assert count_shuffled_rows(tasks) < 1.2 * runs_df.count()

    for late_filter in ("entry_id % 800 IN (0, 1)", "entry_id % 800 IN (400, 401)"):
        runs_df.filter(late_filter).write.parquet(source_path, mode="append")
    history_df = form.process_races(
        spark, source_path, output_path, pace=ONE_FILE_PER_BATCH
    )
    assert_same_rows(history_df, process_results(spark.read.parquet(source_path)))
