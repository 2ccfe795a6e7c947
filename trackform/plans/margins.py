"""Train a model of each runner's margin: its finishing time minus the mean time of its race.

A model of finishing time spends most of its trees on distance and going, which all runners in a
race share. Subtracting the race mean leaves only the differences between the dogs, which decide
the result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from trackform.functions.identifiers import RACE_KEY_COLUMNS, race_id
from trackform.models.scoring import score
from trackform.operators.dataset import LABEL
from trackform.operators.evaluation import PREDICTION_COLUMN, fit_metrics, rank_runners
from trackform.operators.skew import salted_join
from trackform.plans.datasets import DatasetFolder, export_dataset
from trackform.plans.outcome import JobResult, write_job_report
from trackform.plans.process import process_races
from trackform.plans.train import fit_and_save
from trackform.schemas import DOG_COLUMN, column
from trackform.settings import (
    BY_DATE,
    LabelSettings,
    ProcessSettings,
    TrainSettings,
    TreeSettings,
)
from trackform.sources.tables import table_path, write_table

MARGIN = "margin"
_EXPORT_SOURCE_COLUMNS = (
    "entry_id",
    DOG_COLUMN,
    *RACE_KEY_COLUMNS,
    "clean_position",
    "clean_est_time",
)


def with_margins(history_df: DataFrame) -> DataFrame:
    """Add ``margin``, the seconds by which each runner trails the mean time of its race.

    Drops rows with a null race key or time, and races with fewer than two timed runners.
    """
    timed_df = history_df.dropna(
        subset=[*RACE_KEY_COLUMNS, "clean_est_time"]
    ).withColumn("race_id", race_id())
    mean_time = avg("clean_est_time").alias("_mean_time")
    race_stats_df = (
        timed_df.groupBy("race_id")
        .agg(mean_time, count("*").alias("_size"))
        .filter("_size > 1")
    )
    race_means_df = race_stats_df.drop("_size")
    runners_df = salted_join(
        timed_df, race_means_df, ["race_id"], "inner", row_key=["entry_id"], sized=True
    )
    margin = col("clean_est_time") - col("_mean_time")
    return runners_df.withColumn(MARGIN, margin).drop("_mean_time")


def train_margin_model(
    spark: SparkSession,
    results: str,
    output: str,
    processing: ProcessSettings = ProcessSettings(),
    training: TrainSettings = TrainSettings(),
    trees: TreeSettings = TreeSettings(),
) -> JobResult:
    """Train a margin model and evaluate it on a holdout of the latest race days.

    Exports a ``dataset`` of the approved numeric features with ``margin`` as its target. The model
    is saved to ``margin_models``, with its ranked ``predictions`` for all runners.
    """
    history_df = process_races(spark, results, output, processing, "parquet").table
    required_columns = {*_EXPORT_SOURCE_COLUMNS, *training.features}
    history_df = history_df.select(
        *(column(name) for name in history_df.columns if name in required_columns)
    )
    write_table(with_margins(history_df), output, "margins")
    data = DatasetFolder(spark, f"{output}/dataset")
    models_dir = f"{output}/margin_models"
    export_result = export_dataset(
        spark, table_path(output, "margins"), data.folder, MARGIN, training
    )

    settings = replace(
        training,
        features=tuple(export_result.report["features"]),
        label=LabelSettings(MARGIN),
        holdout_strategy=BY_DATE,
    )
    labelled_df, model = fit_and_save(data, models_dir, settings, trees)
    scored_df = score(labelled_df, model).select(
        "entry_id", "race_id", LABEL, "is_test", PREDICTION_COLUMN
    )
    ranked_df = rank_runners(scored_df, "entry_id")
    model_dir = f"{models_dir}/{model.name}"
    renamed_df = ranked_df.withColumnsRenamed(
        {LABEL: MARGIN, PREDICTION_COLUMN: "predicted_margin"}
    )
    predictions_df = write_table(renamed_df, model_dir, "predictions")
    test_df = predictions_df.filter("is_test").withColumnRenamed(MARGIN, LABEL)
    holdout_metrics = test_df.agg(*fit_metrics("predicted_margin")).first().asDict()
    report = {
        "model_name": model.name,
        "held_out": holdout_metrics,
        **export_result.report,
    }
    return write_job_report("train_margins", model_dir, predictions_df, **report)
