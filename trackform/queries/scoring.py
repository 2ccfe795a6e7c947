"""Queries for batch scoring and evaluation of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackform.functions.text import finite_or_null
from trackform.models.scoring import error_curve, score
from trackform.models.store import ModelStore, load_model
from trackform.operators import evaluation
from trackform.operators.dataset import LABEL
from trackform.operators.evaluation import PREDICTION_COLUMN
from trackform.plans import evaluate, predict
from trackform.queries import inputs
from trackform.sources.storage import create_scratch_folder, stage


def _score_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted times for labelled rows, materialized to avoid rescoring."""
    scored_df = score(
        inputs.open_archive(spark, data_dir).labelled(), load_model(spark, data_dir)
    )
    return stage(scored_df.select("entry_id", LABEL, PREDICTION_COLUMN), "scored")


def predict_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived runner's time with the latest model and rank it within its race."""
    archive = inputs.open_archive(spark, data_dir)
    features_path = archive.path("features")
    identifiers_path = archive.path("identifiers")
    output_dir = create_scratch_folder(spark, "predict")
    return predict.predict_dataset(
        spark, data_dir, features_path, identifiers_path, output_dir
    ).table


def forecast_race_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each race card entry's time with the latest model and rank it within its race."""
    results_path = inputs.results_path(data_dir)
    cards_path = inputs.cards_path(data_dir)
    output_dir = create_scratch_folder(spark, "forecast")
    return predict.forecast_cards(
        spark, results_path, cards_path, data_dir, output_dir
    ).table


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's error metrics on the archive and write its diagnostic tables."""
    output_dir = create_scratch_folder(spark, "evaluate")
    return evaluate.evaluate_model(
        inputs.open_archive(spark, data_dir), data_dir, output_dir
    ).table


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by their error on the archive."""
    output_dir = create_scratch_folder(spark, "compare")
    return evaluate.compare_models(
        inputs.open_archive(spark, data_dir), data_dir, output_dir
    ).table


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's error metrics on the raw results, by track and year."""
    output_dir = create_scratch_folder(spark, "backtest")
    return evaluate.backtest_model(
        spark, inputs.results_path(data_dir), data_dir, output_dir
    ).table


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's error on the archive after each boosting iteration."""
    return error_curve(
        inputs.open_archive(spark, data_dir).labelled(), load_model(spark, data_dir)
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled runner's actual time and the latest model's prediction."""
    return evaluation.actual_vs_predicted(_score_labelled_rows(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the latest model's residuals, using equal-width bins."""
    return evaluation.residual_histogram(_score_labelled_rows(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of the latest model's residuals."""
    return evaluation.residual_density(_score_labelled_rows(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the central 90% interval of the latest model's residuals, by distance."""
    labelled_df = inputs.open_archive(spark, data_dir).labelled()
    valid_distance_df = labelled_df.filter(
        finite_or_null(col("clean_distance")).isNotNull()
    )
    return evaluation.residual_quantiles(
        score(valid_distance_df, load_model(spark, data_dir)), "clean_distance"
    )


def winner_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of races won by the latest model's top-ranked runner."""
    archive = inputs.open_archive(spark, data_dir)
    scored_df = (
        score(archive.features(), load_model(spark, data_dir))
        .join(archive.identifiers(), "entry_id")
        .join(
            archive.targets().select("entry_id", "clean_position"), "entry_id", "left"
        )
    )
    return evaluation.count_winner_hits(scored_df)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest model's features by mean split gain."""
    store = ModelStore(spark, data_dir)
    return store.importance(store.find())
