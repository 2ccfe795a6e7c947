"""Jobs to evaluate, compare and backtest saved models on labelled data."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from trackform.models.explanations import Explanation
from trackform.models.model import MAX_NODES, TreeModel
from trackform.models.scoring import prediction_column, score
from trackform.models.store import ModelStore, load_model, model_importance
from trackform.operators import evaluation
from trackform.operators.dataset import LABEL
from trackform.operators.history import process_results
from trackform.plans.datasets import DatasetFolder
from trackform.plans.outcome import JobResult, write_job_report
from trackform.plans.process import read_history
from trackform.session import run_concurrently
from trackform.settings import ProcessSettings, TrainSettings
from trackform.sources.storage import stage
from trackform.sources.tables import write_table

_MAX_MODELS_PER_BATCH = 32


def evaluate_model(
    data: DatasetFolder,
    models: str,
    output: str,
    settings: TrainSettings = TrainSettings(),
    model_name: str | None = None,
    feature: str | None = None,
) -> JobResult:
    """Write the latest (or named) model's metrics and the tables for its diagnostic charts.

    Rows are scored and explained once. ``feature`` selects the feature for ``shapley_dependence``
    and defaults to the model's first.
    """
    model = load_model(data.spark, models, model_name)
    labelled_df = data.labelled(model.features, settings.label).drop("race_id")
    explanation = Explanation.of(labelled_df, model).scored().staged()
    scored_df = explanation.rows
    name_column = lit(model.name).alias("model_name")
    report_builders = {
        "metrics": lambda: scored_df.agg(name_column, *evaluation.fit_metrics()),
        "feature_importance": lambda: model_importance(data.spark, model),
        "shapley_summary": explanation.summary,
        "actual_vs_predicted": lambda: evaluation.actual_vs_predicted(scored_df),
        "residual_histogram": lambda: evaluation.residual_histogram(scored_df),
        "residual_density": lambda: evaluation.residual_density(scored_df),
    }
    if len(model.features) > 1:
        report_builders["shapley_dependence"] = lambda: explanation.dependence(
            feature or model.features[0]
        )

    def write_report(report_name: str) -> DataFrame:
        return write_table(report_builders[report_name](), output, report_name)

    metrics_df, *_ = run_concurrently(
        data.spark, write_report, report_builders, len(report_builders)
    )
    return write_job_report(
        "evaluate", output, metrics_df, **metrics_df.first().asDict()
    )


def _iter_model_batches(
    store: ModelStore, max_nodes: int
) -> Iterator[dict[int, TreeModel]]:
    """Load all saved models in batches keyed by id.

    Only a single-model batch can exceed ``max_nodes``.
    """
    batch: dict[int, TreeModel] = {}
    for entry in store.entries():
        model = store.load(entry)
        n_nodes = sum(len(m.nodes) for m in (model, *batch.values()))
        if batch and (n_nodes > max_nodes or len(batch) == _MAX_MODELS_PER_BATCH):
            yield batch
            batch = {}
        batch[entry.model_id] = model
    yield batch


def _metrics_of(labelled: DataFrame, models: Mapping[int, TreeModel]) -> DataFrame:
    """Compute and materialise one row of metrics per model, in a single pass over ``labelled``."""
    predictions = {
        f"time_{index}": prediction_column(model)
        for index, model in enumerate(models.values())
    }
    metric_structs = (
        struct(
            lit(model_id).cast("bigint").alias("model_id"),
            lit(model.name).alias("model_name"),
            *evaluation.fit_metrics(column),
        )
        for column, (model_id, model) in zip(predictions, models.items(), strict=True)
    )
    metrics_df = labelled.withColumns(predictions).agg(
        array(*metric_structs).alias("lines")
    )
    return stage(metrics_df.select(inline("lines")), "metrics")


def compare_models(
    data: DatasetFolder,
    models: str,
    output: str,
    settings: TrainSettings = TrainSettings(),
    *,
    max_nodes: int = MAX_NODES,
) -> JobResult:
    """Rank all saved models by MSE on the same dataset, alongside a per-distance baseline.

    Writes ``model_ranking``. Models are scored in batches capped at the node limit of a single
    model, so a store of any size can be compared.
    """
    store = ModelStore(data.spark, models)
    required_features = sorted({"clean_distance", *store.features()})
    labelled_df = stage(
        data.labelled(required_features, settings.label).drop("race_id"), "labelled"
    )
    metrics_dfs = (
        _metrics_of(labelled_df, batch)
        for batch in _iter_model_batches(store, max_nodes)
    )
    # The unpartitioned window holds only one row per model.
    rank = when(col("mse").isNotNull(), F.rank().over(Window.orderBy("mse")))
    ranking_df = reduce(DataFrame.union, metrics_dfs).withColumns(
        {
            "baseline_rmse": evaluation.distance_baseline(labelled_df).scalar(),
            "model_rank": rank,
        }
    )
    ranking_df = write_table(ranking_df, output, "model_ranking")
    best_models = [
        row.model_name for row in ranking_df.filter("model_rank = 1").collect()
    ]
    return write_job_report("compare", output, ranking_df, best_models=best_models)


def backtest_model(
    spark: SparkSession,
    results: str,
    models: str,
    output: str,
    settings: ProcessSettings = ProcessSettings(),
    model_name: str | None = None,
) -> JobResult:
    """Backtest the latest (or named) model on raw results; write its error per track and year."""
    model = load_model(spark, models, model_name)
    raw_df = read_history(spark, results, settings)
    labelled_df = (
        process_results(raw_df, settings)
        .dropna(subset=["track", "clean_date", "clean_est_time"])
        .withColumnRenamed("clean_est_time", LABEL)
    )
    year = F.year("clean_date").alias("race_year")
    errors_df = evaluation.aggregate_errors(score(labelled_df, model), "track", year)
    return write_job_report(
        "backtest",
        output,
        write_table(errors_df, output, "backtest"),
        model_name=model.name,
    )
