"""Streaming jobs that score incoming race cards and monitor model error as races are run.

Both jobs precompute their static input once, on first start, and store it as a clustered table.
Each micro-batch then looks up only the dogs, races or entries it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackform.errors import InputError
from trackform.functions.identifiers import race_month
from trackform.models.model import TreeModel
from trackform.models.scoring import score
from trackform.models.store import ModelStore, load_model
from trackform.operators.dataset import build_labelled_rows, select_features
from trackform.operators.evaluation import (
    PREDICTION_COLUMN,
    aggregate_errors,
    merge_error_aggregates,
    rank_runners,
)
from trackform.operators.history import add_missing_features
from trackform.operators.skew import salted_join
from trackform.plans.predict import score_cards
from trackform.plans.process import read_history
from trackform.schemas import CARDS_SCHEMA, TARGETS_SCHEMA
from trackform.settings import ProcessSettings
from trackform.sources import storage
from trackform.sources.clustering import Clustering
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.tables import read_table
from trackform.streaming.careers import CareerStore
from trackform.streaming.runner import (
    MicroBatch,
    TriggerSettings,
    run_upsert_stream,
    read_stream,
)


def _load_pinned_model(table: KeyedTable, models: str) -> TreeModel:
    """Load the latest model as of the table's creation, so a restart never mixes model versions."""
    spark = table.spark
    model_id_path = f"{table.path}.model_id"
    store = ModelStore(spark, models)
    if table.exists():
        return store.load(
            store.find(model_id=int(storage.read_text(spark, model_id_path)))
        )
    latest_version = store.find()
    storage.write_text(spark, model_id_path, str(latest_version.model_id))
    return store.load(latest_version)


def card_forecasts(
    spark: SparkSession,
    results: str,
    cards: str,
    models: str,
    output: str,
    settings: ProcessSettings = ProcessSettings(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Score declared runners as their cards arrive and upsert per-race ranks into ``forecasts``.

    The results and model are pinned on the job's first start; newer ones require a new ``output``.
    """
    if settings.legacy_arithmetic or settings.card_dates.is_inferred or settings.strict:
        raise InputError(
            "Cards cannot stream under legacy arithmetic, inferred layouts or strict"
        )
    forecasts = KeyedTable(
        spark, f"{output}/forecasts", "card_id", Clustering("race_id")
    )
    model = _load_pinned_model(forecasts, models)
    career_store = CareerStore(spark, f"{forecasts.path}.careers", settings)
    if not career_store.results.exists():
        with storage.scratch_scope(spark):
            career_store.store_for_cards(read_history(spark, results, settings))

    def rank_affected_races(batch: MicroBatch) -> DataFrame:
        prepared_df = career_store.prepare(batch.staged())
        scored_df = score_cards(
            add_missing_features(prepared_df, model.features), model
        )
        if not forecasts.exists():
            return rank_runners(scored_df, "card_id")
        scored_df = storage.stage(scored_df, "arrived")
        race_ids_df = scored_df.select("race_id").distinct()
        candidates_df = forecasts.lookup(scored_df)
        existing_df = salted_join(
            candidates_df, race_ids_df, ["race_id"], "inner", row_key=["card_id"]
        )
        all_runners_df = scored_df.unionByName(
            existing_df.withColumnRenamed("predicted_rank", "stored_rank"),
            allowMissingColumns=True,
        )
        ranked_df = rank_runners(all_runners_df, "card_id")
        return ranked_df.filter("predicted_rank IS DISTINCT FROM stored_rank").drop(
            "stored_rank"
        )

    return run_upsert_stream(
        read_stream(spark, cards, CARDS_SCHEMA, pace),
        forecasts,
        rank_affected_races,
        pace,
    )


def model_errors(
    spark: SparkSession,
    features: str,
    targets: str,
    models: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update the latest model's ``monthly_errors`` as actual race times arrive.

    The features and model are pinned on the job's first start; newer ones require a new ``output``.
    """
    errors_table = KeyedTable(spark, f"{output}/monthly_errors", "race_month")
    predictions = KeyedTable(
        spark, f"{errors_table.path}.predictions", "entry_id", Clustering("entry_id")
    )
    if not predictions.exists():
        model = load_model(spark, models)
        with storage.scratch_scope(spark):
            features_df = read_table(spark, features, {"entry_id": "bigint"})
            scored_df = score(select_features(features_df, model.features), model)
            predictions.replace(
                storage.stage(scored_df.select("entry_id", PREDICTION_COLUMN), "scored")
            )

    def compute_monthly_errors(batch: MicroBatch) -> DataFrame:
        targets_df = batch.staged()
        labelled_df = build_labelled_rows(
            predictions.lookup(targets_df), targets_df, [PREDICTION_COLUMN]
        )
        monthly_df = aggregate_errors(
            labelled_df, race_month(col("race_id")).alias("race_month")
        )
        return (
            merge_error_aggregates(monthly_df.union(errors_table.read()), "race_month")
            if errors_table.exists()
            else monthly_df
        )

    return run_upsert_stream(
        read_stream(spark, targets, TARGETS_SCHEMA, pace),
        errors_table,
        compute_monthly_errors,
        pace,
    )
