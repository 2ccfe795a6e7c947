"""Queries that explain the latest saved model's predictions with Shapley values."""

from pyspark.sql import DataFrame, SparkSession

from trackform.functions.identifiers import race_id
from trackform.models.explanations import Explanation
from trackform.models.store import load_model
from trackform.operators.history import prepare_cards
from trackform.queries import inputs


def _explain(
    spark: SparkSession, data_dir: str, n_features: int | None = None
) -> Explanation:
    """Explain the labelled rows using the model's first ``n_features`` features (all by default)."""
    model = load_model(spark, data_dir)
    labelled_df = (
        inputs.open_archive(spark, data_dir)
        .labelled()
        .select("entry_id", *model.features)
    )
    return Explanation.of(labelled_df, model, model.features[:n_features])


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each labelled runner's predicted time into per-feature Shapley values."""
    return _explain(spark, data_dir).values()


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean effect on predictions and report the spread of that effect."""
    return _explain(spark, data_dir).staged().summary()


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the remaining features by interaction strength with the model's first feature."""
    explanation = _explain(spark, data_dir, 1).staged()
    return explanation.interactions(explanation.explained[0])


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feature's values and Shapley values, with its strongest interacting feature."""
    explanation = _explain(spark, data_dir, 1).staged()
    return explanation.dependence(explanation.explained[0])


def explain_card_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down by feature each upcoming race favourite's predicted advantage over the field."""
    model = load_model(spark, data_dir)
    prepared_df = prepare_cards(
        inputs.results(spark, data_dir), inputs.read_race_cards(spark, data_dir)
    )
    cards_df = prepared_df.select(
        "card_id", race_id().alias("race_id"), *model.features
    )
    return Explanation.of(cards_df, model, key="card_id").scored().staged().favourites()
