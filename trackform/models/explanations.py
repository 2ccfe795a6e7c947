"""Model explanation reports built on exact Shapley values."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    desc,
    floor,
    inline,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from trackform.errors import InputError
from trackform.models import scoring
from trackform.models.model import TreeModel
from trackform.operators.dataset import impute_missing
from trackform.operators.evaluation import PREDICTION_COLUMN
from trackform.operators.ordering import add_row_number
from trackform.operators.quantiles import exact_quantiles
from trackform.operators.skew import salted_join
from trackform.operators.summaries import aggregate_per_column
from trackform.sources.storage import stage
from trackform.sources.tables import create_small_dataframe

_MAX_BLOCK_ROWS = 50
_MIN_SPAN = 1e-9
_CONTRIBUTION_QUANTILES = {
    "min_contribution": 0,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "max_contribution": 1,
}


def _effect_column_name(feature: str) -> str:
    return f"effect_of_{feature}"


def _rank_features(df: DataFrame, metric_col: str, rank_col: str) -> DataFrame:
    """Rank one row per feature by descending ``metric_col``, breaking ties by ``feature_no``."""
    rank = row_number().over(Window.orderBy(desc(metric_col), "feature_no"))
    return df.withColumn(rank_col, rank).drop("feature_no")


@dataclass(frozen=True)
class Explanation:
    """Rows with imputed features and a contribution column for each feature in ``explained``."""

    rows: DataFrame
    model: TreeModel
    explained: Sequence[str]
    key: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        model: TreeModel,
        features: Sequence[str] | None = None,
        key: str = "entry_id",
    ) -> Self:
        """Compute contributions for all model features, or for a subset to reduce the cost."""
        features = list(features or model.features)
        if unknown := set(features) - set(model.features):
            raise InputError(f"Model {model.name} has no feature {sorted(unknown)}")
        # Shapley values cost far more than a shuffle, so repartition first to balance the tasks.
        imputed_df = impute_missing(df, model.medians).repartition(key)
        effect_exprs = {
            _effect_column_name(name): col("_effects")[i]
            for i, name in enumerate(features)
        }
        explained_df = imputed_df.withColumn(
            "_effects", scoring.contributions_column(model, features)
        )
        return cls(
            explained_df.withColumns(effect_exprs).drop("_effects"),
            model,
            features,
            key,
        )

    def scored(self) -> Self:
        """Return a copy with the ``predicted_time`` column added."""
        return replace(self, rows=scoring.score(self.rows, self.model))

    def staged(self) -> Self:
        """Return a copy with materialised rows, as required by reports that make several passes."""
        return replace(self, rows=stage(self.rows, "explained"))

    def _per_feature(self, **extra_columns) -> Column:
        structs = (
            struct(
                lit(name).alias("feature"),
                col(name).alias("feature_value"),
                col(_effect_column_name(name)).alias("contribution"),
                *(
                    build_expr(name).alias(alias)
                    for alias, build_expr in extra_columns.items()
                ),
            )
            for name in self.explained
        )
        return inline(array(*structs))

    def values(self) -> DataFrame:
        """Return the contributions in long format, with one row per input row and feature.

        ``base_value`` plus the contributions of all model features equals the prediction.
        """
        base_value = lit(scoring.base_value(self.model)).alias("base_value")
        return self.rows.select(self.key, self._per_feature(), base_value)

    def summary(self) -> DataFrame:
        """Rank features by mean absolute contribution and report their contribution quantiles."""
        effects_df = self.rows.select(
            *(col(_effect_column_name(name)).alias(name) for name in self.explained)
        )
        mean_abs_df = aggregate_per_column(
            effects_df,
            self.explained,
            "feature",
            lambda name: {
                "feature_no": lit(self.explained.index(name)),
                "mean_abs_contribution": avg(F.abs(name)),
            },
        )
        quantiles_df = exact_quantiles(
            effects_df, self.explained, list(_CONTRIBUTION_QUANTILES.values())
        )
        return (
            _rank_features(mean_abs_df, "mean_abs_contribution", "feature_rank")
            .join(
                quantiles_df.filter(col("n_finite") > 0), col("feature") == col("name")
            )
            .select(
                "feature",
                "feature_rank",
                "mean_abs_contribution",
                *(
                    col("quantiles")[i].alias(name)
                    for i, name in enumerate(_CONTRIBUTION_QUANTILES)
                ),
            )
        )

    def interactions(self, feature: str) -> DataFrame:
        """Rank the other features by the strength of their interaction with ``feature``.

        Rows are binned into small blocks with nearly equal values of ``feature``. Within a block,
        its contribution varies only through other features, so a partner's strength is its
        absolute correlation with that contribution, summed over all blocks.
        """
        partners = [name for name in self.model.features if name != feature]
        if not partners:
            raise InputError(
                f"Model {self.model.name} has no second feature to interact with"
            )
        effect_col = _effect_column_name(feature)
        df = self.rows.select(self.key, *self.model.features, effect_col)
        block_size = min(max(df.count() // 10, 1), _MAX_BLOCK_ROWS)

        def stddev_or_null(name: str) -> Column:
            return when(F.max(name) - F.min(name) >= _MIN_SPAN, stddev_pop(name))

        block = floor((col("row_no") - 1) / block_size).alias("block")
        correlation = try_divide(
            covar_pop("value", effect_col),
            stddev_or_null("value") * stddev_or_null(effect_col),
        )
        strengths_df = (
            add_row_number(df, [feature, self.key])
            .select(
                block,
                effect_col,
                posexplode(array(*partners)).alias("feature_no", "value"),
            )
            .groupBy("block", "feature_no")
            .agg(F.abs(correlation).alias("strength"))
            .groupBy("feature_no")
            .agg(F.sum("strength").alias("strength"))
        )
        pairs_df = create_small_dataframe(
            df.sparkSession,
            [(i, partner, feature) for i, partner in enumerate(partners)],
            "feature_no int, partner string, feature string",
        )
        strengths_df = pairs_df.join(strengths_df, "feature_no", "left").fillna(
            {"strength": 0.0}
        )
        return _rank_features(strengths_df, "strength", "partner_rank")

    def dependence(self, feature: str) -> DataFrame:
        """Return each row's ``feature`` value, its contribution and its top interaction partner."""
        partner = (
            self.interactions(feature).filter(col("partner_rank") == 1).first().partner
        )
        return self.rows.select(
            self.key,
            lit(feature).alias("feature"),
            col(feature).alias("feature_value"),
            col(_effect_column_name(feature)).alias("contribution"),
            lit(partner).alias("partner"),
            col(partner).alias("partner_value"),
        )

    def favourites(self) -> DataFrame:
        """Return each feature's ``edge`` for the predicted winners of each ``race_id``.

        The edge is the contribution minus its mean in the race; negative means faster.
        """
        race_stats_df = self.rows.groupBy("race_id").agg(
            F.min(PREDICTION_COLUMN).alias(PREDICTION_COLUMN),
            *(
                avg(_effect_column_name(name)).alias(f"field_{name}")
                for name in self.explained
            ),
        )
        favourites_df = salted_join(
            self.rows,
            race_stats_df,
            ["race_id", PREDICTION_COLUMN],
            "inner",
            row_key=[self.key],
        )
        unpivot_expr = self._per_feature(
            edge=lambda name: col(_effect_column_name(name)) - col(f"field_{name}")
        )
        return favourites_df.select(self.key, "race_id", unpivot_expr).select(
            self.key, "feature", "race_id", "feature_value", "contribution", "edge"
        )
