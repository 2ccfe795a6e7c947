"""Point-in-time form features, computed only from each dog's own earlier races.

Each feature function defines a set of columns; :func:`add_form` computes any combination in one
shuffle. Grouping columns are parameters, so features can also be computed per track, trap or grade.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, struct, try_divide, zeroifnull

from trackform.operators.measures import (
    Measures,
    count,
    latest_known,
    mean,
    previous_value,
)
from trackform.operators.timeline import Timeline
from trackform.schemas import DOG_COLUMN

CAREER_TIMELINE = Timeline(DOG_COLUMN, ("clean_date", "entry_id"))


@dataclass(frozen=True)
class Feature:
    """A feature definition: ``measures``, second-pass ``follow_up`` measures and final ``columns``.

    ``measures`` aggregate over preceding rows, and ``follow_up`` aggregates over their results.
    Measures whose names start with an underscore are temporary and are dropped from the output.
    """

    measures: Measures
    follow_up: Measures = field(default_factory=dict)
    columns: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def combine(cls, features: Iterable["Feature"]) -> "Feature":
        measures, follow_up, columns = {}, {}, {}
        for feature in features:
            measures |= feature.measures
            follow_up |= feature.follow_up
            columns |= feature.columns
        return cls(measures, follow_up, columns)

    @property
    def names(self) -> list[str]:
        """The names of the columns that this feature adds."""
        return [
            name
            for name in {**self.measures, **self.columns}
            if not name.startswith("_")
        ]

    def finish(self, df: DataFrame) -> DataFrame:
        temp_cols = [
            name for name in (*self.measures, *self.follow_up) if name.startswith("_")
        ]
        return df.withColumns(dict(self.columns)).drop(*temp_cols)


def add_form(
    rows: DataFrame,
    features: Iterable[Feature],
    timeline: Timeline = CAREER_TIMELINE,
    **scan_options,
) -> DataFrame:
    """Add ``features`` to cleaned rows. See :meth:`Timeline.scan` for ``scan_options``."""
    combined = Feature.combine(features)
    return combined.finish(
        timeline.scan(rows, combined.measures, combined.follow_up, **scan_options)
    )


def grouped_column_name(name: str, by: str | None) -> str:
    return f"{name}_by_{by}" if by else name


def grouping_keys(*columns: str | None) -> tuple[str, ...]:
    return tuple(name for name in columns if name)


def win_flag() -> Column:
    """Return 1 for a win and 0 otherwise. A null finishing position counts as a loss."""
    return col("clean_position").eqNullSafe(1).cast("int")


def win_flag_or_null() -> Column:
    """Return 1 for a win, 0 for any other finishing position, and null if the position is null."""
    return (col("clean_position") == 1).cast("int")


def race_count(by: str | None = None) -> Feature:
    """Define ``previous_race``: the number of earlier races, 0 for a dog's first race."""
    return Feature({grouped_column_name("previous_race", by): count(grouping_keys(by))})


def dog_grade_count(by: str | None = None) -> Feature:
    """Count earlier races with the same dog grade as the current row."""
    name = grouped_column_name("previous_same_dog_grade_count", by)
    return Feature({name: count(grouping_keys("clean_grade", by))})


def race_grade_count(by: str | None = None) -> Feature:
    """Count earlier races with the same race grade as the current row."""
    name = grouped_column_name("previous_same_race_grade_count", by)
    return Feature({name: count(grouping_keys("race_grade", by))})


def win_rate(by: str | None = None, lookback: int | None = None) -> Feature:
    """Define ``win_rate``: the fraction of earlier races won, null for a dog's first race."""
    return Feature(
        {
            grouped_column_name("win_rate", by): mean(
                win_flag(), grouping_keys(by), lookback
            )
        }
    )


def average_position(by: str | None = None, lookback: int | None = None) -> Feature:
    """Define ``avg_position``: the mean of earlier finishing positions, null if there are none."""
    mean_position = mean(col("clean_position"), grouping_keys(by), lookback)
    return Feature({grouped_column_name("avg_position", by): mean_position})


def distance_record(lookback: int | None = None, prefix: str = "") -> Feature:
    """Define the race count, mean position and win rate at the current row's distance.

    The means ignore null positions and default to 0.
    """
    group_cols = ["clean_distance"]
    means = {
        f"{prefix}avg_position_at_distance": mean(
            col("clean_position"), group_cols, lookback
        ),
        f"{prefix}win_rate_at_distance": mean(win_flag_or_null(), group_cols, lookback),
    }
    return Feature(
        {"races_at_distance": count(group_cols), **means},
        columns={name: zeroifnull(name) for name in means},
    )


def weight_change(divide: Callable[[Column, Column], Column] = try_divide) -> Feature:
    """Define the weight change since the previous race, in pounds and percent.

    If either weight is missing, forward-fill the dog's last known change, defaulting to 0.
    """
    weight = col("clean_weight")
    previous_weight = col("_weight_before")
    changes = {
        "weight_change": weight - previous_weight,
        "weight_change_pct": divide(weight - previous_weight, previous_weight) * 100,
    }
    # Default to 0, but stay null when the dog key is null, like every other measure.
    zero_or_null = col("_races") * 0.0
    return Feature(
        {"_weight_before": previous_value(weight), "_races": count()},
        {f"_last_{name}": latest_known(change) for name, change in changes.items()},
        {
            name: coalesce(change, f"_last_{name}", zero_or_null)
            for name, change in changes.items()
        },
    )


def weight_columns(*estimates: Column | str) -> dict[str, Column]:
    """Build ``avg_weight`` and the current weight's deviation from it.

    ``avg_weight`` is the first non-null estimate, falling back to the current weight.
    """
    avg_weight = coalesce(*estimates, "clean_weight")
    return {
        "avg_weight": avg_weight,
        "weight_dev_from_avg": col("clean_weight") - avg_weight,
    }


def average_weight(lookback: int | None = None) -> Feature:
    """Define the dog's mean weight, forward-filled when the lookback window has no weights."""
    measures = {"_mean_weight": mean(col("clean_weight"), lookback=lookback)}
    follow_up = (
        {"_last_mean_weight": latest_known(col("_mean_weight"))} if lookback else {}
    )
    return Feature(measures, follow_up, weight_columns(*measures, *follow_up))


def current_form(cleaned: DataFrame) -> DataFrame:
    """Aggregate all races to one row per dog. Every aggregate is mergeable, so streaming works too."""
    recency_key = struct(
        col("clean_date").isNull(), "clean_date", "entry_id", "clean_weight"
    )
    return (
        cleaned.filter(col(DOG_COLUMN).isNotNull())
        .groupBy(DOG_COLUMN)
        .agg(
            F.count("*").alias("n_races"),
            avg(win_flag()).alias("win_rate"),
            avg("clean_position").alias("avg_position"),
            avg("clean_weight").alias("avg_weight"),
            F.max("clean_date").alias("last_race_date"),
            F.max(recency_key)["clean_weight"].alias("last_weight"),
        )
    )
