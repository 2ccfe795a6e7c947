"""Form under legacy arithmetic, for models that were trained on it.

The functions mirror those of :mod:`trackform.operators.form`, with three differences:

* Counts start at -1.
* A mean takes each row's value from the dog's previous race, but then runs on down the whole
  table in (dog, date) order. A debutant inherits the form of the dogs sorted before it.
* A change from a weight of 0 is an infinite percentage.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trackform.operators import form
from trackform.operators.form import (
    CAREER_TIMELINE,
    Feature,
    grouped_column_name,
    grouping_keys,
)
from trackform.operators.measures import (
    Measures,
    count,
    latest_known,
    running_mean,
    previous_value,
)
from trackform.operators.timeline import Timeline, are_cumulative_sums
from trackform.schemas import DOG_COLUMN
from trackform.sources.storage import stage


@dataclass(frozen=True)
class LegacyFeature:
    """A part computed per dog, a part computed down the table, and one computed back up it."""

    per_dog: Feature
    downward: Feature = Feature({})
    upward: Feature = Feature({})
    first_values: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """The columns that this feature adds."""
        return Feature.combine([self.per_dog, self.downward, self.upward]).names


def add_form(
    rows: DataFrame,
    features: Iterable[LegacyFeature],
    career: Timeline = CAREER_TIMELINE,
    *,
    sort: bool = False,
    **scan_options,
) -> DataFrame:
    """Append ``features`` to cleaned rows: one shuffle, and another by range for lookbacks."""
    features = list(features)
    per_dog = Feature.combine(feature.per_dog for feature in features)
    downward = Feature.combine(feature.downward for feature in features)
    upward = Feature.combine(feature.upward for feature in features)
    table = Timeline(None, (career.key, *career.order))

    by_dog = partial(
        career.scan, rows, per_dog.measures, per_dog.follow_up, **scan_options
    )
    if are_cumulative_sums(downward.measures) and not downward.follow_up:
        rows = lagged = by_dog(sort=sort, table_wide=downward.measures)
    else:
        lagged = stage(by_dog(), "lagged")
        rows = table.scan(lagged, downward.measures, downward.follow_up, sort=sort)
    firsts = _first_values(
        lagged, table, [name for f in features for name in f.first_values]
    )
    if upward.measures:
        rows = stage(rows.withColumn("_row_no", -col("_row_no")), "table-means")
        rows = Timeline(None, ("_row_no",)).scan(rows, upward.measures)
        rows = rows.orderBy(desc("_row_no")) if sort else rows
    form_columns = Feature.combine([per_dog, downward, upward])
    return form_columns.finish(rows.withColumns(firsts)).drop(*firsts)


def _first_values(
    rows: DataFrame, table: Timeline, names: Sequence[str]
) -> dict[str, Column]:
    """``_first<name>``: each column's first non-null value in table order, as a scalar."""
    order = [asc_nulls_last(name) for name in table.order]
    return {
        f"_first{name}": rows.dropna(subset=name)
        .orderBy(*order)
        .select(name)
        .limit(1)
        .scalar()
        for name in names
    }


def _offset_counts_by_minus_one(counts: Feature) -> LegacyFeature:
    lowered = {name: col(name) - 1 for name in counts.measures}
    return LegacyFeature(Feature(counts.measures, columns=lowered))


def race_count(by: str | None = None) -> LegacyFeature:
    return _offset_counts_by_minus_one(form.race_count(by))


def dog_grade_count(by: str | None = None) -> LegacyFeature:
    return _offset_counts_by_minus_one(form.dog_grade_count(by))


def race_grade_count(by: str | None = None) -> LegacyFeature:
    return _offset_counts_by_minus_one(form.race_grade_count(by))


def _global_mean_measures(
    values: dict[str, Column], within: Sequence[str], lookback: int | None
) -> tuple[Measures, Measures]:
    """Each value lagged per dog, and the running mean of those lags down the table."""
    return (
        {
            f"_lagged_{name}": previous_value(value, within)
            for name, value in values.items()
        },
        {name: running_mean(col(f"_lagged_{name}"), lookback) for name in values},
    )


def win_rate(by: str | None = None, lookback: int | None = None) -> LegacyFeature:
    lags, means = _global_mean_measures(
        {grouped_column_name("win_rate", by): form.win_flag()},
        grouping_keys(by),
        lookback,
    )
    return LegacyFeature(Feature(lags), Feature(means))


def average_position(
    by: str | None = None, lookback: int | None = None
) -> LegacyFeature:
    places = {grouped_column_name("avg_position", by): col("clean_position")}
    lags, means = _global_mean_measures(places, grouping_keys(by), lookback)
    return LegacyFeature(Feature(lags), Feature(means))


def distance_record(lookback: int | None = None, prefix: str = "") -> LegacyFeature:
    values = {
        f"{prefix}avg_position_at_distance": col("clean_position"),
        f"{prefix}win_rate_at_distance": form.win_flag_or_null(),
    }
    lags, means = _global_mean_measures(values, ["clean_distance"], lookback)
    return LegacyFeature(
        Feature({"races_at_distance": count(["clean_distance"]), **lags}),
        Feature(means, columns={name: zeroifnull(name) for name in means}),
    )


def _divide_or_infinity(change: Column, base: Column) -> Column:
    return coalesce(try_divide(change, base), when(change != 0, change * float("inf")))


def weight_change() -> LegacyFeature:
    return LegacyFeature(form.weight_change(_divide_or_infinity))


def average_weight(lookback: int | None = None) -> LegacyFeature:
    """A gap takes the next mean in the table, else the dog's last one, else today's weight."""
    per_dog = Feature({"_weight_before": previous_value(col("clean_weight"))})
    means = {"_mean_weight": running_mean(col("_weight_before"), lookback)}
    table_mean = col("_mean_weight")
    named = col(DOG_COLUMN).isNotNull()
    if not lookback:
        # Only rows before the first lagged weight have no mean, and that weight is the next one.
        usual = when(named, coalesce(table_mean, "_first_weight_before"))
        downward = Feature(means, columns=form.weight_columns(usual))
        return LegacyFeature(per_dog, downward, first_values=["_weight_before"])

    last = col("_last_mean")
    own_last = when(last[DOG_COLUMN] == col(DOG_COLUMN), last["_mean_weight"])
    usual = when(named, coalesce(table_mean, "_next_mean", own_last))
    return LegacyFeature(
        per_dog,
        Feature(
            {**means, "_row_no": count()},
            {
                "_last_mean": latest_known(
                    when(table_mean.isNotNull(), struct(DOG_COLUMN, table_mean))
                )
            },
        ),
        Feature(
            {"_next_mean": latest_known(table_mean)}, columns=form.weight_columns(usual)
        ),
    )
