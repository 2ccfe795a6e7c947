"""Aggregates over an entity's prior rows, for :class:`~trackform.operators.timeline.Timeline`."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    last,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)


class Aggregator(NamedTuple):
    """An aggregate function in two forms: over an ordered window, and over a group with a sort key."""

    in_window: Callable[[Column], Column]
    in_group: Callable[[Column, Column], Column]


SUM_AGGREGATOR = Aggregator(F.sum, lambda value, sort_key: F.sum(value))
LAST_NON_NULL_AGGREGATOR = Aggregator(
    partial(last, ignorenulls=True),
    lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
)


@dataclass(frozen=True)
class Measure:
    """A metric that aggregates ``values`` over prior rows and passes the results to ``finish``.

    Only prior rows that match the current row on the ``within`` columns are included. If
    ``lookback`` is set, the window is limited to that many of the most recent matching rows.
    """

    values: tuple[Column, ...]
    fold: Aggregator
    finish: Callable[..., Column]
    within: tuple[str, ...] = ()
    lookback: int | None = None


type Measures = Mapping[str, Measure]


def total(value: Column, within: Sequence[str] = ()) -> Measure:
    """Sum ``value`` over prior rows, defaulting to 0 if there are none."""
    return Measure((value,), SUM_AGGREGATOR, zeroifnull, tuple(within))


def count(within: Sequence[str] = ()) -> Measure:
    """Count the prior rows."""
    return total(lit(1), within)


def mean(
    value: Column, within: Sequence[str] = (), lookback: int | None = None
) -> Measure:
    """Average the non-null prior values. Rows with a null value still count toward ``lookback``."""
    values = (value.cast("double"), value.isNotNull().cast("int"))
    return Measure(values, SUM_AGGREGATOR, try_divide, tuple(within), lookback)


def running_mean(value: Column, lookback: int | None = None) -> Measure:
    """Like :func:`mean`, but include the current row, which counts toward ``lookback``."""
    non_null_flag = value.isNotNull().cast("int")

    def compute_mean(prior_sum: Column, prior_count: Column) -> Column:
        return try_divide(
            zeroifnull(prior_sum) + zeroifnull(value),
            zeroifnull(prior_count) + non_null_flag,
        )

    if lookback == 1:
        return Measure((), SUM_AGGREGATOR, lambda: value.cast("double"))
    return Measure(
        (value.cast("double"), non_null_flag),
        SUM_AGGREGATOR,
        compute_mean,
        (),
        lookback and lookback - 1,
    )


def latest_known(value: Column, within: Sequence[str] = ()) -> Measure:
    """Get the last non-null ``value`` among the prior rows."""
    return Measure(
        (value,), LAST_NON_NULL_AGGREGATOR, lambda latest: latest, tuple(within)
    )


def previous_value(value: Column, within: Sequence[str] = ()) -> Measure:
    """Get ``value`` from the immediately preceding row, even if it is null."""
    value_struct = struct(value.alias("value"))
    return Measure(
        (value_struct,),
        LAST_NON_NULL_AGGREGATOR,
        lambda latest: latest["value"],
        tuple(within),
    )
