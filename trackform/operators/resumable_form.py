"""Compute form incrementally from any point in a career, without rereading earlier races.

Each output row stores, in ``_carried``, the aggregation state (sums and latest values) it was
computed from. A *closing row* stores the state after the dog's last race for each scope: the dog
overall, and each of its grades and distances. The first stored row of a scope after a given point
therefore summarizes all earlier races. It becomes an *opening row* that seeds the window aggregates.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from trackform.operators.form import Feature
from trackform.operators.measures import Measure, Measures
from trackform.operators.skew import build_sort_key
from trackform.operators.timeline import Timeline
from trackform.sources.storage import stage

CARRIED_STATE_COLUMN = "_carried"
STATE_KEY = "closing_id"

_ROLE, _SCOPE = "_role", "_scope"
_OPENS, _RUNS, _CLOSES = 0, 1, 2


def supports_incremental(form: Feature) -> bool:
    """Return whether ``form`` can resume from stored state. A lookback needs the earlier rows themselves."""
    return bool(form.measures) and not any(
        measure.lookback for measure in _all_measures(form).values()
    )


def _all_measures(form: Feature) -> dict[str, Measure]:
    return {**form.measures, **form.follow_up}


def _scopes(form: Feature) -> list[tuple[str, ...]]:
    return sorted({measure.within for measure in _all_measures(form).values()})


def _scope_key(form: Feature, key: str) -> list[str]:
    return [key, _SCOPE, *sorted({name for scope in _scopes(form) for name in scope})]


def _build_boundary_rows(df: DataFrame, form: Feature, timeline: Timeline) -> DataFrame:
    """Build a closing row for each scope in ``df``, plus an opening row if ``df`` has a state column."""
    _, _, *scope_cols = scope_key = _scope_key(form, timeline.key)

    def build_scope_struct(scope_index: int, scope: tuple[str, ...]) -> Column:
        in_scope = coalesce(col(_SCOPE) == scope_index, lit(True))
        for name in (timeline.key, *scope):
            in_scope &= col(name).isNotNull()
        values = (
            when(lit(name in scope), col(name)).alias(name) for name in scope_cols
        )
        return when(in_scope, struct(lit(scope_index).alias(_SCOPE), *values))

    scopes = inline(
        array_compact(
            array(*(build_scope_struct(*s) for s in enumerate(_scopes(form))))
        )
    )
    if CARRIED_STATE_COLUMN not in df.columns:
        return (
            df.select(timeline.key, scopes).distinct().withColumn(_ROLE, lit(_CLOSES))
        )
    state_sort_key = when(
        col(CARRIED_STATE_COLUMN).isNotNull(), build_sort_key(timeline.order)
    ).alias("_at")
    scoped_df = df.select(timeline.key, scopes, CARRIED_STATE_COLUMN, state_sort_key)
    first_state_df = scoped_df.groupBy(*scope_key).agg(
        min_by(CARRIED_STATE_COLUMN, "_at").alias(CARRIED_STATE_COLUMN)
    )
    return first_state_df.withColumn(_ROLE, explode(lit([_OPENS, _CLOSES])))


def _build_incremental_measures(
    measures: Measures, form: Feature, has_openings: bool
) -> dict[str, Measure]:
    """Seed each measure from any opening rows, and pair it with a measure that outputs its state."""
    incremental_measures = {}
    for name, measure in measures.items():
        values = [when(col(_ROLE) == _RUNS, value) for value in measure.values]
        if has_openings:
            scope_index, state = (
                _scopes(form).index(measure.within),
                col(CARRIED_STATE_COLUMN)[name],
            )
            is_opening = (col(_ROLE) == _OPENS) & (col(_SCOPE) == scope_index)
            values = [
                value.when(is_opening, state[f"col{n}"])
                for n, value in enumerate(values, 1)
            ]
        incremental_measures[name] = replace(measure, values=tuple(values))
        incremental_measures[f"{CARRIED_STATE_COLUMN}_{name}"] = replace(
            incremental_measures[name], finish=struct
        )
    return incremental_measures


def _tag_as_runs(df: DataFrame) -> DataFrame:
    return df.withColumns({_ROLE: lit(_RUNS), _SCOPE: lit(None).cast("int")})


def _union_with_state(
    runs_df: DataFrame, state_df: DataFrame, scope_key: list[str]
) -> DataFrame:
    closing_df = state_df.select(
        *scope_key, CARRIED_STATE_COLUMN, lit(_CLOSES).alias(_ROLE)
    )
    return runs_df.unionByName(closing_df, allowMissingColumns=True)


def compute_uncounted_form(
    df: DataFrame,
    state_df: DataFrame,
    form: Feature,
    timeline: Timeline,
    is_counted: Column,
) -> DataFrame:
    """Return the rows where ``is_counted`` is false, with their ``form``. They do not update the state.

    See :func:`compute_incremental_form` for the requirements on ``df`` and ``state_df``.
    """
    timeline = replace(timeline, order=(_ROLE, *timeline.order))
    runs_df = _tag_as_runs(df)
    combined_df = _union_with_state(runs_df, state_df, _scope_key(form, timeline.key))
    boundary_df = _build_boundary_rows(
        combined_df.filter(col(CARRIED_STATE_COLUMN).isNotNull()), form, timeline
    )
    opening_df = stage(boundary_df.filter(col(_ROLE) == _OPENS), "openings")
    scan_input_df = runs_df.drop(CARRIED_STATE_COLUMN).unionByName(
        opening_df, allowMissingColumns=True
    )
    passes = (
        _build_incremental_measures(measures, form, True)
        for measures in (form.measures, form.follow_up)
    )
    form_df = form.finish(timeline.scan(scan_input_df, *passes, counted=is_counted))
    return form_df.filter(~is_counted).select(
        *df.drop(CARRIED_STATE_COLUMN).columns, *form.names
    )


def compute_incremental_form(
    df: DataFrame, state_df: DataFrame | None, form: Feature, timeline: Timeline
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with its ``form`` and ``_carried`` columns, and the new closing rows for its dogs.

    Without ``state_df``, ``df`` must contain full careers. Otherwise it contains the new rows plus
    all stored rows after each dog's first new row, and ``state_df`` contains the stored closing
    rows for the same dogs. A dog with no closing rows must have its full career in ``df``.
    """
    input_cols = [name for name in df.columns if name != CARRIED_STATE_COLUMN]
    timeline, scope_key = replace(timeline, order=(_ROLE, *timeline.order)), _scope_key(
        form, timeline.key
    )
    runs_df = _tag_as_runs(df)
    combined_df = (
        runs_df if state_df is None else _union_with_state(runs_df, state_df, scope_key)
    )
    scan_input_df = runs_df.unionByName(
        _build_boundary_rows(combined_df, form, timeline), allowMissingColumns=True
    )

    has_openings = state_df is not None
    passes = (
        _build_incremental_measures(measures, form, has_openings)
        for measures in (form.measures, form.follow_up)
    )
    form_df = form.finish(timeline.scan(stage(scan_input_df, "careers"), *passes))
    state = struct(
        *(
            col(f"{CARRIED_STATE_COLUMN}_{name}").alias(name)
            for name in _all_measures(form)
        )
    )
    form_df = form_df.select(
        *input_cols, *form.names, state.alias(CARRIED_STATE_COLUMN), _ROLE, _SCOPE
    )
    form_df = stage(form_df, "form")
    state_key = to_json(struct(*scope_key)).alias(STATE_KEY)
    return (
        form_df.filter(col(_ROLE) == _RUNS).drop(_ROLE, _SCOPE),
        form_df.filter(col(_ROLE) == _CLOSES).select(
            state_key, *scope_key, CARRIED_STATE_COLUMN
        ),
    )
