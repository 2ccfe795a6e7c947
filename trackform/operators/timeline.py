"""Exact, skew-resistant running aggregates over each entity's preceding rows.

A plain window sends all rows of a key to one task. :class:`Timeline` first splits heavy keys into
consecutive slices and seeds each slice with a few *state rows* that summarise the preceding slices:
the running totals, the latest values and, for a lookback, the trailing rows themselves. Ordinary
windows over (key, slice) then give the same results as one window over the key. The table is
shuffled once, regardless of the number of measures, and nothing is joined or broadcast.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    posexplode,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from trackform.operators.measures import (
    LAST_NON_NULL_AGGREGATOR,
    SUM_AGGREGATOR,
    Measure,
    Measures,
)
from trackform.operators.skew import (
    Slices,
    repartition_by_keys,
    repartition_by_fraction,
    repartition_by_slice,
    find_heavy_keys,
    slice_heavy_groups,
    build_sort_key,
)
from trackform.schemas import column
from trackform.sources.storage import checkpoint, stage

_SLICE = "_slice"
_PART = "_part"
_TASK = "_task"
_POSITION = "_position"
_COUNTED = "_counted"
_BUNDLE = "_bundle"
# State rows store their values in _INITIAL_STATE and sort by _LEAD, which is null on data rows.
_INITIAL_STATE = "_opening"
_LEAD = "_lead"


class _MeasureInput(NamedTuple):
    """An expression that a measure aggregates, with the name of its temporary column."""

    name: str
    value: Column
    measure: Measure


def _get_measure_inputs(measures: Measures) -> list[_MeasureInput]:
    return [
        _MeasureInput(f"_{name}_{index}", value, measure)
        for name, measure in measures.items()
        for index, value in enumerate(measure.values)
    ]


def _group_by_scope(measures: Measures) -> list[tuple[tuple[str, ...], Measures]]:
    """Group measures by scope (their ``within`` columns), so that each group shares one sort.

    The widest scope comes last, so the next pass can reuse its sort order.
    """
    scopes = defaultdict(dict)
    for name, measure in measures.items():
        scopes[tuple(sorted(measure.within))][name] = measure
    return sorted(scopes.items(), key=lambda scope: -len(scope[0]))


def _count_sorts(passes: Sequence[Measures], has_uncounted_rows: bool) -> int:
    """Count the sorts each task performs: one for each change of window partitioning."""
    partitionings = []
    for within, scope_measures in chain.from_iterable(map(_group_by_scope, passes)):
        if has_uncounted_rows and any(
            measure.lookback for measure in scope_measures.values()
        ):
            partitionings.append((*within, _COUNTED))
        partitionings.append(within)
    return len(list(groupby(partitionings)))


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(lambda acc, name: acc & col(name).isNotNull(), columns, lit(True))


def _is_data_row() -> Column:
    return col(_LEAD).isNull()


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _preceding_window(window: WindowSpec, lookback: int | None = None) -> WindowSpec:
    return window.rowsBetween(-lookback if lookback else Window.unboundedPreceding, -1)


def _lead(within: Sequence[str], age: Column) -> Column:
    """Build the sort key of a state row: narrower scopes first, then oldest first.

    A wider scope's windows also include the state rows of narrower scopes, which hold only nulls
    for its inputs. Sorting them first stops them from displacing a row from a lookback frame.
    """
    return (lit(-len(within) << 32).cast("bigint") - age).alias(_LEAD)


def are_cumulative_sums(measures: Measures) -> bool:
    """Return whether all measures are plain cumulative sums, which can be computed by partition."""
    return all(
        m.fold is SUM_AGGREGATOR and not (m.lookback or m.within)
        for m in measures.values()
    )


@dataclass(frozen=True)
class Timeline:
    """A window specification: partition by ``key`` and sort by ``order`` ascending, nulls last.

    Without a key, the window spans the whole table. ``order`` must be unique within each key, so it
    normally ends in a row id.
    """

    key: str | None
    order: tuple[str, ...]

    def scan(
        self,
        rows: DataFrame,
        *passes: Measures,
        derived: Mapping[str, Column] | None = None,
        passengers: Sequence[str] = (),
        counted: Column | None = None,
        sort: bool = False,
        table_wide: Measures | None = None,
        place: Column | None = None,
    ) -> DataFrame:
        """Add one column per measure, null where the key or a ``within`` column is null.

        Measures of a later pass may use the columns of an earlier one. ``derived`` columns are
        added before any measure but after the shuffle, which reduces the shuffle size. Listing
        pass-through columns, which no measure uses, in ``passengers`` speeds up wide tables. Rows
        where ``counted`` is false get their own measures but do not contribute to those of other
        rows. ``sort`` uses range partitioning and orders the result by key and ``order``.
        ``place``, which must depend only on the key, partitions with
        :func:`repartition_by_fraction`.

        ``table_wide`` measures are computed last and accumulate across keys. They must be plain
        sums. They share the shuffle, which then splits the table into consecutive ranges.
        """
        passes, derived = [measures for measures in passes if measures], dict(
            derived or {}
        )
        with_derived_df = rows.withColumns(derived)
        n_sorts = _count_sorts(passes, counted is not None)
        heavy_keys = (
            None
            if self.key is None
            else find_heavy_keys(with_derived_df, col(self.key), n_sorts)
        )
        slices = slice_heavy_groups(with_derived_df, self.key, self.order, heavy_keys)
        keys = () if self.key is None else (self.key,)
        n_rows = heavy_keys.table_rows if heavy_keys else 0
        scan = _TimelineScan(
            keys,
            self.order,
            derived,
            slices,
            counted is not None,
            n_rows,
            n_sorts,
            place,
        )

        rows = rows.withColumn(_COUNTED, lit(True) if counted is None else counted)
        state_dfs: list[DataFrame] = []
        if slices:
            rows = scan.numbered(rows)
            state_dfs = scan.openings(rows, passes, passengers)
        rows = rows.drop(*derived)

        # Pack pass-through columns: windows copy rows field by field, but a struct in one piece.
        packed_columns = [name for name in passengers if name in rows.columns]
        if packed_columns:
            scan = replace(
                scan, derived={**derived, _BUNDLE: struct(*map(column, packed_columns))}
            )
        output_columns = {
            name: column(name) for name in chain(with_derived_df.columns, *passes)
        }
        output_columns |= {
            name: col(_BUNDLE)[name].alias(name) for name in packed_columns
        }

        if table_wide:
            scan = replace(scan, parts=slice_heavy_groups(rows, None, scan.partition))
            result = scan.run(rows, state_dfs, passes).select(
                *output_columns.values(), _PART
            )
            result = scan.add_table_wide(result, table_wide, keep_order=sort)
        else:
            result = scan.run(rows, state_dfs, passes, by_range=sort).select(
                *output_columns.values()
            )
        if sort:
            return result.sortWithinPartitions(
                *map(asc_nulls_last, (*keys, *self.order))
            )
        return result


@dataclass(frozen=True)
class _TimelineScan:
    """The execution steps of one :meth:`Timeline.scan` call."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    derived: Mapping[str, Column]
    slices: Slices | None
    has_onlookers: bool
    n_rows: float
    sorts: int
    place: Column | None
    parts: Slices | None = None

    @property
    def partition(self) -> tuple[str, ...]:
        group_columns = (*self.keys, _SLICE) if self.slices else self.keys
        return (
            (_PART, *group_columns)
            if self.parts or self.place is not None
            else group_columns
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids. Only split keys need their derived sort columns before the shuffle."""
        derived_sort_columns = {
            name: when(self.slices.is_split, value)
            for name, value in self.derived.items()
            if name in self.order
        }
        sliced_df = self.slices.number(rows.withColumns(derived_sort_columns), _SLICE)
        return sliced_df.withColumn(_LEAD, lit(None).cast("bigint"))

    def openings(
        self, rows: DataFrame, passes: Sequence[Measures], passengers: Sequence[str]
    ) -> list[DataFrame]:
        """Build the state rows of each pass, first running the earlier passes on the split keys."""
        other_derived = {
            name: value
            for name, value in self.derived.items()
            if name not in self.order
        }
        split_df = rows.filter(
            self.slices.is_split & _all_not_null(self.keys)
        ).withColumns(other_derived)
        if len(passes) > 1 and passengers:
            # The data is narrow without the pass-through columns, so all passes can share one scan.
            split_df = stage(split_df.drop(*passengers), "split-keys")
        run_passes = replace(self, derived={}, place=None).run
        state_dfs: list[DataFrame] = []
        for index, measures in enumerate(passes):
            source_df = (
                run_passes(split_df, state_dfs, passes[:index], all_split=True)
                if index
                else split_df
            )
            if _get_measure_inputs(measures):
                state_dfs.append(self._opening_rows(source_df, measures))
        return state_dfs

    def run(
        self,
        rows: DataFrame,
        state_dfs: Sequence[DataFrame],
        passes: Sequence[Measures],
        *,
        all_split: bool = False,
        by_range: bool = False,
    ) -> DataFrame:
        """Shuffle the data rows together with their state rows, and apply all windows."""
        rows, partition_columns = _union_by_name([rows, *state_dfs]), self.partition
        if all_split or not self.keys:
            rows = self._by_slice(rows)
        elif self.parts:
            rows = self.parts.number(rows, _PART).repartitionById(
                len(self.parts.cuts) + 1, _PART
            )
        elif self.place is not None:
            rows = repartition_by_fraction(rows, self.n_rows, self.place, _PART)
        elif by_range:
            sort_columns = map(asc_nulls_last, partition_columns)
            rows = repartition_by_keys(
                rows, self.n_rows, *sort_columns, by_range=True, sorts=self.sorts
            )
        elif self.slices:
            rows = repartition_by_slice(
                rows, self.n_rows, self.keys, _SLICE, _TASK, self.sorts
            )
            # _TASK goes last because sorts are fastest when the first column has high cardinality.
            partition_columns = (*partition_columns, _TASK)
        else:
            rows = repartition_by_keys(
                rows, self.n_rows, *partition_columns, sorts=self.sorts
            )
        # State rows keep their existing values for the derived columns that define their scope.
        rows = rows.withColumns(
            {
                name: (
                    when(_is_data_row(), value).otherwise(col(name))
                    if name in rows.columns
                    else value
                )
                for name, value in self.derived.items()
            }
        )
        for measures in passes:
            for within, scope_measures in _group_by_scope(measures):
                rows = self._add_scope(rows, partition_columns, within, scope_measures)
        return rows.filter(_is_data_row()) if self.slices else rows

    def add_table_wide(
        self, rows: DataFrame, measures: Measures, keep_order: bool
    ) -> DataFrame:
        """Compute running sums within each partition, then add the preceding partitions' totals."""
        inputs = _get_measure_inputs(measures)
        window = Window.partitionBy(_PART).orderBy(
            *map(asc_nulls_last, self.keys + self.order)
        )
        running_sums = {
            name: F.sum(value).over(_preceding_window(window))
            for name, value, _ in inputs
        }
        rows = rows.withColumns(running_sums)
        rows = checkpoint(rows) if keep_order else stage(rows, "part-sums")
        # Safe to collect: one row per partition, and the number of partitions is capped.
        totals = rows.groupBy(_PART).agg(
            struct(*(F.sum(item.value) for item in inputs))
        )
        totals = dict(totals.collect())

        aggregates = {}
        for index, item in enumerate(inputs):
            part_ids = range(len(self.parts.cuts))
            part_totals = (
                totals[part_id][index] or 0 if part_id in totals else 0
                for part_id in part_ids
            )
            offsets = lit(",".join(map(repr, accumulate(part_totals, initial=0))))
            offsets = split(offsets, ",").cast(
                ArrayType(rows.schema[item.name].dataType)
            )
            aggregates[item.name] = offsets[col(_PART)] + zeroifnull(item.name)
        results = {
            name: measure.finish(
                *(
                    aggregates[item.name]
                    for item in _get_measure_inputs({name: measure})
                )
            )
            for name, measure in measures.items()
        }
        return rows.withColumns(results).drop(_PART, *running_sums)

    def _by_slice(self, split_df: DataFrame) -> DataFrame:
        """Repartition by slice, which spreads the split rows evenly whatever the storage layout."""
        return split_df.repartitionById(len(self.slices.cuts) + 1, _SLICE)

    def _add_scope(
        self,
        rows: DataFrame,
        partition_columns: Sequence[str],
        within: Sequence[str],
        measures: Measures,
    ) -> DataFrame:
        order = [asc_nulls_last(name) for name in self.order]
        if self.slices:
            order.insert(0, asc_nulls_last(_LEAD))
        window = Window.partitionBy(*partition_columns, *within).orderBy(*order)

        temp_columns, aggregates = {}, {}
        for name, value, measure in _get_measure_inputs(measures):
            if self.has_onlookers:
                value = when(col(_COUNTED), value)
            if self.slices:
                value = when(_is_data_row(), value).otherwise(col(_INITIAL_STATE)[name])
            agg_expr = measure.fold.in_window(value)
            if self.has_onlookers and measure.lookback:
                # Uncounted rows must not fill the lookback: they read the last counted row's state.
                counted_window = Window.partitionBy(
                    *partition_columns, *within, _COUNTED
                ).orderBy(*order)
                state = agg_expr.over(
                    counted_window.rowsBetween(1 - measure.lookback, 0)
                )
                temp_columns[name] = when(col(_COUNTED), struct(state.alias("state")))
                aggregates[name] = LAST_NON_NULL_AGGREGATOR.in_window(name).over(
                    _preceding_window(window)
                )["state"]
            else:
                aggregates[name] = agg_expr.over(
                    _preceding_window(window, measure.lookback)
                )

        has_keys = _all_not_null((*self.keys, *within))
        results = {
            name: when(
                has_keys,
                measure.finish(
                    *(aggregates[i.name] for i in _get_measure_inputs({name: measure}))
                ),
            )
            for name, measure in measures.items()
        }
        return (rows.withColumns(temp_columns) if temp_columns else rows).withColumns(
            results
        )

    def _opening_rows(self, rows: DataFrame, measures: Measures) -> DataFrame:
        """Build the state rows that summarise, for each slice, the slices before it."""
        builders = []
        for within, scope_measures in _group_by_scope(measures):
            unbounded_inputs = [
                item
                for item in _get_measure_inputs(scope_measures)
                if not item.measure.lookback
            ]
            lookback_inputs = [
                item
                for item in _get_measure_inputs(scope_measures)
                if item.measure.lookback
            ]
            if unbounded_inputs:
                builders.append(
                    partial(
                        self._opening_totals, within=within, inputs=unbounded_inputs
                    )
                )
            if lookback_inputs:
                builders.append(
                    partial(self._opening_tail, within=within, inputs=lookback_inputs)
                )

        values = rows.select(
            *self.keys,
            *sorted({name for measure in measures.values() for name in measure.within}),
            _SLICE,
            _COUNTED,
            build_sort_key(self.order).alias(_POSITION),
            *(
                when(col(_COUNTED), item.value).alias(item.name)
                for item in _get_measure_inputs(measures)
            ),
        )
        if len(builders) > 1:
            values = stage(values, "split-rows")
        return stage(
            _union_by_name([build(values) for build in builders]), "opening-rows"
        )

    def _opening_totals(
        self,
        values: DataFrame,
        within: tuple[str, ...],
        inputs: Sequence[_MeasureInput],
    ) -> DataFrame:
        """Return one row per slice and scope, aggregating each input over all preceding slices."""
        scope_columns = (*self.keys, *within)
        agg_exprs = (
            measure.fold.in_group(col(name), col(_POSITION)).alias(name)
            for name, _, measure in inputs
        )
        values = values.filter(_all_not_null(within))
        if any(item.measure.fold is LAST_NON_NULL_AGGREGATOR for item in inputs):
            # Sums need no sort, but to find latest values Spark sorts all the rows of a task.
            values = self._by_slice(values)
        per_slice_df = values.groupBy(*scope_columns, _SLICE).agg(*agg_exprs)
        # This window holds one row per slice, and the number of slices is capped.
        preceding_slices = _preceding_window(
            Window.partitionBy(*scope_columns).orderBy(_SLICE)
        )
        initial_state = struct(
            *(
                measure.fold.in_window(name).over(preceding_slices).alias(name)
                for name, _, measure in inputs
            )
        )
        max_age = lit(2**31)
        return per_slice_df.select(
            *scope_columns,
            _SLICE,
            _lead(within, max_age),
            initial_state.alias(_INITIAL_STATE),
        )

    def _opening_tail(
        self,
        values: DataFrame,
        within: tuple[str, ...],
        inputs: Sequence[_MeasureInput],
    ) -> DataFrame:
        """Return, for each slice and scope, copies of the last counted rows before the slice."""
        scope_columns = (*self.keys, *within)
        max_lookback = max(item.measure.lookback for item in inputs)
        newest_first = Window.partitionBy(*scope_columns, _SLICE).orderBy(
            desc(_COUNTED), desc(_POSITION)
        )
        entry = struct("_age", struct(*(item.name for item in inputs)).alias("inputs"))
        # Repartition first, or Spark would sort all the rows that each task reads from storage.
        tails_df = (
            self._by_slice(values.filter(_all_not_null(within)))
            .withColumn("_age", row_number().over(newest_first))
            .filter(col("_age") <= max_lookback)
            .groupBy(*scope_columns, _SLICE)
            .agg(
                sort_array(collect_list(when(col(_COUNTED), entry)), False).alias(
                    "_tail"
                )
            )
            .withColumn("_filled", size("_tail") > 0)
        )
        # Extend a short tail from earlier slices; each non-empty slice supplies at least one row.
        non_empty_window = (
            Window.partitionBy(*scope_columns, "_filled")
            .orderBy(_SLICE)
            .rowsBetween(1 - max_lookback, 0)
        )
        merged_tails = flatten(collect_list(col("_tail.inputs")).over(non_empty_window))
        previous_tail = LAST_NON_NULL_AGGREGATOR.in_window("_tail").over(
            _preceding_window(Window.partitionBy(*scope_columns).orderBy(_SLICE))
        )
        return (
            tails_df.withColumn(
                "_tail",
                when(col("_filled"), F.slice(reverse(merged_tails), 1, max_lookback)),
            )
            .withColumn("_tail", previous_tail)
            .select(
                *scope_columns,
                _SLICE,
                posexplode("_tail").alias("_age", _INITIAL_STATE),
            )
            .select(
                *scope_columns,
                _SLICE,
                _lead(within, col("_age")),
                _INITIAL_STATE,
                lit(True).alias(_COUNTED),
            )
        )
