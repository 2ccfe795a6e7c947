"""Compute each dog's preferred distance, over its full history or as of each race date.

A *placed* run has both a finishing position and a date. A distance *qualifies* once the dog has
``min_races`` placed runs at it. The qualifying distance with the lowest average position is
preferred, with ties going to the shorter one. A dog with no qualifying distance falls back to the
distance of its first placed run, with its statistics across all distances.

Rows are first aggregated by dog, date and distance. The remaining work per dog is therefore
bounded by the number of dates and distances, however many input rows share its name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    first,
    lead,
    min_by,
    nvl2,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from trackform.operators.measures import latest_known
from trackform.operators.skew import (
    HeavyKeys,
    repartition_by_keys,
    find_heavy_keys,
    prune_to_keys,
    salted_join,
)
from trackform.operators.timeline import Timeline
from trackform.schemas import DOG_COLUMN

INPUT_COLUMNS = ("clean_date", "clean_position", "clean_distance")
PREFERENCE_COLUMNS = (
    "clean_distance_preferred",
    "avg_position_preferred",
    "win_rate_preferred",
)

_TOTAL_COLUMNS = ("n_placed", "n_credited", "place_sum", "wins")


def _has_position_and_date() -> Column:
    return col("clean_position").isNotNull() & col("clean_date").isNotNull()


def _totals(credited: str = "clean_position") -> list[Column]:
    """Build the aggregates over placed runs, reading each position from the ``credited`` column."""
    position = when(_has_position_and_date(), col(credited))
    return [
        count_if(_has_position_and_date()).alias("n_placed"),
        count(position).alias("n_credited"),
        F.sum(position).alias("place_sum"),
        count_if(position == 1).alias("wins"),
    ]


def _avg_position() -> Column:
    return try_divide("place_sum", "n_credited")


def _win_rate() -> Column:
    return try_divide("wins", "n_placed")


def _preference_candidate(distance: Column) -> Column:
    """Build a candidate struct from the row's totals, ordered so that the best candidate sorts first."""
    return struct(
        _avg_position().alias("avg_position_preferred"),
        distance.alias("clean_distance_preferred"),
        _win_rate().alias("win_rate_preferred"),
    )


def _eligible_candidate(min_races: int) -> Column:
    distance = col("clean_distance")
    return when(
        distance.isNotNull() & (col("n_credited") >= min_races),
        _preference_candidate(distance),
    )


def _select_summary_columns(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Derive the summary columns from the overall totals, ``first_distance`` and ``best``."""
    preference = coalesce("best", _preference_candidate(col("first_distance")))
    return totals_df.select(
        *keys,
        zeroifnull("n_placed").alias("n_placed"),
        "first_distance",
        _avg_position().alias("avg_position"),
        _win_rate().alias("win_rate"),
        col("best").isNotNull().alias("is_qualified"),
        *(preference[name].alias(name) for name in PREFERENCE_COLUMNS),
    )


def _career_totals(cleaned_df: DataFrame) -> DataFrame:
    first_run = F.min(when(_has_position_and_date(), struct("clean_date", "entry_id")))
    return (
        cleaned_df.filter(col(DOG_COLUMN).isNotNull())
        .groupBy(DOG_COLUMN, "clean_distance")
        .agg(*_totals(), first_run.alias("first_run"))
        .filter(col("n_placed") > 0)
    )


def compute_distance_stats(cleaned_df: DataFrame, min_races: int = 3) -> DataFrame:
    """Return each dog's statistics at every qualifying distance, over its full history."""
    return (
        _career_totals(cleaned_df)
        .filter(_eligible_candidate(min_races).isNotNull())
        .select(
            DOG_COLUMN,
            "clean_distance",
            col("n_placed").alias("total_races"),
            _avg_position().alias("avg_position"),
            _win_rate().alias("win_rate"),
        )
    )


def compute_career_summary(cleaned_df: DataFrame, min_races: int = 3) -> DataFrame:
    """Return the overall statistics and preferred distance of each dog that has a placed run."""
    first_run_with_distance = when(col("clean_distance").isNotNull(), col("first_run"))
    totals_df = (
        _career_totals(cleaned_df)
        .groupBy(DOG_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            min_by("clean_distance", first_run_with_distance).alias("first_distance"),
            F.min(_eligible_candidate(min_races)).alias("best"),
        )
    )
    return _select_summary_columns(totals_df, DOG_COLUMN)


def _aggregate_by_day(
    cleaned_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Compute ``n_runs`` and ``aggregates`` by dog, date and ``keys``, dropping null dogs and dates."""
    # Drop null dates after the aggregation: filtering before it would parse every date twice.
    return (
        cleaned_df.filter(col(DOG_COLUMN).isNotNull())
        .groupBy(DOG_COLUMN, "clean_date", *keys)
        .agg(count("clean_date").alias("n_runs"), *aggregates)
        .filter(col("n_runs") > 0)
    )


def _prior_days_window() -> WindowSpec:
    return (
        Window.partitionBy(DOG_COLUMN)
        .orderBy("clean_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_prior_day_stats(cleaned_df: DataFrame) -> DataFrame:
    """Return the run count per dog and race date, with statistics for placed runs on earlier dates."""
    prior_days_window = _prior_days_window()
    placed_date = when(col("n_placed") > 0, col("clean_date"))
    return (
        _aggregate_by_day(cleaned_df, [], _totals())
        .withColumns(
            {
                "last_placed_date": F.max(placed_date).over(prior_days_window),
                **{
                    name: F.sum(name).over(prior_days_window) for name in _TOTAL_COLUMNS
                },
            }
        )
        .select(
            DOG_COLUMN,
            "clean_date",
            "n_runs",
            zeroifnull("n_placed").alias("n_placed"),
            _avg_position().alias("avg_position"),
            _win_rate().alias("win_rate"),
            "last_placed_date",
        )
    )


def _daily_totals(
    cleaned_df: DataFrame, row_key: Sequence[str], credited: str, heavy: HeavyKeys
) -> DataFrame:
    """Compute totals and ``first_key`` by dog, date and distance, in bounded partitions keyed by dog.

    Most dogs run once a day, so pre-aggregating them before the shuffle would only use up memory
    in the map tasks. Only heavy keys are aggregated both before and after the shuffle.
    """
    # A scalar key lets Spark use hash aggregation; a struct would force sort-based aggregation.
    first_key = col(row_key[0]) if len(row_key) == 1 else struct(*row_key)
    position = when(_has_position_and_date(), col(credited))
    runs_df = cleaned_df.filter(col(DOG_COLUMN).isNotNull()).select(
        DOG_COLUMN,
        "clean_date",
        "clean_distance",
        _has_position_and_date().cast("int").alias("n_placed"),
        position.isNotNull().cast("int").alias("n_credited"),
        position.alias("place_sum"),
        position.eqNullSafe(1).cast("int").alias("wins"),
        when(
            _has_position_and_date() & col("clean_distance").isNotNull(), first_key
        ).alias("first_key"),
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
        first_run = F.min("first_key").alias("first_key")
        return _aggregate_by_day(df, ["clean_distance"], [*totals, first_run]).drop(
            "n_runs"
        )

    if heavy.rows:
        is_heavy = heavy.include(col(DOG_COLUMN))
        runs_df = runs_df.filter(~is_heavy).unionByName(
            aggregate_totals(runs_df.filter(is_heavy))
        )
    return aggregate_totals(repartition_by_keys(runs_df, heavy.table_rows, DOG_COLUMN))


def compute_daily_summary(
    cleaned_df: DataFrame,
    min_races: int = 3,
    *,
    row_key: Sequence[str] = ("entry_id",),
    credited: str = "clean_position",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Like :func:`compute_career_summary`, but per dog and race date, using strictly earlier dates.

    Partitions are sized from ``heavy``, the heavy dog keys of ``cleaned_df``. Pass it to skip
    detecting them.
    """
    daily_df = (
        _daily_totals(
            cleaned_df,
            row_key,
            credited,
            heavy or find_heavy_keys(cleaned_df, col(DOG_COLUMN)),
        )
        .withColumn("own", struct("clean_date", "first_key", *_TOTAL_COLUMNS))
        .withColumn(
            "days_left",
            dense_rank().over(
                Window.partitionBy(DOG_COLUMN).orderBy(desc("clean_date"))
            ),
        )
    )

    # A qualifying record is valid from the dog's next race day through its next run at that distance.
    distance_window = Window.partitionBy(DOG_COLUMN, "clean_distance").orderBy(
        "clean_date"
    )
    cumulative_window = distance_window.rowsBetween(Window.unboundedPreceding, 0)
    days_left = col("days_left")
    valid_until = col("until")
    exploded_df = (
        daily_df.withColumns(
            {
                "until": lead(days_left, default=1).over(distance_window),
                **{
                    name: F.sum(name).over(cumulative_window) for name in _TOTAL_COLUMNS
                },
            }
        )
        .withColumn("record", _eligible_candidate(min_races))
        .withColumn(
            "day", explode(sequence(days_left, nvl2("record", valid_until, days_left)))
        )
    )

    same_day_totals = when(col("day") == days_left, col("own"))
    race_days_df = exploded_df.groupBy(DOG_COLUMN, "day").agg(
        F.max(same_day_totals["clean_date"]).alias("clean_date"),
        *(F.sum(same_day_totals[name]).alias(name) for name in _TOTAL_COLUMNS),
        min_by("clean_distance", same_day_totals["first_key"]).alias("first_distance"),
        F.min(when(col("day") < days_left, col("record"))).alias("best"),
    )
    prior_days_window = _prior_days_window()
    totals_df = race_days_df.withColumns(
        {
            "first_distance": first("first_distance", ignorenulls=True).over(
                prior_days_window
            ),
            **{name: F.sum(name).over(prior_days_window) for name in _TOTAL_COLUMNS},
        }
    )
    return _select_summary_columns(totals_df, DOG_COLUMN, "clean_date")


def add_preferred_distance(
    df: DataFrame,
    history_df: DataFrame | None = None,
    *,
    min_races: int = 3,
    row_key: Sequence[str] = ("entry_id",),
    legacy: bool = False,
) -> DataFrame:
    """Add the preference columns as of each row's date, and ``is_preferred_distance`` (1 or 0).

    ``df`` holds either cleaned results, which serve as their own history, or cleaned race cards
    with a separate ``history_df``. Same-day history is ordered by ``row_key``. In ``legacy`` mode,
    each position is attributed to the dog's next placed run, and therefore to that run's distance.
    """
    results_df = df if history_df is None else prune_to_keys(history_df, df, DOG_COLUMN)
    runs_df = results_df.select(DOG_COLUMN, *row_key, *INPUT_COLUMNS)
    credited = "clean_position"
    dogs_df = runs_df.select(DOG_COLUMN)
    if legacy:
        credited = "previous_place"
        lag_measures = {credited: latest_known(col("clean_position"))}
        runs_df = Timeline(DOG_COLUMN, ("clean_date", *row_key)).scan(
            runs_df, lag_measures
        )
    if history_df is not None:
        runs_df = runs_df.unionByName(
            df.select(DOG_COLUMN, "clean_date"), allowMissingColumns=True
        )
        dogs_df = dogs_df.union(df.select(DOG_COLUMN))
    heavy = find_heavy_keys(dogs_df, col(DOG_COLUMN))
    summary_df = compute_daily_summary(
        runs_df, min_races, row_key=row_key, credited=credited, heavy=heavy
    )

    join_keys = [DOG_COLUMN, "clean_date"]
    id_cols = [name for name in ("card_id", *row_key) if name in df.columns]
    preferences_df = summary_df.select(*join_keys, *PREFERENCE_COLUMNS)
    joined_df = salted_join(
        df, preferences_df, join_keys, "left", row_key=id_cols, sized=True
    )
    is_preferred = col("clean_distance") == col("clean_distance_preferred")
    return joined_df.withColumn(
        "is_preferred_distance", when(is_preferred, 1).otherwise(0)
    )
