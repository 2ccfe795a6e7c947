"""Career history storage that lets each micro-batch read only the dogs and dates it affects.

Careers are stored in tables rather than streaming state, which would require all rows for a dog to
fit in a single task.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from trackform.operators import history
from trackform.operators.form import CAREER_TIMELINE, Feature
from trackform.operators.resumable_form import (
    CARRIED_STATE_COLUMN,
    STATE_KEY,
    compute_incremental_form,
    supports_incremental,
    compute_uncounted_form,
)
from trackform.operators.skew import (
    repartition_by_keys,
    repartition_by_fraction,
    salted_join,
    build_sort_key,
)
from trackform.operators.updates import recompute_form_for_new_results
from trackform.schemas import CLEANED_SCHEMA, DOG_COLUMN
from trackform.settings import ProcessSettings
from trackform.sources.clustering import Clustering
from trackform.sources.keyed_table import KeyedTable
from trackform.sources.storage import stage

# Reading a career of up to this many races costs no more than reading its aggregate state.
_LONG_CAREER_THRESHOLD = 256
_MAX_LONG_CAREERS = 1_000


def _has_long_career(raw_df: DataFrame) -> Column:
    """Flag rows with a null dog name or a career long enough to store state on the initial load.

    This is only an optimization and does not affect form values.
    """
    counts_df = (
        raw_df.select(DOG_COLUMN)
        .dropna()
        .groupBy(DOG_COLUMN)
        .count()
        .filter(col("count") > _LONG_CAREER_THRESHOLD)
    )
    longest_careers = counts_df.orderBy(desc("count"), DOG_COLUMN).take(
        _MAX_LONG_CAREERS
    )
    return col(DOG_COLUMN).isNull() | col(DOG_COLUMN).isin(
        [name for name, _ in longest_careers]
    )


class CareerStore:
    """Processed results at ``path``, clustered by dog and date, plus each dog's aggregate state.

    Form is computed incrementally from that state, so races before the current batch are not read.
    A short career starts without state and is read in full until a later result creates it.
    Lookback and preferred-distance features need the individual races, so with those enabled the
    full career of each affected dog is read.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: ProcessSettings
    ) -> None:
        clustering = Clustering(DOG_COLUMN, "clean_date", starts_grouped=True)
        self.results = KeyedTable(spark, path, "entry_id", clustering)
        self._totals = KeyedTable(
            spark, f"{path}.totals", STATE_KEY, Clustering(DOG_COLUMN)
        )
        self._settings = settings

    def add(self, raw_df: DataFrame, tag: str) -> DataFrame:
        """Process raw results and return the new and updated rows to upsert under ``tag``.

        The aggregate state is written first. If the job fails before the upsert, retrying with the
        same results and tag is idempotent and returns the same rows.
        """
        valid_df = history.get_valid_results(raw_df, self._settings)
        form = self._resumable_form(valid_df)
        is_initial_load = not self.results.exists()
        cluster_key = self.results.clustering.place
        if form is None and is_initial_load:
            processed_df = history.process_results(raw_df, self._settings)
            return repartition_by_keys(
                processed_df,
                raw_df.count(),
                cluster_key,
                *CAREER_TIMELINE.order,
                by_range=True,
            )
        if form is None:
            return recompute_form_for_new_results(
                self._whole_careers(raw_df), raw_df, self._settings
            )

        if is_initial_load:
            is_long_career = _has_long_career(raw_df)
            form_df, state_df = compute_incremental_form(
                valid_df.filter(is_long_career), None, form, CAREER_TIMELINE
            )
            short_careers_df = history.process_results(
                raw_df.filter(~is_long_career), self._settings, place=cluster_key
            )
            form_df = form_df.unionByName(short_careers_df, allowMissingColumns=True)
        else:
            form_df, state_df = compute_incremental_form(
                *self._with_stored(valid_df, tag), form, CAREER_TIMELINE
            )
        if self._totals.last_tag() != tag:
            (self._totals.replace if is_initial_load else self._totals.upsert)(
                state_df, tag
            )
        return history.reorder_columns(form_df, valid_df.columns)

    def store_for_cards(self, raw_df: DataFrame) -> None:
        """Store only what :meth:`prepare` needs from raw results, omitting raw text and form."""
        valid_df = history.get_valid_results(raw_df, self._settings).filter(
            col(DOG_COLUMN).isNotNull()
        )
        runs_df = valid_df.select(
            "entry_id",
            DOG_COLUMN,
            *(name for name in CLEANED_SCHEMA if name in valid_df.columns),
        )
        form = self._resumable_form(runs_df)
        is_long_career = _has_long_career(raw_df)
        if form is None:
            long_careers_df = runs_df.filter(is_long_career).repartitionByRange(
                DOG_COLUMN, *CAREER_TIMELINE.order
            )
        else:
            long_careers_df, state_df = compute_incremental_form(
                stage(runs_df.filter(is_long_career), "long"),
                None,
                form,
                CAREER_TIMELINE,
            )
            long_careers_df = long_careers_df.drop(*form.names)
            self._totals.replace(state_df)
        cluster_key = self.results.clustering.place
        short_careers_df = repartition_by_fraction(
            runs_df.filter(~is_long_career), raw_df.count(), cluster_key, "_range"
        ).drop("_range")
        self.results.replace(
            long_careers_df.unionByName(short_careers_df, allowMissingColumns=True)
        )

    def prepare(self, cards_df: DataFrame) -> DataFrame:
        """Clean raw race cards and add form features computed from the stored results."""
        runners_df = history.declared_runners(cards_df, self._settings)
        stored_df = self.results.read()
        form = self._resumable_form(stored_df)
        if form is None:
            settings = replace(self._settings, cleaned=())
            return history.prepare_cards(
                self._whole_careers(cards_df), cards_df, settings
            )
        history_df = stored_df.select(
            "entry_id", *(name for name in CLEANED_SCHEMA if name in stored_df.columns)
        )
        runners_df = runners_df.unionByName(
            history_df.filter(lit(False)), allowMissingColumns=True
        )
        combined_df, state_df = self._with_stored(runners_df)
        is_result = col("card_id").isNull()
        return compute_uncounted_form(
            combined_df, state_df, form, history.CAREER_TIMELINE_WITH_CARDS, is_result
        )

    def _resumable_form(self, cleaned_df: DataFrame) -> Feature | None:
        form = Feature.combine(history.resolve_features(cleaned_df, self._settings))
        return (
            form
            if supports_incremental(form) and not self._settings.preferred_distance
            else None
        )

    def _whole_careers(self, df: DataFrame) -> DataFrame:
        return stage(self.results.lookup(df.select(DOG_COLUMN).dropna()), "stored")

    def _with_stored(
        self, new_df: DataFrame, tag: str = ""
    ) -> tuple[DataFrame, DataFrame]:
        """Union ``new_df`` with the stored rows that follow each dog's earliest new row.

        Returns the combined rows and those dogs' aggregate state. For a dog without state, all its
        stored rows are included, and none of them has carried state.
        """
        named_df = new_df.filter(col(DOG_COLUMN).isNotNull())
        sort_key = build_sort_key(CAREER_TIMELINE.order)
        start_keys_df = named_df.groupBy(DOG_COLUMN).agg(F.min(sort_key).alias("_from"))
        dogs_df = named_df.groupBy(DOG_COLUMN).agg(
            F.min("clean_date").alias("clean_date")
        )
        state_df = stage(
            self._totals.before(tag).lookup(dogs_df).join(dogs_df, DOG_COLUMN, "semi"),
            "closings",
        )
        with_state_df, without_state_df = (
            dogs_df.join(state_df, DOG_COLUMN, how) for how in ("semi", "anti")
        )
        candidates_df = self.results.lookup(
            with_state_df, without_state_df.select(DOG_COLUMN)
        )
        affected_df = salted_join(
            candidates_df, start_keys_df, [DOG_COLUMN], "inner", row_key=["entry_id"]
        )
        affected_df = affected_df.filter(
            (sort_key > col("_from")) | col(CARRIED_STATE_COLUMN).isNull()
        )
        affected_df = affected_df.select(
            *(name for name in new_df.columns if name in candidates_df.columns),
            CARRIED_STATE_COLUMN,
        )
        return (
            stage(new_df.unionByName(affected_df, allowMissingColumns=True), "touched"),
            state_df,
        )
