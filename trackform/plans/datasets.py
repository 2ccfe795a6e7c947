"""Jobs to export, load, validate and impute training datasets."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackform import schemas
from trackform.errors import InputError, require_columns
from trackform.functions.identifiers import RACE_KEY_COLUMNS, identifiers
from trackform.operators import dataset
from trackform.plans.outcome import JobResult, write_job_report
from trackform.settings import LabelSettings, TrainSettings
from trackform.sources import storage
from trackform.sources.tables import (
    locate_table,
    read_aligned,
    read_table,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

_KEY_SCHEMA = {"entry_id": "bigint"}
_IDENTIFIER_COLUMNS = ("entry_id", "unique_id", "race_id")


@dataclass(frozen=True)
class DatasetFolder:
    """Reads a folder's ``features``, ``target`` and ``identifiers`` tables, in either file format.

    ``prefix`` is for folders that hold several datasets, as in ``archive_features.parquet``.
    Tables without ``entry_id`` are aligned by row position and must have equal row counts.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""

    def path(self, *names: str) -> str:
        return locate_table(
            self.spark, self.folder, *(self.prefix + name for name in names)
        )

    def _beside_features(self, *names: str) -> list[DataFrame]:
        sources = [
            (self.path("features"), _KEY_SCHEMA),
            (self.path(*names), schemas.TARGETS_SCHEMA),
        ]
        return read_aligned(self.spark, sources)

    @cached_property
    def _features_and_targets(self) -> list[DataFrame]:
        return self._beside_features("target", "targets")

    def features(self) -> DataFrame:
        return self._features_and_targets[0]

    def targets(self) -> DataFrame:
        return self._features_and_targets[1]

    def identifiers(self) -> DataFrame:
        return self._beside_features("identifiers")[1]

    def labelled(
        self,
        feature_names: Sequence[str] = schemas.FEATURE_COLUMNS,
        label: LabelSettings = LabelSettings(),
    ) -> DataFrame:
        return dataset.build_labelled_rows(
            self.features(), self.targets(), feature_names, label
        )


def export_dataset(
    spark: SparkSession,
    history: str,
    output: str,
    target: str | None = None,
    settings: TrainSettings = TrainSettings(),
    file_format: str = "parquet",
) -> JobResult:
    """Split a processed history into ``features``, ``target`` and ``identifiers``.

    ``settings`` supplies the approved features and, unless ``target`` is given, the target column.
    Missing and non-numeric features are excluded with a warning, which shows the first five values
    of the non-numeric ones. The rest are listed in ``kept_features.yaml``. Every table contains
    every ``entry_id``.
    """
    target = target or settings.label.column
    history_df = read_table(spark, history, schemas.HISTORY, numbered=True)
    require_columns(
        history_df,
        [target, "clean_position", schemas.DOG_COLUMN, *RACE_KEY_COLUMNS],
        "the history",
    )
    statuses = dataset.get_feature_statuses(history_df, settings.features)
    selected_features = [
        name for name, status in statuses.items() if status == dataset.KEPT
    ]
    excluded_features = {
        name: status
        for name, status in statuses.items()
        if name not in selected_features
    }
    examples = {}
    if excluded_features:
        examples_df = dataset.screen_features(history_df, excluded_features).select(
            "feature", "examples"
        )
        examples = dict(sorted(examples_df.dropna().collect()))
        log.warning(
            "Approved features left out of the export: %s; values: %s",
            excluded_features,
            examples,
        )

    target_columns = list(
        dict.fromkeys([*_IDENTIFIER_COLUMNS, "clean_position", target])
    )
    export_df = history_df.withColumns(identifiers()).select(
        *target_columns,
        *(
            col(name).cast("double")
            for name in selected_features
            if name not in target_columns
        ),
    )
    table_columns = {
        "features": ["entry_id", *selected_features],
        "target": target_columns,
        "identifiers": list(_IDENTIFIER_COLUMNS),
    }
    write_tables(
        {name: export_df.select(columns) for name, columns in table_columns.items()},
        output,
        file_format,
    )
    storage.write_text(
        spark, f"{output}/kept_features.yaml", yaml.safe_dump(selected_features)
    )
    return write_job_report(
        "export",
        output,
        export_df,
        features=selected_features,
        left_out=excluded_features,
        examples=examples,
    )


def import_dataset(
    spark: SparkSession, features: str, targets: str, identifier_table: str, output: str
) -> JobResult:
    """Import a dataset whose three tables have no join key, aligning their rows by position.

    A table may span several files, which are read in name order. Mismatched row counts fail before
    anything is written. ``features``, ``target`` and ``identifiers`` get the 1-based row position
    as ``entry_id``.
    """
    sources = [
        (features, {}),
        (targets, schemas.TARGETS_SCHEMA),
        (identifier_table, schemas.TARGETS_SCHEMA),
    ]
    features_df, targets_df, identifiers_df = (
        df.select((col("_position") + 1).alias("entry_id"), "*").drop("_position")
        for df in map(_without_key, read_aligned(spark, sources, "_position"))
    )
    require_columns(identifiers_df, _IDENTIFIER_COLUMNS, identifier_table)
    features_df = dataset.select_features(features_df, features_df.columns[1:]).replace(
        float("nan"), None
    )
    tables = {
        "identifiers": identifiers_df,
        "target": targets_df,
        "features": features_df,
    }
    joined_df, *other_dfs = write_tables(tables, output)
    n_rows = joined_df.count()
    for df in other_dfs:
        joined_df = joined_df.join(df.drop(*joined_df.columns[1:]), "entry_id")
    return write_job_report("import", output, joined_df, rows=n_rows)


def _without_key(rows: DataFrame) -> DataFrame:
    if "entry_id" in rows.columns:
        raise InputError(
            "A table that has an entry_id needs no import; use it as it is"
        )
    return rows


def check_dataset(
    data: DatasetFolder, settings: TrainSettings = TrainSettings(), strict: bool = False
) -> JobResult:
    """Summarise a dataset. A ``strict`` run fails if it has no samples or has unmatched entries."""
    summary_df = dataset.summarise_dataset(
        data.features(), data.targets(), settings.features, settings.label
    )
    summary_df = storage.stage(summary_df, "summary")
    report = summary_df.first().asDict()
    if strict and not report["is_valid"]:
        raise InputError(f"The data set is not fit for training: {report}")
    return JobResult(summary_df, report)


def fit_medians(
    data: DatasetFolder, output: str, settings: TrainSettings = TrainSettings()
) -> JobResult:
    """Write each feature's exact median to ``medians`` and the imputed rows to ``filled``."""
    labelled_df = storage.stage(
        data.labelled(settings.features, settings.label), "labelled"
    )
    medians_df = write_table(
        dataset.exact_medians(labelled_df, settings.features), output, "medians"
    )
    fill_values = dataset.collect_fill_values(medians_df)
    imputed_df = write_table(
        dataset.impute_missing(labelled_df, fill_values), output, "filled"
    )
    dataset.require_no_missing(imputed_df, settings.features)
    return write_job_report("fit_medians", output, medians_df, medians=fill_values)
