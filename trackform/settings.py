"""Job settings and YAML config loading. Settings omitted from a file use their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

import yaml

from trackform.errors import InputError
from trackform.schemas import CLEANED_SCHEMA, FEATURE_COLUMNS

# Maps each config key under ``columns`` to its raw field name.
_COLUMN_ROLES = {
    "greyhound": "greyhound",
    "position": "pos",
    "grade": "grade",
    "date": "race_date",
    "weight": "wt",
    "race_name": "race_name",
    "est_time": "est_time",
    "going": "going",
}
# Maps each config key under ``hyperparameters`` to the tree setting whose range it defines.
_HYPERPARAMETERS = {
    "n_estimators": "n_trees",
    "max_depth": "max_depth",
    "learning_rate": "learning_rate",
    "subsample": "row_share",
    "colsample_bytree": "feature_share",
    "min_child_weight": "min_leaf_rows",
}
INTEGER_TREE_SETTINGS = ("n_trees", "max_depth", "min_leaf_rows")

BY_ROW = "random"
BY_RACE = "random_races"
BY_DATE = "chronological"
INFER = "infer"


def _read_yaml(path: str | None) -> Mapping[str, Any]:
    if path is None:
        return {}
    try:
        return dict(yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {})
    except (OSError, TypeError, ValueError, yaml.YAMLError) as error:
        raise InputError(f"Cannot read the settings in {path}: {error}") from error


def _extract_settings(section: Mapping[str, Any] | None, **keys: str) -> dict[str, Any]:
    """Return ``{setting: section[key]}`` for each ``setting=key`` whose key is in ``section``."""
    return {
        setting: section[key] for setting, key in keys.items() if key in (section or {})
    }


@dataclass(frozen=True)
class FeatureGroupConfig:
    """Whether a feature group is enabled, and its lookback window in races (None: unbounded)."""

    enabled: bool = True
    lookback: int | None = None

    def __post_init__(self) -> None:
        if self.lookback is not None and (
            type(self.lookback) is not int or self.lookback < 1
        ):
            raise InputError(
                f"A lookback is a positive number of races, not {self.lookback!r}"
            )

    @classmethod
    def parse(cls, section: Mapping[str, Any] | bool) -> Self:
        if isinstance(section, bool):
            return cls(section)
        return cls(section.get("enabled", True), section.get("lookback") or None)


@dataclass(frozen=True)
class DateSettings:
    """Date parsing settings: the default formats, a list of formats tried in order, or ``"infer"``.

    Inference determines the day/month order for each value of the ``source`` column.
    Two-digit years resolve to the 100-year window starting at ``first_year``.
    """

    layouts: tuple[str, ...] | str = ()
    source: str | None = None
    first_year: int = 1970

    def __post_init__(self) -> None:
        if isinstance(self.layouts, str) and not self.is_inferred:
            raise InputError(
                f"Date layouts are a list or {INFER}, not {self.layouts!r}"
            )

    @property
    def is_inferred(self) -> bool:
        return self.layouts == INFER

    @classmethod
    def parse(cls, config: Mapping[str, Any], prefix: str = "") -> Self:
        layouts = config.get(f"{prefix}date_layouts") or ()
        return cls(
            layouts if isinstance(layouts, str) else tuple(layouts),
            **_extract_settings(
                config, source=f"{prefix}date_source", first_year="first_year"
            ),
        )


@dataclass(frozen=True)
class ProcessSettings:
    """How raw results become a processed history; ``conf/processing.yaml`` explains each one."""

    cleaned: tuple[str, ...] = tuple(CLEANED_SCHEMA)
    race_count: bool = True
    dog_grade_count: bool = True
    race_grade_count: bool = True
    win_rate: FeatureGroupConfig = FeatureGroupConfig()
    average_position: FeatureGroupConfig = FeatureGroupConfig()
    weight: FeatureGroupConfig = FeatureGroupConfig()
    distance: FeatureGroupConfig = FeatureGroupConfig()
    distance_record: bool = False
    preferred_distance: bool = False
    min_races: int = 3
    timed_only: bool = False
    skip_empty_features: bool = False
    legacy_arithmetic: bool = False
    strict: bool = False
    dates: DateSettings = DateSettings()
    card_dates: DateSettings = DateSettings()
    encoding: str = "latin-1"
    card_encoding: str = "latin-1"
    columns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None) -> Self:
        config = _read_yaml(path)
        steps = config.get("cleaning_steps") or {}
        features = config.get("feature_engineering") or {}
        cleaning_flags = {
            "clean_going": steps.get("clean_distance", True),
            "race_number": steps.get("clean_race_name", True),
            "race_grade": steps.get("clean_race_name", True),
            **steps,
        }
        feature_groups = _extract_settings(
            features,
            win_rate="win_rate",
            average_position="average_position",
            weight="weight_analysis",
            distance="distance_analysis",
        )
        return cls(
            cleaned=tuple(
                name for name in CLEANED_SCHEMA if cleaning_flags.get(name, True)
            ),
            dates=DateSettings.parse(config),
            card_dates=DateSettings.parse(config, "card_"),
            columns={
                _COLUMN_ROLES.get(role, role): name
                for role, name in (config.get("columns") or {}).items()
            },
            **{
                group: FeatureGroupConfig.parse(section)
                for group, section in feature_groups.items()
            },
            **_extract_settings(
                features,
                race_count="previous_race_count",
                dog_grade_count="previous_same_dog_grade_count",
                race_grade_count="previous_same_race_grade_count",
                distance_record="distance_performance",
                preferred_distance="preferred_distance",
            ),
            **_extract_settings(
                _as_section(feature_groups.get("distance")), min_races="min_races"
            ),
            **_extract_settings(
                config,
                timed_only="remove_invalid_positions",
                skip_empty_features="skip_empty_features",
                legacy_arithmetic="legacy_arithmetic",
                strict="strict",
                encoding="encoding",
                card_encoding="card_encoding",
            ),
        )


def _as_section(value: Any) -> Mapping[str, Any]:
    return value if isinstance(value, Mapping) else {}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree model."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    max_bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive ranges from which hyperparameter search samples :class:`TreeSettings`."""

    n_trees: tuple[int, int] = (100, 999)
    max_depth: tuple[int, int] = (3, 9)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    row_share: tuple[float, float] = (0.5, 1.0)
    feature_share: tuple[float, float] = (0.5, 1.0)
    min_leaf_rows: tuple[int, int] = (1, 6)

    def __post_init__(self) -> None:
        for name, (low, high) in vars(self).items():
            if not 0 < low <= high:
                raise InputError(
                    f"The range of {name} is empty or not positive: {low} to {high}"
                )

    @classmethod
    def parse(cls, section: Mapping[str, Any]) -> Self:
        """Parse ranges from a config section, where ``max`` is exclusive for integer ranges."""
        ranges = {}
        for key, bounds in section.items():
            if key not in _HYPERPARAMETERS:
                raise InputError(f"Unknown hyperparameter {key!r}")
            name = _HYPERPARAMETERS[key]
            ranges[name] = (
                bounds["min"],
                bounds["max"] - (name in INTEGER_TREE_SETTINGS),
            )
        return cls(**ranges)


@dataclass(frozen=True)
class LabelSettings:
    """The label column and the fill value for missing labels (None: drop the row)."""

    column: str = "est_time"
    missing_marker: str = "-"
    fill_value: float | None = None

    @classmethod
    def parse(cls, section: Mapping[str, Any]) -> Self:
        strategy = section.get("missing_strategy", "drop")
        if strategy not in ("drop", "fill"):
            raise InputError(f"Unknown missing_strategy {strategy!r}; use drop or fill")
        if strategy == "fill" and section.get("fill_value") is None:
            raise InputError("missing_strategy fill needs a fill_value")
        return cls(
            column=section.get("column", cls.column),
            missing_marker=str(section.get("missing_value", cls.missing_marker)),
            fill_value=float(section["fill_value"]) if strategy == "fill" else None,
        )


@dataclass(frozen=True)
class TrainSettings:
    """How a model is trained; ``conf/training.yaml`` explains each setting."""

    features: tuple[str, ...] = FEATURE_COLUMNS
    label: LabelSettings = LabelSettings()
    space: SearchSpace = SearchSpace()
    n_candidates: int = 100
    max_bins: int = TreeSettings.max_bins
    parallel_fits: int = 4
    fold_strategy: str = BY_RACE
    n_folds: int = 5
    holdout_strategy: str = BY_ROW
    test_share: float = 0.2
    seed: int = 42
    exact_medians: bool = True

    def __post_init__(self) -> None:
        if not self.features:
            raise InputError("The feature list is empty")
        if len(set(self.features)) < len(self.features):
            raise InputError("The feature list names a feature twice")
        for strategy in (self.fold_strategy, self.holdout_strategy):
            if strategy not in (BY_ROW, BY_RACE, BY_DATE):
                raise InputError(
                    f"Unknown strategy {strategy!r}; use {BY_ROW}, {BY_RACE} or {BY_DATE}"
                )
        if self.n_folds < 2 or self.n_candidates < 1 or not 0 < self.test_share < 1:
            raise InputError(
                "Training needs two folds, a candidate and a test share in (0, 1)"
            )

    @classmethod
    def load(cls, path: str | None) -> Self:
        config = _read_yaml(path)
        return cls(
            features=tuple(config.get("features", FEATURE_COLUMNS) or ()),
            label=LabelSettings.parse(config.get("target") or {}),
            space=SearchSpace.parse(config.get("hyperparameters") or {}),
            **_extract_settings(
                config.get("search"),
                n_candidates="n_iter",
                parallel_fits="n_jobs",
                max_bins="max_bins",
            ),
            **_extract_settings(
                config.get("training"),
                fold_strategy="cv_strategy",
                n_folds="n_folds",
                holdout_strategy="holdout_strategy",
                test_share="test_size",
                seed="random_seed",
                exact_medians="exact_medians",
            ),
        )
