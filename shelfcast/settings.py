"""Job settings and their defaults. ``load_settings`` applies overrides from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from shelfcast.errors import InputError

BASELINES = ("lag_7", "moving_average_7", "moving_average_28", "series")
ERROR_METRICS = ("mae", "rmse", "mape")
REGULAR_MODELS = ("auto_ets", "seasonal_naive")
INTERMITTENT_MODELS = ("croston", "croston_sba")
MAX_TRIALS = 20


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InputError(message)


def require_fractions(label: str, *values: float) -> None:
    """Raise ``InputError`` unless all values are strictly between 0 and 1."""
    _require(
        all(0 < value < 1 for value in values),
        f"{label} must lie strictly between 0 and 1, got {list(values)}",
    )


@dataclass(frozen=True)
class PanelSettings:
    """Input size limits for smoke tests. All parts and days are used by default."""

    max_parts: int | None = None
    max_days: int | None = None


@dataclass(frozen=True)
class SplitSettings:
    """Fraction of dates before the cutoff in each time-based split."""

    train_fraction: float = 0.75
    reference_fraction: float = 0.8
    calibration_fraction: float = 0.5

    def __post_init__(self) -> None:
        require_fractions(
            "split fractions",
            self.train_fraction,
            self.reference_fraction,
            self.calibration_fraction,
        )


@dataclass(frozen=True)
class SeriesSettings:
    """Per-series forecasting model for each demand pattern."""

    regular_model: str = "auto_ets"
    intermittent_model: str = "croston"
    season_length: int = 7
    croston_smoothing: float = 0.1

    def __post_init__(self) -> None:
        _require(
            self.regular_model in REGULAR_MODELS,
            f"regular_model must be one of {REGULAR_MODELS}",
        )
        _require(
            self.intermittent_model in INTERMITTENT_MODELS,
            f"intermittent_model must be one of {INTERMITTENT_MODELS}",
        )
        _require(self.season_length >= 1, "season_length must be at least 1")
        require_fractions("croston_smoothing", self.croston_smoothing)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the global gradient-boosted tree model shared by all series.

    Up to ``staggered_trees`` trees are grown concurrently, one level apart, sharing each pass over the data. A value
    of 1 trains trees sequentially. Bin edges are estimated from about ``bin_sample_rows`` rows, while splits and
    leaf values use all rows. ``rows_per_task`` is an approximate cap on task size and does not affect the model.
    """

    trees: int = 200
    learning_rate: float = 0.05
    num_leaves: int = 31
    min_leaf_rows: int = 20
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    seed: int = 42
    staggered_trees: int = 6
    bin_sample_rows: int = 100_000
    rows_per_task: int = 2_000_000

    def __post_init__(self) -> None:
        _require(
            self.trees >= 1 and self.num_leaves >= 2,
            "a model needs at least one tree of two leaves",
        )
        _require(
            0 < self.learning_rate <= 1, "learning_rate must be positive and at most 1"
        )
        _require(
            0 < self.row_fraction <= 1 and 0 < self.column_fraction <= 1,
            "fractions must be above 0, up to 1",
        )
        _require(self.staggered_trees >= 1, "staggered_trees must be at least 1")
        _require(self.bin_sample_rows >= 1000, "bin_sample_rows must be at least 1000")


@dataclass(frozen=True)
class QuantileSettings:
    """Hyperparameters for the demand quantile forest. Tasks may exceed ``rows_per_task`` on large tables."""

    levels: tuple[float, ...] = (0.1, 0.5, 0.9)
    trees: int = 15
    depth: int = 8
    min_leaf_rows: int = 50
    seed: int = 42
    rows_per_task: int = 32_768

    def __post_init__(self) -> None:
        require_fractions("quantile levels", *self.levels)
        _require(
            {0.1, 0.5, 0.9} <= set(self.levels),
            "quantile levels must include 0.1, 0.5 and 0.9",
        )


@dataclass(frozen=True)
class TuningSettings:
    """Random search over tree hyperparameters. No new trial starts after ``time_limit_seconds``."""

    trials: int = 15
    time_limit_seconds: float = 600.0
    fit_fraction: float = 0.8
    parallel_trials: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            1 <= self.trials <= MAX_TRIALS, f"trials must be between 1 and {MAX_TRIALS}"
        )
        require_fractions("fit_fraction", self.fit_fraction)


@dataclass(frozen=True)
class CostSettings:
    """Cost assumptions. Each scenario sets the unit shortage cost as a multiple of the daily holding cost."""

    order_cost: float = 50.0
    holding_rate: float = 0.2
    shortage_multiplier: float = 1.0
    scenarios: Mapping[str, float] = field(
        default_factory=lambda: {"low": 5.0, "medium": 20.0, "high": 100.0}
    )
    baselines: tuple[str, ...] = BASELINES
    large_reduction_pct: float = 50.0

    def __post_init__(self) -> None:
        _require(
            bool(self.baselines) and set(self.baselines) <= set(BASELINES),
            f"baselines must be among {BASELINES}",
        )
        _require(
            bool(self.scenarios) and "base" not in self.scenarios,
            "name at least one scenario, and none 'base'",
        )


@dataclass(frozen=True)
class IntervalSettings:
    """Prediction interval calibration and the minimum coverage required to accept a plan."""

    calibrate: bool = True
    nominal: float = 0.9
    min_group_rows: int = 100
    min_coverage: float = 0.85
    guard_rows: int = 1000
    compare_conformal: bool = True
    conformal_nominal: float = 0.8

    def __post_init__(self) -> None:
        require_fractions("nominal coverage", self.nominal, self.conformal_nominal)


@dataclass(frozen=True)
class PolicySettings:
    """Search grid for replenishment policies and warning thresholds for the selected policy."""

    search: bool = True
    service_levels: tuple[float, ...] = (0.85, 0.9, 0.95, 0.97)
    safety_multipliers: tuple[float, ...] = (0.75, 1.0, 1.25, 1.5)
    order_multipliers: tuple[float, ...] = (0.5, 1.0, 1.5, 2.0)
    objective_scenarios: tuple[str, ...] = ("low", "medium", "high")
    small_sample_rows: int = 1000
    quantity_increase_pct: float = 25.0

    def __post_init__(self) -> None:
        require_fractions("service levels", *self.service_levels)
        required = (
            self.service_levels,
            self.safety_multipliers,
            self.order_multipliers,
            self.objective_scenarios,
        )
        _require(all(required), "the policy grid and its objective must not be empty")


@dataclass(frozen=True)
class ReorderSettings:
    """Service level and stockout risk thresholds for reorder recommendations."""

    service_level: float = 0.95
    low_risk: float = 0.2
    high_risk: float = 0.5

    def __post_init__(self) -> None:
        require_fractions("service_level", self.service_level)


@dataclass(frozen=True)
class RiskSettings:
    """Thresholds and weights for rule-based risk scoring of stock movements. Hours are in UTC."""

    spike_deviations: float = 3.0
    extreme_negative: float = -10.0
    nearby_days: int = 3
    nearby_movements: int = 3
    opening_hour: int = 8
    closing_hour: int = 20
    spike_weight: float = 0.35
    extreme_negative_weight: float = 0.25
    repeated_weight: float = 0.2
    unknown_reference_weight: float = 0.1
    bad_type_weight: float = 0.1


@dataclass(frozen=True)
class AnomalySettings:
    """Isolation forest hyperparameters and the anomaly rate thresholds that escalate an audit's risk posture."""

    trees: int = 100
    rows_per_tree: int = 256
    contamination: float = 0.05
    min_rows: int = 20
    seed: int = 42
    elevated_rate: float = 0.03
    high_risk_rate: float = 0.08

    def __post_init__(self) -> None:
        require_fractions("contamination", self.contamination)
        _require(
            min(self.min_rows, self.rows_per_tree) >= 2,
            "an isolation tree needs at least two rows",
        )


@dataclass(frozen=True)
class DriftSettings:
    """Drift monitoring. Uses distance metrics above ``test_rows`` reference rows and significance tests otherwise."""

    numeric_columns: tuple[str, ...] = (
        "quantity_demand",
        "lag_7",
        "lag_14",
        "lag_28",
        "rolling_mean_7",
        "rolling_mean_28",
        "rolling_std_28",
        "lead_time_days",
        "day_of_week",
        "month",
        "week_of_year",
    )
    categorical_columns: tuple[str, ...] = (
        "category_id",
        "supplier_id",
        "is_weekend",
        "demand_pattern_intermittent",
    )
    distance_threshold: float = 0.1
    p_value_threshold: float = 0.05
    test_rows: int = 1000
    drifted_share: float = 0.5

    def __post_init__(self) -> None:
        _require(
            bool(self.numeric_columns or self.categorical_columns),
            "name at least one column to monitor",
        )


@dataclass(frozen=True)
class PromotionSettings:
    """Improvement in the primary metric required for a challenger model to replace the champion."""

    primary_metric: str = "mae"
    higher_is_better: bool = False
    threshold_pct: float = 5.0
    champion_model: str = "trees"
    challenger_model: str = "series"

    def __post_init__(self) -> None:
        _require(
            self.primary_metric in ERROR_METRICS,
            f"primary_metric must be one of {ERROR_METRICS}",
        )


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Jobs record runs and model versions under ``site_id`` and ``model_name``.

    Audits of more than ``plain_text_rows`` movements compress their JSON Lines and CSV output with gzip.
    """

    site_id: int = 0
    model_name: str = "demand_forecast"
    git_commit: str | None = None
    panel: PanelSettings = field(default_factory=PanelSettings)
    splits: SplitSettings = field(default_factory=SplitSettings)
    series: SeriesSettings = field(default_factory=SeriesSettings)
    trees: TreeSettings = field(default_factory=TreeSettings)
    quantiles: QuantileSettings = field(default_factory=QuantileSettings)
    tuning: TuningSettings = field(default_factory=TuningSettings)
    costs: CostSettings = field(default_factory=CostSettings)
    intervals: IntervalSettings = field(default_factory=IntervalSettings)
    policies: PolicySettings = field(default_factory=PolicySettings)
    reorders: ReorderSettings = field(default_factory=ReorderSettings)
    risk: RiskSettings = field(default_factory=RiskSettings)
    anomalies: AnomalySettings = field(default_factory=AnomalySettings)
    drift: DriftSettings = field(default_factory=DriftSettings)
    promotion: PromotionSettings = field(default_factory=PromotionSettings)
    plain_text_rows: int = 100_000

    def __post_init__(self) -> None:
        unknown_scenarios = sorted(
            set(self.policies.objective_scenarios) - set(self.costs.scenarios)
        )
        _require(
            not unknown_scenarios,
            f"objective scenarios without a cost ratio: {unknown_scenarios}",
        )


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(
        set(overrides) - {field_def.name for field_def in fields(defaults)}
    )
    _require(
        not unknown_keys, f"unknown keys for {type(defaults).__name__}: {unknown_keys}"
    )
    changes = {}
    for name, value in overrides.items():
        default = getattr(defaults, name)
        if is_dataclass(default):
            _require(isinstance(value, Mapping), f"{name} must be a section")
            changes[name] = _apply_overrides(default, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)


def load_settings(path: str) -> Settings:
    """Load a TOML file whose section names match the fields of ``Settings``. Unknown keys raise ``InputError``."""
    try:
        with open(path, "rb") as file:
            return _apply_overrides(Settings(), tomllib.load(file))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"cannot read settings from {path}: {error}") from error
