"""Build the backtest DataFrame: test rows with quantile forecasts, unit costs, newsvendor selection and baselines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.inventory import (
    DAYS_PER_YEAR,
    lookup_nearest_level,
    critical_ratio,
    quantile_column,
)
from shelfcast.functions.numeric import non_negative
from shelfcast.functions.scores import pinball
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.operators.series_forecasts import routed_forecast
from shelfcast.operators.splits import Holdout
from shelfcast.settings import QuantileSettings, Settings

# A transform that adds one column per quantile level, such as ``q10``, to a feature DataFrame.
QuantileForecast = Callable[[DataFrame], DataFrame]


def moving_window_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate quantiles without training: q50 is the 7-day mean; q10/q90 are the 28-day mean -/+ one std dev."""
    return rows.selectExpr(
        "*",
        "rolling_mean_28 - rolling_std_28 as q10",
        "rolling_mean_7 as q50",
        "rolling_mean_28 + rolling_std_28 as q90",
    )


def repair_quantiles(
    rows: DataFrame, levels: Sequence[float] = QuantileSettings.levels
) -> DataFrame:
    """Clip negative quantiles to 0 and add ordered bounds. The prediction is the median even if quantiles cross."""
    return rows.withColumns(
        {name: non_negative(name) for name in map(quantile_column, levels)}
    ).selectExpr(
        "*",
        "q50 as prediction",
        "least(q10, q50, q90) as raw_lower",
        "greatest(q10, q50, q90) as raw_upper",
    )


def with_newsvendor_choice(
    rows: DataFrame, levels: Sequence[float] = QuantileSettings.levels
) -> DataFrame:
    """Add the critical ratio from ``under_cost`` and ``over_cost``, the nearest quantile level and its forecast."""
    ratio = F.col("critical_ratio")
    return rows.withColumn(
        "critical_ratio", critical_ratio(F.col("under_cost"), F.col("over_cost"))
    ).withColumns(
        {
            "selected_level": lookup_nearest_level(
                ratio, {level: F.lit(level) for level in levels}
            ),
            "selected_forecast": lookup_nearest_level(
                ratio, {level: F.col(quantile_column(level)) for level in levels}
            ),
        }
    )


def history_std() -> Column:
    """Return the population standard deviation of ``history``, or exactly 0 if it is missing, empty or constant."""
    count = "greatest(size(history), 1)"
    mean = f"aggregate(history, 0d, (total, quantity) -> total + (quantity - history[0])) / {count}"
    mean_square = f"aggregate(history, 0d, (total, quantity) -> total + pow(quantity - history[0], 2)) / {count}"
    return F.expr(f"sqrt(greatest({mean_square} - pow({mean}, 2), 0d))")


def build_backtest_frame(
    holdout: Holdout,
    quantiles: QuantileForecast = moving_window_quantiles,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the test rows with all columns required by the decision operators.

    Unit shortage cost is the price times the shortage multiplier; unit overage cost is one day's holding cost. Both
    are zero for parts without a positive price.
    """
    levels = settings.quantiles.levels
    cost_settings = settings.costs
    part_columns = {"price": non_negative("unit_cost"), "demand_std": history_std()}
    forecasts = repair_quantiles(
        quantiles(routed_forecast(holdout, settings.series, part_columns)), levels
    )
    forecasts_with_costs = forecasts.withColumns(
        {
            "under_cost": F.col("price") * cost_settings.shortage_multiplier,
            "over_cost": F.col("price") * cost_settings.holding_rate / DAYS_PER_YEAR,
        }
    )
    return with_newsvendor_choice(forecasts_with_costs, levels).selectExpr(
        *PANEL_KEY,
        "demand_pattern",
        "quantity_demand",
        *map(quantile_column, levels),
        "prediction",
        "raw_lower",
        "raw_upper",
        "under_cost",
        "over_cost",
        "critical_ratio",
        "selected_level",
        "selected_forecast",
        "lag_7",
        "rolling_mean_7 as moving_average_7",
        "rolling_mean_28 as moving_average_28",
        "greatest(forecast, 0d) as series",
        "demand_std",
        "lead_time_days",
    )


def pinball_loss(
    backtest: DataFrame, levels: Sequence[float] = QuantileSettings.levels
) -> DataFrame:
    """Compute mean pinball loss for each quantile, and for the selected forecast at each row's critical ratio."""
    forecasts = {
        quantile_column(level): (F.col(quantile_column(level)), F.lit(level))
        for level in levels
    }
    forecasts["selected"] = (F.col("selected_forecast"), F.col("critical_ratio"))
    losses = [
        F.avg(pinball(F.col("quantity_demand"), *pair)).alias(name)
        for name, pair in forecasts.items()
    ]
    return (
        backtest.agg(F.count("*").alias("row_count"), *losses)
        .unpivot("row_count", None, "forecast_name", "loss")
        .select("forecast_name", "loss", "row_count")
    )
