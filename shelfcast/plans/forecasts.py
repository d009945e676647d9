"""Queries that generate per-series forecasts for the holdout and evaluate their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import accuracy, demand_classes, series_forecasts
from shelfcast.operators.keyed import union_all
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.plans.inputs import CLOSED_FORM_SETTINGS, load_holdout, load_series
from shelfcast.settings import INTERMITTENT_MODELS, REGULAR_MODELS, SeriesSettings
from shelfcast.sources.files import write_table
from shelfcast.sources.folders import make_scratch_folder

_BIAS_CORRECTED = SeriesSettings(
    regular_model="seasonal_naive", intermittent_model="croston_sba"
)
_FORECASTS = {
    "lag_7": "lag_7",
    "moving_average_7": "rolling_mean_7",
    "moving_average_28": "rolling_mean_28",
    "series": "forecast",
}


def _build_routed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_forecasts.routed_forecast(
        load_holdout(spark, data_dir), CLOSED_FORM_SETTINGS.series
    )


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series by repeating its last training week."""
    holdout = load_holdout(spark, data_dir)
    return series_forecasts.seasonal_naive(holdout.histories(), holdout.horizon)


def croston(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with Croston's method and its bias-corrected variant."""
    return series_forecasts.forecast_croston(load_holdout(spark, data_dir).histories())


def routed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test rows using seasonal naive for regular series and Croston's method for intermittent ones."""
    return _build_routed_forecast(spark, data_dir).select(
        *PANEL_KEY, "quantity_demand", "route", "step", "model", "forecast"
    )


def croston_sba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test rows of intermittent series with the bias-corrected Croston method (SBA)."""
    forecasts = series_forecasts.routed_forecast(
        load_holdout(spark, data_dir), _BIAS_CORRECTED
    )
    return forecasts.filter("model = 'croston_sba'").select(
        *PANEL_KEY, "step", "quantity_demand", "forecast"
    )


def auto_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test rows of each regular series with its best exponential smoothing model."""
    forecasts = series_forecasts.routed_forecast(load_holdout(spark, data_dir))
    ets_forecasts = forecasts.filter(
        (F.col("route") == "regular") & (F.col("model") != series_forecasts.NO_MODEL)
    )
    return ets_forecasts.select(
        *PANEL_KEY, "step", "quantity_demand", "model", "forecast"
    )


def conformal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routed forecast with 80% conformal intervals from two rolling-origin refits."""
    forecasts = series_forecasts.forecast_with_conformal_intervals(
        load_holdout(spark, data_dir), CLOSED_FORM_SETTINGS.series
    )
    return forecasts.drop("step", "error_1", "error_2")


def smoothing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 80% conformal intervals and both refits' errors, using exponential smoothing for regular series."""
    return series_forecasts.forecast_with_conformal_intervals(
        load_holdout(spark, data_dir)
    )


def classify_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each part's demand as smooth, erratic, intermittent or lumpy, alongside its declared pattern."""
    return demand_classes.classify_demand(load_series(spark, data_dir))


def forecast_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 14
) -> DataFrame:
    """Forecast the next ``horizon`` days for each part from its full history and overwrite the ``forecasts`` table.

    Uses exponential smoothing for smooth and erratic demand, and the bias-corrected Croston method for intermittent
    and lumpy demand.
    """
    forecasts = series_forecasts.forecast_ahead(load_series(spark, data_dir), horizon)
    return write_table(
        forecasts, f"{output_dir or make_scratch_folder(spark)}/forecasts"
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the baselines and the routed forecast, overall and by demand pattern."""
    return accuracy.forecast_accuracy(
        _build_routed_forecast(spark, data_dir), _FORECASTS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eligible per-series models for each demand pattern by their error on the same test rows."""
    holdout = load_holdout(spark, data_dir)
    model_forecasts = [
        series_forecasts.routed_forecast(
            holdout, SeriesSettings(regular_model, intermittent_model)
        )
        .filter(F.col("model") != series_forecasts.NO_MODEL)
        .withColumn(
            "model",
            F.when(F.col("route") == "regular", regular_model).otherwise(
                intermittent_model
            ),
        )
        for regular_model, intermittent_model in zip(
            REGULAR_MODELS, INTERMITTENT_MODELS, strict=True
        )
    ]
    return accuracy.leaderboard(union_all(model_forecasts), "route")


def worst_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten parts with the highest error under the routed forecast."""
    return accuracy.worst_parts(_build_routed_forecast(spark, data_dir), "forecast")


def part_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each part whether the routed forecast should replace the seven-day moving average."""
    return accuracy.part_model_choice(
        _build_routed_forecast(spark, data_dir),
        champion="rolling_mean_7",
        challenger="forecast",
    )
