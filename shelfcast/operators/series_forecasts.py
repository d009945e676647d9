"""Per-series forecasts, with the model selected by demand pattern.

A fitted model is stored as a short array, its *path*, that repeats over the horizon: the last season for seasonal
naive, a single value for Croston's method, and the full horizon for exponential smoothing. Fitting is a projection on
the series table, so it needs no shuffle, and forecasts are attached to the test rows without a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.operators.demand_classes import (
    DENSE_CLASSES,
    SPARSE_CLASSES,
    with_demand_class,
)
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.operators.smoothing import auto_ets
from shelfcast.operators.splits import Holdout, build_complete_features
from shelfcast.settings import IntervalSettings, SeriesSettings

NO_MODEL = "none"


def _last_season(history: Column, season_length: int) -> Column:
    return F.slice(history, -season_length, season_length)


def _at_step(path_col: str) -> Column:
    return F.expr(f"{path_col}[(step - 1) % size({path_col})]")


def _croston_state(history_col: str, alpha: float) -> Column:
    """Compute the smoothed non-zero demand size and inter-demand interval of a history (Croston, 1972)."""

    def build_smoothing_sql(name: str, value: str) -> str:
        return f"coalesce({alpha}d * ({value}) + {1 - alpha}d * state.{name}, {value}) as {name}"

    return F.expr(f"""
        aggregate(
            array_compact(transform({history_col}, (quantity, index) -> if(quantity != 0, index + 1, null))),
            struct(0L as demand_days, double(null) as smoothed_size, double(null) as smoothed_gap, 0 as place),
            (state, place) -> struct(
                state.demand_days + 1 as demand_days,
                {build_smoothing_sql("smoothed_size", f"{history_col}[place - 1]")},
                {build_smoothing_sql("smoothed_gap", "place - state.place")},
                place as place))""")


def _croston_rate(state: Column) -> Column:
    return F.zeroifnull(state["smoothed_size"] / state["smoothed_gap"])


def _bias_correction(settings: SeriesSettings) -> float:
    """Return the factor that corrects the upward bias of Croston's forecast (Syntetos and Boylan, 2005)."""
    return 1 - settings.croston_smoothing / 2


def seasonal_naive(
    histories: DataFrame, horizon: int, settings: SeriesSettings = SeriesSettings()
) -> DataFrame:
    """Repeat the last season of each history over the horizon, skipping histories shorter than one season."""
    history = F.col("history")
    last_season_df = histories.select(
        "part_id",
        _last_season(history, settings.season_length).alias("path"),
        F.array_max("history_dates").alias("last_date"),
        F.when(F.size(history) >= settings.season_length, horizon).alias("horizon"),
    )
    return last_season_df.withColumn(
        "step", F.expr("explode(sequence(1, horizon))")
    ).select(
        "part_id",
        "step",
        F.expr("date_add(last_date, step) as demand_date"),
        _at_step("path").alias("forecast"),
    )


def forecast_croston(
    histories: DataFrame, settings: SeriesSettings = SeriesSettings()
) -> DataFrame:
    """Compute Croston's flat forecast and its bias-corrected (SBA) variant for each non-empty history."""
    rate = _croston_rate(F.col("state"))
    return (
        histories.filter("size(history) > 0")
        .select(
            "part_id",
            _croston_state("history", settings.croston_smoothing).alias("state"),
        )
        .select(
            "part_id",
            "state.*",
            rate.alias("forecast"),
            (rate * _bias_correction(settings)).alias("sba_forecast"),
        )
        .drop("place")
    )


def _with_fit(
    df: DataFrame,
    output_col: str,
    holdout_rows: int,
    horizon: int,
    settings: SeriesSettings,
) -> DataFrame:
    """Add each series' routed model and path, fitted without its last ``holdout_rows``; null if no model applies."""

    def build_fit(model: str, path: Column) -> Column:
        return F.struct(F.lit(model).alias("model"), path.alias("path"))

    train_length = f"greatest(size(history) - {holdout_rows}, 0)"
    is_regular = F.expr(f"route = 'regular' and size(seen) >= {settings.season_length}")
    is_intermittent = F.expr("route = 'intermittent' and size(seen) > 0")
    train, state = F.col("seen"), F.col("state")
    correction = (
        _bias_correction(settings)
        if settings.intermittent_model == "croston_sba"
        else 1.0
    )
    fits = [
        F.when(
            is_regular,
            build_fit("seasonal_naive", _last_season(train, settings.season_length)),
        ),
        F.when(
            is_intermittent,
            build_fit(
                settings.intermittent_model, F.array(_croston_rate(state) * correction)
            ),
        ),
    ]
    if settings.regular_model == "auto_ets":
        dates = F.expr(f"slice(history_dates, 1, {train_length})")
        fits.insert(
            0,
            auto_ets(
                F.when(is_regular, train),
                F.when(is_regular, dates),
                settings.season_length,
                horizon,
            ),
        )
    return (
        df.withColumn("seen", F.expr(f"slice(history, 1, {train_length})"))
        .withColumn(
            "state",
            F.when(is_intermittent, _croston_state("seen", settings.croston_smoothing)),
        )
        .withColumn(output_col, F.coalesce(*fits))
        .drop("seen", "state")
    )


def _forecast_test_rows(
    holdout: Holdout, df: DataFrame, settings: SeriesSettings, keep_cols: list[str]
) -> DataFrame:
    fit_df = _with_fit(df, "fit", 0, holdout.horizon, settings)
    fit_df = fit_df.withColumn("last_date", F.array_max("history_dates"))
    test_df = build_complete_features(
        fit_df, holdout.test, ["route", "fit", "last_date", *keep_cols, *holdout.keep]
    )
    has_forecast = F.expr(f"fit is not null and step <= {holdout.horizon}")
    return (
        test_df.withColumn("step", F.datediff("demand_date", "last_date"))
        .withColumns(
            {
                "model": F.when(has_forecast, F.col("fit.model")).otherwise(NO_MODEL),
                "forecast": F.when(has_forecast, _at_step("fit.path")).otherwise(0.0),
            }
        )
        .drop("fit", "last_date")
    )


def routed_forecast(
    holdout: Holdout,
    settings: SeriesSettings = SeriesSettings(),
    series_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the test rows with ``route``, ``step``, ``model`` and ``forecast``, fitting on the training rows only.

    Regular series use the regular model, with a per-series fallback to seasonal naive; intermittent series use
    Croston's method. Other patterns, series with insufficient history and days beyond the horizon get model 'none'
    and forecast 0. ``series_cols`` adds columns that are computed once per series from its history.
    """
    series_cols = dict(series_cols or {})
    return _forecast_test_rows(
        holdout,
        holdout.histories().withColumns(series_cols),
        settings,
        list(series_cols),
    )


def forecast_with_conformal_intervals(
    holdout: Holdout,
    settings: SeriesSettings = SeriesSettings(),
    coverage: float = IntervalSettings.conformal_nominal,
) -> DataFrame:
    """Return routed forecasts with conformal intervals calibrated on two refits, one and two horizons back.

    The bounds are percentiles of the forecast plus and minus both errors at the same step (Stankevičiūtė et al.,
    2021). Errors and bounds are null if the row has no model or the history is too short to run both refits.
    """
    horizon = holdout.horizon
    history_df = holdout.histories()
    errors = []
    for fold in (1, 2):
        holdout_rows = fold * horizon
        path_col = f"refit_{fold}.path"
        actuals_sql = f"slice(history, -{holdout_rows}, {horizon})"
        errors_sql = f"transform({actuals_sql}, (actual, at) -> abs(actual - {path_col}[at % size({path_col})]))"
        history_df = _with_fit(
            history_df, f"refit_{fold}", holdout_rows, horizon, settings
        )
        history_df = history_df.withColumn(
            f"errors_{fold}", F.expr(f"if(refit_{fold} is null, null, {errors_sql})")
        )
        errors.append(F.expr(f"get(errors_{fold}, step - 1)"))

    # The four offsets are symmetric about the forecast: -max_error, -min_error, min_error, max_error have ranks 0 to 3.
    min_error = F.least(*errors)
    max_error = F.greatest(*errors)
    rank = 1.5 * (1 + coverage)
    half_width = (
        min_error + (max_error - min_error) * (rank - 2)
        if rank >= 2
        else min_error * (2 * rank - 3)
    )
    half_width = F.when(errors[1].isNotNull(), half_width)
    forecast = F.col("forecast")
    return _forecast_test_rows(
        holdout, history_df, settings, ["errors_1", "errors_2"]
    ).select(
        *PANEL_KEY,
        "route",
        "step",
        "model",
        "quantity_demand",
        forecast,
        *[
            F.when(half_width.isNotNull(), error).alias(f"error_{fold}")
            for fold, error in enumerate(errors, 1)
        ],
        (forecast - half_width).alias("lower_bound"),
        (forecast + half_width).alias("upper_bound"),
    )


def forecast_ahead(
    df: DataFrame,
    horizon: int,
    settings: SeriesSettings = SeriesSettings(intermittent_model="croston_sba"),
) -> DataFrame:
    """Forecast the next ``horizon`` days from each series' full history, using the model for its computed demand class.

    Forecasts are floored at 0. Series with no demand or insufficient history get model 'none' and forecast 0.
    """
    if horizon < 1:
        raise InputError("the horizon must be at least one day")
    demand_class = F.col("demand_class")
    route = F.when(demand_class.isin(*DENSE_CLASSES), "regular").when(
        demand_class.isin(*SPARSE_CLASSES), "intermittent"
    )
    routed_df = with_demand_class(df).select(
        "part_id", demand_class, route.alias("route"), "quantities", "dates"
    )
    history_df = routed_df.withColumnsRenamed(
        {"quantities": "history", "dates": "history_dates"}
    )
    fit_df = _with_fit(history_df, "fit", 0, horizon, settings).withColumn(
        "last_date", F.array_max("history_dates")
    )
    return fit_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "part_id",
        "step",
        F.date_add("last_date", "step").alias("forecast_date"),
        demand_class,
        F.coalesce("fit.model", F.lit(NO_MODEL)).alias("model"),
        F.greatest(_at_step("fit.path"), F.lit(0.0)).alias("forecast"),
    )
