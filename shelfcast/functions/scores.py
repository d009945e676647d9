"""Forecast error metrics and champion/challenger comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import EPSILON, first_matching_label

DECISIONS = ("promote_challenger", "keep_champion", "manual_review")


def error_metrics(actual: Column, forecast: Column) -> list[Column]:
    """Build the ``mae``, ``rmse`` and ``mape`` aggregates. MAPE is a percentage and excludes zero-demand rows."""
    abs_error = F.abs(actual - forecast)
    return [
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        (100 * F.avg(F.try_divide(abs_error, F.abs(actual)))).alias("mape"),
    ]


def pinball(actual: Column, forecast: Column, level: Column) -> Column:
    """Compute the pinball loss of a forecast at the given quantile level."""
    error = actual - forecast
    return F.when(error >= 0, level * error).otherwise((level - 1) * error)


def is_covered(actual: Column, lower: Column, upper: Column) -> Column:
    """Check whether the actual value is within the prediction interval (bounds inclusive)."""
    return actual.between(lower - EPSILON, upper + EPSILON)


def gain_pct(
    champion: Column, challenger: Column, higher_is_better: Column | bool = False
) -> Column:
    """Return the challenger's percentage gain over the champion, or null if the champion's metric is 0 or null."""
    improvement = F.when(F.lit(higher_is_better), challenger - champion).otherwise(
        champion - challenger
    )
    return F.try_divide(100 * improvement, F.abs(champion))


def decide_promotion(gain: Column, threshold_pct: float) -> Column:
    """Choose the better model if the gain or loss meets the threshold. Smaller or null gains go to manual review."""
    promote, keep, review = DECISIONS
    return first_matching_label(
        {promote: gain >= threshold_pct, keep: gain <= -threshold_pct}, review
    )
