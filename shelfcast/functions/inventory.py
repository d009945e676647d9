"""Standard inventory formulas as column expressions that handle missing and invalid inputs."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.distributions import normal_tail
from shelfcast.functions.numeric import (
    EPSILON,
    finite_or_null,
    first_matching_label,
    non_negative,
)
from shelfcast.settings import require_fractions

DAYS_PER_YEAR = 365

_COVER_DECIMALS = 10
_EPSILON_Z = -NormalDist().inv_cdf(EPSILON)


def _sanitize_amount(amount: Column) -> Column:
    return non_negative(finite_or_null(amount))


def service_level_z(service_level: float) -> float:
    """Return the z-score (standard normal quantile) for a service level."""
    require_fractions("service_level", service_level)
    return NormalDist().inv_cdf(service_level)


def safety_stock(
    z_score: Column | float, daily_std: Column, lead_days: Column
) -> Column:
    """Return z times the standard deviation of lead-time demand, or 0 if ``daily_std`` or ``lead_days`` is invalid."""
    return z_score * _sanitize_amount(daily_std) * F.sqrt(_sanitize_amount(lead_days))


def reorder_point(lead_time_demand: Column, safety: Column) -> Column:
    """Compute the reorder point as lead-time demand plus safety stock, each floored at 0."""
    return non_negative(lead_time_demand) + non_negative(safety)


def economic_order_quantity(
    annual_demand: Column, order_cost: Column, annual_holding_cost: Column
) -> Column:
    """Compute the economic order quantity (EOQ). Returns null unless all inputs are finite and positive."""
    is_valid = (
        F.least(
            _sanitize_amount(annual_demand),
            _sanitize_amount(order_cost),
            _sanitize_amount(annual_holding_cost),
        )
        > 0
    )
    return F.when(
        is_valid, F.sqrt(2 * annual_demand * order_cost / annual_holding_cost)
    )


def stockout_risk(
    daily_mean: Column, daily_std: Column, lead_days: Column, stock: Column
) -> Column:
    """Return the probability that normally distributed lead-time demand exceeds ``stock``.

    Missing and negative inputs are treated as 0. Probabilities below ``EPSILON`` are reported as 0.
    """
    lead_time = _sanitize_amount(lead_days)
    # Stock often equals expected demand exactly, so round to keep floating-point error from flipping the result.
    surplus = F.round(
        _sanitize_amount(stock) - _sanitize_amount(daily_mean) * lead_time,
        _COVER_DECIMALS,
    )
    demand_std = _sanitize_amount(daily_std) * F.sqrt(lead_time)
    return (
        F.when(surplus >= _EPSILON_Z * demand_std, 0.0)
        .when(demand_std == 0, 1.0)
        .otherwise(normal_tail(F.try_divide(surplus, demand_std)))
    )


def stockout_level(risk: Column, low: float = 0.2, high: float = 0.5) -> Column:
    """Classify stockout risk as 'low' below ``low``, 'high' above ``high``, and 'medium' otherwise."""
    return first_matching_label({"low": risk < low, "high": risk > high}, "medium")


def critical_ratio(under_cost: Column, over_cost: Column) -> Column:
    """Return the newsvendor critical ratio, or 0.5 (the median) if either cost is negative or both are 0."""
    is_valid = (F.least(under_cost, over_cost) >= 0) & (under_cost + over_cost > 0)
    return F.when(is_valid, under_cost / (under_cost + over_cost)).otherwise(0.5)


def lookup_nearest_level(target: Column, by_level: Mapping[float, Column]) -> Column:
    """Return the ``by_level`` value whose level is closest to ``target``. Ties resolve to the lower level."""
    levels = sorted(by_level)
    branches = [
        F.when(target <= round((low + high) / 2, 12), by_level[low])
        for low, high in pairwise(levels)
    ]
    return F.coalesce(*branches, by_level[levels[-1]])


def quantile_column(level: float) -> str:
    """Return the forecast column name for a quantile level, e.g. 'q10' for 0.1 or 'q97_5' for 0.975."""
    return f"q{100 * level:02g}".replace(".", "_")


def shortage(demand: Column, stocked_qty: Column) -> Column:
    """Return demand in excess of the stocked quantity."""
    return non_negative(demand - stocked_qty)


def overage(demand: Column, stocked_qty: Column) -> Column:
    """Return the stocked quantity in excess of demand."""
    return non_negative(stocked_qty - demand)
