"""Survival functions for the normal, chi-square and Kolmogorov distributions, which Spark SQL does not provide."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERFC_STEP = 0.5
_SQUARED_MIDPOINTS = "array({})".format(
    ", ".join(f"{((k + 0.5) * _ERFC_STEP) ** 2}d" for k in range(13))
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once to avoid duplicating the expression in the query plan."""
    return F.transform(F.array(value), body)[0]


def _erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0, to double precision.

    Applies the midpoint rule to its integral form, with a pole correction (Hunter and Regan, 1972).
    """
    x_squared = x * x
    total = F.aggregate(
        F.expr(_SQUARED_MIDPOINTS),
        F.lit(0.0),
        lambda acc, t: acc + F.exp(-t) / (t + x_squared),
    )
    pole_correction = F.when(
        x < math.pi / _ERFC_STEP, 2 / (1 + F.exp(2 * math.pi / _ERFC_STEP * x))
    ).otherwise(0.0)
    return 2 * _ERFC_STEP / math.pi * x * F.exp(-x_squared) * total + pole_correction


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def tail_probability(value: Column) -> Column:
        upper_tail = _let(F.least(F.abs(value), F.lit(40.0)) / math.sqrt(2), _erfc) / 2
        return F.when(value >= 0, upper_tail).when(value < 0, 1 - upper_tail)

    return _let(z, tail_probability)


def _log_gamma(a: Column) -> Column:
    """Compute the log-gamma function for a > 0, using Stirling's series at a + 16."""
    shifted = a + 16
    inverse_square = 1 / (shifted * shifted)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / shifted
    shift_correction = F.aggregate(
        F.expr("sequence(0, 15)"), F.lit(0.0), lambda acc, k: acc + F.log(a + k)
    )
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - shift_correction
    )


def _horner_sum(num_terms: Column, ratio: Callable[[Column], Column]) -> Column:
    """Sum the first ``num_terms`` terms of ratio(1) + ratio(1) * ratio(2) + ... using Horner's rule."""
    return F.aggregate(
        F.sequence(num_terms, F.lit(1)), F.lit(0.0), lambda acc, k: ratio(k) * (1 + acc)
    )


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return the chi-square upper-tail probability of ``statistic`` for ``degrees`` >= 1 degrees of freedom.

    Sums Poisson-like terms in the direction in which they decay, so the cost is only O(sqrt(degrees)).
    """

    def tail_probability(gamma_args: Column) -> Column:
        x, a = gamma_args[0], gamma_args[1]
        num_terms = F.ceil(10 * F.sqrt(a)) + 40
        scale = F.exp(a * F.log(x) - x - _log_gamma(a + 1))
        lower_tail = scale * (1 + _horner_sum(num_terms, lambda k: x / (a + k)))
        upper_tail = scale * _horner_sum(
            num_terms, lambda k: F.when(k <= a, (a + 1 - k) / x).otherwise(0.0)
        )
        odd_dof_correction = F.when(a % 1 > 0, _erfc(F.sqrt(x))).otherwise(0.0)
        return (
            F.when(x <= 0, 1.0)
            .when(x < a, 1 - lower_tail)
            .otherwise(upper_tail + odd_dof_correction)
        )

    return _let(F.array(statistic / 2, degrees / 2), tail_probability)


def kolmogorov_tail(squared_statistic: Column) -> Column:
    """Return the asymptotic two-sided Kolmogorov-Smirnov p-value at t = D^2 * n * m / (n + m)."""

    def tail_probability(t: Column) -> Column:
        series_sum = F.aggregate(
            F.expr("sequence(40, 1)"),
            F.lit(0.0),
            lambda acc, k: F.exp(-2 * k * k * t) - acc,
        )
        # Below 0.02 the series converges slowly, and the probability equals 1 to 25 decimal places.
        return F.when(t < 0.02, 1.0).when(
            t >= 0.02, F.least(2 * series_sum, F.lit(1.0))
        )

    return _let(squared_statistic, tail_probability)
