"""Numeric and labelling column helpers. NaN and infinite values are treated as missing."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point tolerance. Smaller differences are ignored, and smaller probabilities are reported as 0.
EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite, propagating nulls. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0.0))


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def reduction_pct(baseline: Column, new: Column) -> Column:
    """Return the percentage reduction from ``baseline`` to ``new``, or 0 if the baseline is not positive."""
    return F.when(baseline > 0, 100 * (baseline - new) / baseline).otherwise(0.0)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the matching labels in order, separated by ';'. Returns an empty string if none match."""
    return F.concat_ws(
        ";", *[F.when(condition, label) for label, condition in conditions.items()]
    )
