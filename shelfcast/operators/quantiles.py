"""Exact quantiles for groups too large for a single task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module counts the values,
ranks them with distributed running sums, and selects the target ranks with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.running import OrderedGroups


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the ``value`` column, returning one row per group and distinct value, including null.

    ``occurrences`` is the value's row count. ``smaller`` counts the group's non-null values below it, and
    ``value_count`` and ``value_sum`` are the count and sum of all its non-null values. Group the result by ``keys``
    and aggregate it with ``higher_quantile`` or ``linear_quantile``.
    """
    counts_df = df.groupBy(*keys, "value").agg(F.count("*").alias("occurrences"))
    non_null_count = F.expr("if(value is null, 0, occurrences)")
    groups = OrderedGroups.of(counts_df, keys, ["value"])
    totals = {"value_count": non_null_count, "value_sum": F.expr("value * occurrences")}
    return groups.scan(sums={"smaller": non_null_count}, totals=totals).rows


def _quantile_position(level: float, count: Column) -> Column:
    """Return a quantile's zero-based position, using decimal arithmetic to keep integer positions exact."""
    return F.lit(Decimal(str(level))) * (count - 1)


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("smaller") <= position, F.col("value")))


def higher_quantile(level: float) -> Column:
    """Return the value at the rounded-up quantile position, without interpolation (1 to 10 give 10 at level 0.9)."""
    return _value_at(F.ceil(_quantile_position(level, F.col("value_count"))))


def linear_quantile(level: float) -> Column:
    """Return the quantile, linearly interpolated between the two values adjacent to its position."""
    lower = _value_at(F.floor(_quantile_position(level, F.col("value_count"))))
    fraction = (_quantile_position(level, F.max("value_count")) % 1).cast("double")
    return lower + fraction * (higher_quantile(level) - lower)
