"""Time-based splits. All parts share one cutoff date, so no model trains on a date in another model's test set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SafetyCheckError, InputError
from shelfcast.operators.features import WARM_UP_ROWS, build_features
from shelfcast.operators.panel import PART_ATTRIBUTES
from shelfcast.settings import SplitSettings, require_fractions


@dataclass(frozen=True)
class Period:
    """A table's distinct dates in ascending order, each with its row count."""

    days: tuple[tuple[date, int], ...]

    @classmethod
    def of(cls, df: DataFrame) -> Period:
        """Build a period from the ``demand_date`` column. Collects one small row per date to the driver."""
        return cls(
            tuple(sorted(map(tuple, df.groupBy("demand_date").count().collect())))
        )

    @property
    def first(self) -> date:
        return self.days[0][0]

    @property
    def last(self) -> date:
        return self.days[-1][0]

    @property
    def row_count(self) -> int:
        return sum(count for _, count in self.days)

    def covers(self) -> Column:
        """Return a predicate that is true when ``demand_date`` falls within the period."""
        return F.expr(f"demand_date between date'{self.first}' and date'{self.last}'")

    def split(self, fraction: float) -> tuple[Period, Period]:
        """Split into the earliest ``fraction`` of dates (rounded down) and the rest, with at least one date in each."""
        require_fractions("a split fraction", fraction)
        date_count = len(self.days)
        if date_count < 2:
            raise InputError(
                f"a split in time needs at least two distinct dates, found {date_count}"
            )
        split_index = min(
            max(math.floor(Fraction(str(fraction)) * date_count), 1), date_count - 1
        )
        return Period(self.days[:split_index]), Period(self.days[split_index:])


def require_chronological_order(earlier: Period, later: Period) -> None:
    """Raise ``SafetyCheckError`` unless ``earlier`` ends strictly before ``later`` begins."""
    if earlier.last >= later.first:
        raise SafetyCheckError(
            f"the period ending {earlier.last} does not precede the one starting {later.first}"
        )


def _count_leading_rows(condition: str) -> Column:
    """Count the leading rows of a series that match a condition on ``day``, always including the warm-up rows."""
    return F.expr(f"greatest(size(filter(dates, day -> {condition})), {WARM_UP_ROWS})")


def build_complete_features(
    series: DataFrame, period: Period | None = None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the feature rows that have no null features, optionally limited to a period.

    Excludes warm-up rows and parts with missing attributes.
    """
    valid_series = series.dropna(subset=PART_ATTRIBUTES)
    if period is None:
        return build_features(valid_series, F.lit(WARM_UP_ROWS), keep=extra_columns)
    start = _count_leading_rows(f"day < date'{period.first}'")
    stop = _count_leading_rows(f"day <= date'{period.last}'")
    return build_features(valid_series, start, stop, extra_columns)


@dataclass(frozen=True)
class Holdout:
    """Demand series whose complete rows are split into a training period and a later test period.

    ``keep`` lists extra series columns to pass through to the feature rows.
    """

    series: DataFrame
    train: Period
    test: Period
    keep: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, series: DataFrame, train_fraction: float = SplitSettings.train_fraction
    ) -> Holdout:
        """Split ``series`` by date. It is scanned several times, so pass a table or a materialized DataFrame."""
        return cls(
            series, *Period.of(build_complete_features(series)).split(train_fraction)
        )

    @property
    def period(self) -> Period:
        """The combined training and test period."""
        return Period(self.train.days + self.test.days)

    @cached_property
    def horizon(self) -> int:
        """The maximum number of test rows for any part."""
        test_row_count = _count_leading_rows(
            f"day <= date'{self.test.last}'"
        ) - _count_leading_rows(f"day < date'{self.test.first}'")
        return (
            self.series.dropna(subset=PART_ATTRIBUTES)
            .agg(F.max(test_row_count))
            .first()[0]
        )

    def earlier(self, settings: SplitSettings = SplitSettings()) -> Holdout:
        """Return the holdout as of the end of the reference period."""
        reference, _ = self.period.split(settings.reference_fraction)
        return Holdout(self.series, *reference.split(settings.train_fraction))

    def rows(self) -> DataFrame:
        """Return the complete feature rows, labelled 'train' or 'test' in the ``side`` column."""
        split_label = F.when(self.train.covers(), "train").otherwise("test")
        return build_complete_features(self.series, self.period, self.keep).withColumn(
            "side", split_label
        )

    def train_rows(self) -> DataFrame:
        """Return the complete feature rows for the training period."""
        return build_complete_features(self.series, self.train, self.keep)

    def test_rows(self) -> DataFrame:
        """Return the complete feature rows for the test period."""
        return build_complete_features(self.series, self.test, self.keep)

    def histories(self) -> DataFrame:
        """Return each series with its training demand as ``history`` and its first demand pattern as ``route``."""
        history_length = (
            _count_leading_rows(f"day <= date'{self.train.last}'") - WARM_UP_ROWS
        )
        return (
            self.series.dropna(subset=PART_ATTRIBUTES)
            .withColumn("history_rows", history_length)
            .selectExpr(
                "*",
                f"slice(quantities, {WARM_UP_ROWS + 1}, history_rows) as history",
                f"slice(dates, {WARM_UP_ROWS + 1}, history_rows) as history_dates",
                "coalesce(patterns[0], part_pattern) as route",
            )
        )

    def period_bounds(self) -> dict[str, date]:
        """Return the start and end dates of both periods, keyed by the names used in run logs."""
        return {
            "train_start": self.train.first,
            "train_end": self.train.last,
            "test_start": self.test.first,
            "test_end": self.test.last,
        }


def summarize_splits(
    holdout: Holdout, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the date range and size of each period in the holdout, drift and calibration splits."""
    reference, current = holdout.period.split(settings.reference_fraction)
    calibration, evaluation = holdout.test.split(settings.calibration_fraction)
    periods = {
        ("holdout", "train"): holdout.train,
        ("holdout", "test"): holdout.test,
        ("drift", "reference"): reference,
        ("drift", "current"): current,
        ("calibration", "calibration"): calibration,
        ("calibration", "evaluation"): evaluation,
    }
    labels = [
        F.when(
            period.covers(),
            F.expr(f"struct('{split}' as split_name, '{side}' as side)"),
        )
        for (split, side), period in periods.items()
    ]
    daily_counts = (
        build_complete_features(holdout.series).groupBy("demand_date").count()
    )
    return (
        daily_counts.select("*", F.inline(F.array_compact(F.array(*labels))))
        .groupBy("split_name", "side")
        .agg(
            F.min("demand_date").alias("first_date"),
            F.max("demand_date").alias("last_date"),
            F.count("*").alias("date_count"),
            F.sum("count").alias("row_count"),
        )
    )
