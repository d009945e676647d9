"""Tests that features and time-based splits do not leak future data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SafetyCheckError, InputError
from shelfcast.operators.features import (
    FEATURES,
    LEAKAGE_FIELDS,
    build_features,
    select_model_features,
    check_training_readiness,
)
from shelfcast.operators.panel import build_parts_metadata
from shelfcast.operators.splits import Period, require_chronological_order
from tests.support import assert_same_rows, day, make_df, make_holdout


def period(start_offset: int, num_days: int) -> Period:
    return Period(tuple((day(start_offset + offset), 1) for offset in range(num_days)))


def test_features_ignore_current_and_future_demand_and_other_parts(spark):
    history = [offset % 11 for offset in range(40)]
    series = make_holdout(
        spark, {"calm": [*history, 1, 1], "spiking": [*history, 1e9, 1e9]}
    ).series
    control_features, spike_features = (
        build_features(series, stop=F.lit(41))
        .filter(F.col("part_id") == part_id)
        .select("demand_date", *FEATURES)
        for part_id in ("calm", "spiking")
    )
    assert_same_rows(control_features, spike_features)


def test_rolling_std_is_zero_for_constant_window_after_large_spike(spark):
    series = make_holdout(spark, {"a": [1e15] + [0.1] * 40}).series
    after_spike = build_features(series).filter(F.col("demand_date") > day(28))
    assert {row.rolling_std_28 for row in after_spike.collect()} == {0.0}


def test_split_boundaries_for_leap_year_after_warm_up():
    year = period(28, 337)
    train, test = year.split(0.75)
    assert train.last == date(2024, 10, 6)
    assert test.split(0.5)[0].last == date(2024, 11, 17)
    assert year.split(0.8)[0].last == date(2024, 10, 23)


@pytest.mark.parametrize(
    ("count", "fraction", "first_side"), [(2, 0.01, 1), (2, 0.99, 1), (100, 0.29, 29)]
)
def test_splits_are_non_empty_and_sized_by_fraction(count, fraction, first_side):
    assert [split.row_count for split in period(0, count).split(fraction)] == [
        first_side,
        count - first_side,
    ]


def test_split_requires_two_dates_with_complete_features(spark):
    with pytest.raises(InputError, match="two distinct dates"):
        make_holdout(spark, {"a": [1] * 29})


def test_rejects_overlapping_periods():
    require_chronological_order(period(0, 3), period(3, 3))
    with pytest.raises(SafetyCheckError):
        require_chronological_order(period(0, 3), period(2, 3))


@pytest.mark.parametrize("field", [*LEAKAGE_FIELDS, "quantity_demand"])
def test_rejects_leakage_fields_as_features(field):
    assert field not in select_model_features()
    with pytest.raises(InputError, match=field):
        select_model_features(["lag_7", field])


def test_training_readiness_reports_all_failure_reasons(spark):
    features = build_features(make_holdout(spark, {"a": [1] * 40}).series)
    assert check_training_readiness(features.limit(0)).first()[-2:] == (
        "empty;too_few_dates",
        False,
    )
    nan_target_df = features.withColumn("quantity_demand", F.lit(float("nan")))
    assert check_training_readiness(nan_target_df).first()[-2:] == (
        "null_features;non_finite_target",
        False,
    )


def test_parts_metadata_uses_defaults_for_missing_planning_columns(spark):
    schema = "part_id string, category_id string, supplier_id string, line_no long"
    catalogue = make_df(spark, schema, [("a", "1", "2", 0)])
    assert_same_rows(
        build_parts_metadata(catalogue), [("a", "1", "2", "unknown", 1, 0.0, None, 1)]
    )
