"""Tests for ``DecisionRun`` with non-default settings, its safety checks, and the replenishment job."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SafetyCheckError
from shelfcast.operators.costs import cost_backtest
from shelfcast.operators.decisions import DecisionRun
from shelfcast.operators.intervals import compute_calibration_widths_approx
from shelfcast.operators.policies import policy_review, require_same_forecasts
from shelfcast.operators.reorders import compute_orders_due
from shelfcast.plans import decisions, forecasts
from shelfcast.plans.inputs import CLOSED_FORM_SETTINGS
from shelfcast.settings import CostSettings, IntervalSettings
from shelfcast.sources.files import read_csv
from tests.support import assert_same_rows, data_dir, make_df, make_holdout


@pytest.fixture(scope="module")
def run(supplied_holdout):
    return DecisionRun(supplied_holdout, CLOSED_FORM_SETTINGS)


def test_approximate_widths_are_within_rank_error_bound(run):
    calibration = run.halves.filter("side = 'calibration'")
    rows = calibration.selectExpr(
        "demand_pattern", "abs(quantity_demand - prediction)"
    ).collect()

    def assert_within_rank_error(width, residuals):
        sorted_residuals = sorted(residuals)
        max_rank = len(residuals) - 1
        rank = math.ceil(0.9 * max_rank)
        tolerance = math.ceil(0.001 * len(residuals)) + 1
        assert (
            sorted_residuals[max(rank - tolerance, 0)]
            <= width
            <= sorted_residuals[min(rank + tolerance, max_rank)]
        )

    for row in compute_calibration_widths_approx(run.halves.repartition(6)).collect():
        pattern_residuals = [
            residual for pattern, residual in rows if pattern == row.demand_pattern
        ]
        assert row.calibration_rows == len(pattern_residuals)
        assert_within_rank_error(
            row.width,
            (
                pattern_residuals
                if len(pattern_residuals) >= 100
                else [residual for _, residual in rows]
            ),
        )


def test_evaluation_demand_does_not_leak_into_widths_or_policies(spark):
    history = [offset % 9 for offset in range(140)]
    control_run, spike_run = (
        DecisionRun(
            make_holdout(spark, {"a": history + [demand] * 10}), CLOSED_FORM_SETTINGS
        )
        for demand in (1, 500)
    )
    assert_same_rows(control_run.widths, spike_run.widths)
    assert_same_rows(control_run.chosen_policies, spike_run.chosen_policies)


def test_tie_break_selects_first_baseline_and_smallest_policy(spark):
    zero_demand_run = DecisionRun(
        make_holdout(spark, {"a": [0] * 80}), CLOSED_FORM_SETTINGS
    )
    assert_same_rows(
        cost_backtest(zero_demand_run.backtest)
        .filter("is_best_baseline")
        .select("policy"),
        [("lag_7",)],
    )
    assert zero_demand_run.chosen_policies.first()[2:5] == (0.85, 0.75, 0.5)


def test_run_with_calibration_disabled_and_custom_scenarios(supplied_holdout):
    costs = CostSettings(
        scenarios={"low": 0.1, "medium": 1.0, "high": 9.0},
        baselines=("moving_average_28",),
    )
    settings = replace(
        CLOSED_FORM_SETTINGS, intervals=IntervalSettings(calibrate=False), costs=costs
    )
    custom_run = DecisionRun(supplied_holdout, settings)
    assert custom_run.intervals.filter(
        "prediction_lower != raw_lower or prediction_upper != raw_upper"
    ).isEmpty()
    assert custom_run.coverage_verdict.first().coverage_ok
    median_levels = custom_run.cost_sensitivity.filter(
        "best_baseline = 'moving_average_28'"
    ).select("scenario", "median_level")
    assert dict(median_levels.collect()) == {
        "base": 0.9,
        "low": 0.1,
        "medium": 0.5,
        "high": 0.9,
    }


def test_rejects_modified_or_duplicate_forecasts(run):
    perturbed = run.backtest.withColumn("prediction", F.col("prediction") + 1e-9)
    for modified in (perturbed, run.backtest.union(run.backtest)):
        with pytest.raises(SafetyCheckError):
            require_same_forecasts(run.backtest, modified)


def test_backtest_costs_match_hand_computed_values(spark):
    schema = "quantity_demand double, under_cost double, over_cost double, selected_forecast double, lag_7 double"
    df = make_df(
        spark, f"{schema}, series double", [(10, 4, 1, 12, 7, 10), (5, 2, 0.5, 4, 9, 0)]
    )
    assert_same_rows(
        cost_backtest(df, CostSettings(baselines=("lag_7", "series"))),
        [
            ("newsvendor", 2.0, 2.0, 4.0, 0.0, False),
            ("lag_7", 12.0, 2.0, 14.0, 100 * 10 / 14, False),
            ("series", 10.0, 0.0, 10.0, 60.0, True),
        ],
    )


@pytest.mark.parametrize(
    "rows, mean, vs_fixed, vs_baseline, warnings",
    [
        (1000, 9.0, (2.0, 5.0, 9.0), (10.0, 20.0, 49.0), ""),
        (
            999,
            10.0,
            (-4.0, 0.0, 9.0),
            (10.0, 20.0, 50.0),
            "gain_concentrated_high;large_reduction_high;no_gain_low;no_gain_medium;quantity_increase;small_sample",
        ),
    ],
)
def test_policy_review_warning_thresholds(
    spark, rows, mean, vs_fixed, vs_baseline, warnings
):
    evaluation = [
        (scenario, rows, *policy)
        for scenario, fixed, baseline in zip(
            ("low", "medium", "high"), vs_fixed, vs_baseline
        )
        for policy in (
            ("optimized", mean, 0.0, False),
            ("fixed", 8.0, fixed, False),
            ("series", 5.0, baseline, True),
            ("lag_7", 5.0, 99.0, False),
        )
    ]
    schema = "scenario string, row_count long, policy string, mean_quantity double, reduction_pct double"
    review = policy_review(
        make_df(spark, f"{schema}, is_best_baseline boolean", evaluation)
    )
    assert_same_rows(
        review,
        [
            (
                rows,
                *vs_fixed[::2],
                *vs_baseline[::2],
                8.0,
                mean,
                12.5 * (mean - 8),
                warnings,
            )
        ],
    )


def test_approximate_widths_query_is_close_to_exact_query(spark):
    exact, approximate = (
        {
            row.demand_pattern: row.width
            for row in query(spark, data_dir("sf0.01")).collect()
        }
        for query in (decisions.calibration_widths, decisions.calibration_widths_approx)
    )
    assert approximate == pytest.approx(exact, rel=0.1)


def test_order_quantity_is_eoq_or_shortfall(spark):
    # At a constant 10 units/day, EOQ = sqrt(2 * 3650 * 50 / 36.5) = 100 and the reorder point is 10 * lead_time_days.
    catalogue = [
        ("low", 5, 73.0),
        ("far", 30, 73.0),
        ("enough", 5, 73.0),
        ("unpriced", 5, None),
    ]
    parts = make_df(
        spark, "part_id string, lead_time_days long, unit_cost double", catalogue
    )
    demand_forecast = parts.selectExpr(
        "part_id", "10d as forecast_mean_daily", "0d as demand_std_daily"
    )
    stock_rows = [
        ("low", 1, 20.0),
        ("far", 2, 40.5),
        ("enough", 1, 50.0),
        ("unplanned", 1, 3.0),
    ]
    on_hand = make_df(
        spark, "part_id string, lot_count long, live_stock double", stock_rows
    )
    costs = CostSettings(order_cost=50.0, holding_rate=0.5)
    orders = compute_orders_due(
        demand_forecast,
        parts.withColumn("current_stock", F.lit(999.0)),
        on_hand,
        costs=costs,
    )
    expected = [("low", 100), ("far", 260), ("enough", 0), ("unpriced", 50)]
    assert_same_rows(orders.select("part_id", "order_quantity"), expected)


def test_reorder_ahead_uses_forecast_and_covers_reorder_point(spark):
    dataset_dir = data_dir("sf0.01")
    mean_forecasts = dict(
        forecasts.forecast_ahead(spark, dataset_dir)
        .groupBy("part_id")
        .avg("forecast")
        .collect()
    )
    orders = decisions.reorder_ahead(spark, dataset_dir).collect()
    assert len(orders) == len(mean_forecasts) and any(
        row.order_quantity for row in orders
    )
    for row in orders:
        assert row.forecast_mean_daily == pytest.approx(mean_forecasts[row.part_id])
        assert row.live_stock + row.order_quantity >= row.reorder_point - 1e-6
