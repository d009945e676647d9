"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from shelfcast.operators.decisions import DecisionRun
from shelfcast.operators.series_forecasts import (
    forecast_with_conformal_intervals,
    routed_forecast,
)
from shelfcast.plans import audit, features
from shelfcast.plans.inputs import CLOSED_FORM_SETTINGS, load_series
from tests.support import LARGE_DATA_OPTIONS, data_dir, session_options


@pytest.fixture
def plan_of(spark):
    def get_physical_plan(df: DataFrame) -> str:
        with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


def test_features_forecasts_and_backtest_avoid_shuffles_and_joins(
    plan_of, supplied_holdout
):
    projections = [
        supplied_holdout.rows(),
        forecast_with_conformal_intervals(
            supplied_holdout, CLOSED_FORM_SETTINGS.series
        ),
        DecisionRun(supplied_holdout, CLOSED_FORM_SETTINGS).policy_rows,
    ]
    for df in projections:
        assert not re.findall("Exchange|Join|Window|Python", plan_of(df))


def test_smoothing_udf_runs_once_and_is_pruned_when_unused(plan_of, supplied_holdout):
    forecast_df = routed_forecast(supplied_holdout)
    assert plan_of(forecast_df.filter("model != 'none'")).count("ArrowEvalPython") == 1
    assert "Python" not in plan_of(forecast_df.select("part_id", "lag_7"))


def test_ledger_is_shuffled_and_sorted_once(spark, plan_of):
    plan = plan_of(audit.movement_risk(spark, data_dir("sf0.001")))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_demand_lines_are_shuffled_once_without_prior_sort(spark, plan_of):
    with session_options(spark, LARGE_DATA_OPTIONS):
        plan = plan_of(load_series(spark, data_dir("sf0.001")))
    demand_subplan = plan[
        plan.index("collect_list") : plan.index("demand_history.parquet")
    ]
    assert (
        demand_subplan.count("Exchange") == 1
        and "Sort" not in demand_subplan.partition("Exchange")[2]
    )


def test_both_point_in_time_joins_handle_skew_without_forced_optimization(
    spark, plan_of
):
    skew_join_options = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_options(spark, LARGE_DATA_OPTIONS | skew_join_options):
        features_df = features.point_in_time_features(spark, data_dir("sf0.001"))
        features_df.collect()
        assert plan_of(features_df).count("skew=true") == 2
