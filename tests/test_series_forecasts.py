"""Test exponential smoothing and model routing on series with known future values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.operators.series_forecasts import (
    forecast_with_conformal_intervals,
    routed_forecast,
)
from shelfcast.plans.forecasts import (
    auto_ets,
    forecast_ahead,
    model_leaderboard,
    smoothing_intervals,
)
from shelfcast.plans.inputs import CLOSED_FORM_SETTINGS
from shelfcast.reference_sql import reference_sql
from tests.support import (
    assert_same_rows,
    data_dir,
    day,
    make_demand_rows,
    make_holdout,
    append_parquet_file,
    run_sql,
)

DAYS = 200
WEEK = [20, 24, 22, 26, 30, 9, 5]
PATTERNS = {"sparse": "intermittent", "lumpy": "lumpy"}


@pytest.fixture(scope="module")
def series():
    rng = random.Random(9)
    return {
        "constant": [4.2] * DAYS,
        "zero": [0] * DAYS,
        "weekly": [WEEK[offset % 7] for offset in range(DAYS)],
        "trend": [10 + 0.5 * offset for offset in range(DAYS)],
        "gappy": [
            None if 60 < offset < 100 or offset % 17 == 0 else WEEK[offset % 7]
            for offset in range(DAYS)
        ],
        "broken_trend": [
            None if 40 <= offset < 140 else 10 + 0.5 * offset for offset in range(DAYS)
        ],
        "noisy": [
            WEEK[offset % 7] + 0.1 * offset + rng.gauss(0, 1) for offset in range(DAYS)
        ],
        "stepped": [10 if offset < 120 else 50 for offset in range(DAYS)],
        "overflowing": [1e200 * (offset % 3) for offset in range(DAYS)],
        "sparse": [6 * (offset % 4 == 3) for offset in range(DAYS)],
        "lumpy": [3] * DAYS,
    }


@pytest.fixture(scope="module")
def outcomes(spark, series):
    abs_error = F.abs(F.col("quantity_demand") - F.col("forecast"))
    mae_df = (
        routed_forecast(make_holdout(spark, series, PATTERNS))
        .groupBy("part_id", "model")
        .agg(F.avg(abs_error))
    )
    return {part_id: (model, mae) for part_id, model, mae in mae_df.collect()}


@pytest.mark.parametrize(
    ("part_id", "model", "most_error"),
    [
        ("constant", "ETS(A,N,N)", 0),
        ("zero", "ETS(A,N,N)", 0),
        ("stepped", "ETS(A,N,N)", 1e-6),
        ("trend", "ETS(A,A,N)", 1e-6),
        ("broken_trend", "ETS(A,A,N)", 1e-6),
        ("weekly", "ETS(A,N,A)", 1e-6),
        ("gappy", "ETS(A,N,A)", 1e-6),
        ("noisy", "ETS(A,A,A)", 1.0),
    ],
)
def test_smoothing_selects_expected_ets_model(outcomes, part_id, model, most_error):
    assert outcomes[part_id][0] == model
    assert outcomes[part_id][1] <= most_error


def test_non_ets_series_are_routed_to_expected_models(outcomes):
    assert outcomes["overflowing"][0] == "seasonal_naive"
    assert outcomes["sparse"][0] == "croston"
    assert outcomes["lumpy"] == ("none", 3)


def test_forecast_depends_only_on_own_training_data(spark, series):
    modified_series = {"noisy": series["noisy"][:-40] + [999] * 40}
    baseline_df, isolated_df = (
        routed_forecast(make_holdout(spark, dataset))
        .filter("part_id = 'noisy'")
        .select("demand_date", "forecast")
        for dataset in (series, modified_series)
    )
    assert_same_rows(baseline_df, isolated_df)


def test_smoothing_conformal_interval_width_reflects_noise(spark, series):
    intervals_df = forecast_with_conformal_intervals(
        make_holdout(spark, {name: series[name] for name in ("trend", "noisy")})
    )
    widths = dict(
        intervals_df.groupBy("part_id")
        .agg(F.expr("avg(upper_bound - lower_bound)"))
        .collect()
    )
    assert widths["trend"] == approx(0, abs=1e-6)
    assert 1 < widths["noisy"] < 6


def test_smoothing_covers_seasonal_naive_rows_with_one_model_per_part(spark):
    input_dir = data_dir("sf0.01")
    rows = auto_ets(spark, input_dir).collect()
    sql = f"SELECT part_id, demand_date, step FROM ({reference_sql('routed_forecast')}) WHERE model = 'seasonal_naive'"
    assert_same_rows(
        [row[:3] for row in rows],
        [row.values() for row in run_sql(sql, input_dir).to_pylist()],
    )
    assert len({(row.part_id, row.model) for row in rows}) == len(
        {row.part_id for row in rows}
    )


def test_smoothing_outperforms_seasonal_naive_on_holdout(spark):
    leaderboard = {
        row.model: row for row in model_leaderboard(spark, data_dir("sf0.01")).collect()
    }
    assert set(leaderboard) == {"auto_ets", "seasonal_naive", "croston", "croston_sba"}
    assert leaderboard["auto_ets"].row_count == leaderboard["seasonal_naive"].row_count
    assert (
        leaderboard["auto_ets"].mae_rank == 1
        and leaderboard["auto_ets"].mae < 0.9 * leaderboard["seasonal_naive"].mae
    )


def test_conformal_intervals_match_hand_computed_values(spark):
    # 21 of the 28 complete days are training data. The seasonal naive refits forecast 10 and 14, with errors 4 and 1.
    holdout = make_holdout(spark, {"a": [10] * 35 + [14] * 7 + [15] * 14})
    intervals_df = forecast_with_conformal_intervals(
        holdout, CLOSED_FORM_SETTINGS.series
    )
    assert_same_rows(
        intervals_df.select("error_1", "error_2", "lower_bound", "upper_bound"),
        [(1.0, 4.0, 11.9, 18.1)] * 7,
    )


def test_smoothing_narrows_intervals_and_maintains_coverage(spark, supplied_holdout):
    naive_df = forecast_with_conformal_intervals(
        supplied_holdout, CLOSED_FORM_SETTINGS.series
    ).filter("model = 'seasonal_naive'")
    naive_df = naive_df.selectExpr(
        "part_id", "demand_date", "upper_bound - lower_bound as naive_width"
    )
    coverage, is_narrower, nulls_match = (
        smoothing_intervals(spark, data_dir("sf0.01"))
        .join(naive_df, ["part_id", "demand_date"])
        .selectExpr(
            "avg(int(quantity_demand between lower_bound and upper_bound))",
            "avg(upper_bound - lower_bound) < avg(naive_width)",
            "every(isnull(error_1) = isnull(naive_width) and isnull(upper_bound) = isnull(naive_width))",
        )
        .first()
    )
    assert 0.45 < coverage < 0.85 and is_narrower and nulls_match


def test_forecast_ahead_selects_model_by_demand_class(spark, tmp_path):
    series = {
        "constant": [4] * 7,
        "falling": [20 - offset for offset in range(20)],
        "short": [1, 9],
        "idle": [0] * 9,
        # Smoothed demand size: 0.9 * 4 + 0.1 * 8 = 4.4. Smoothed inter-demand interval: 0.9 * 2 + 0.1 * 4 = 2.2.
        "sparse": [0, 4, 0, 0, 0, 8],
    }
    append_parquet_file(tmp_path, "part_master", [])
    base_dir = append_parquet_file(tmp_path, "demand_history", make_demand_rows(series))
    forecast_ahead(spark, base_dir, base_dir, horizon=3)
    forecast_df = spark.read.parquet(f"{base_dir}/forecasts")
    assert forecast_df.count() == 15
    assert_same_rows(
        forecast_df.filter("step = 3").drop("step"),
        [
            ("constant", day(9), "smooth", "ETS(A,N,N)", 4.0),
            ("falling", day(22), "smooth", "ETS(A,A,N)", 0.0),
            ("short", day(4), "erratic", "none", 0.0),
            ("idle", day(11), "no_demand", "none", 0.0),
            ("sparse", day(8), "intermittent", "croston_sba", 0.95 * 4.4 / 2.2),
        ],
    )
