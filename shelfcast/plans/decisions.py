"""Queries for each step from forecasts to reorder recommendations.

They use rolling-window quantiles, which need no training. The replenishment job runs the same steps on quantiles
from a trained model.
"""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import costs, intervals, pages, reorders
from shelfcast.operators.backtest import history_std
from shelfcast.operators.decisions import DecisionRun
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.operators.series_forecasts import forecast_ahead
from shelfcast.plans.inputs import (
    CLOSED_FORM_SETTINGS,
    load_holdout,
    load_parts,
    load_series,
)
from shelfcast.sources.files import write_document
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import read_table

logger = logging.getLogger(__name__)


def _build_decision_run(
    spark: SparkSession, data_dir: str, store_backtest: bool = False
) -> DecisionRun:
    return DecisionRun(
        load_holdout(spark, data_dir),
        CLOSED_FORM_SETTINGS,
        store_backtest=store_backtest,
    )


def backtest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows with quantile forecasts, unit costs, the newsvendor quantity and four baselines."""
    return _build_decision_run(spark, data_dir).backtest.drop(
        "demand_std", "lead_time_days"
    )


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pinball loss at fixed quantile levels and at each row's cost-based level."""
    return _build_decision_run(spark, data_dir).pinball_loss


def calibration_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90% residual width per demand pattern on the first half of the holdout."""
    return _build_decision_run(spark, data_dir).widths


def calibration_widths_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the calibration widths using quantile sketches, with at most 0.1% rank error."""
    return intervals.compute_calibration_widths_approx(
        _build_decision_run(spark, data_dir).halves
    )


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts with calibrated 90% prediction intervals. Log a warning if coverage is too low."""
    run = _build_decision_run(spark, data_dir)
    coverage_check = run.coverage_verdict.first()
    if not coverage_check.coverage_ok:
        logger.warning(
            "intervals cover only %.3f of %d evaluation rows",
            coverage_check.coverage,
            coverage_check.row_count,
        )
    return run.intervals.select(
        *PANEL_KEY,
        "demand_pattern",
        "side",
        "quantity_demand",
        "prediction",
        "width",
        "prediction_lower",
        "prediction_upper",
        "covered",
    )


def interval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and width of raw, calibrated and conformal intervals, overall and by demand pattern."""
    return _build_decision_run(spark, data_dir).interval_comparison


def cost_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout cost of the newsvendor forecast and of each baseline."""
    return costs.cost_backtest(_build_decision_run(spark, data_dir).backtest)


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost backtest for several ratios of shortage to holding cost."""
    return _build_decision_run(spark, data_dir).cost_sensitivity


def policy_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed policy's stock quantity for each test day."""
    return _build_decision_run(spark, data_dir).policy_rows.select(
        *PANEL_KEY, "demand_std", "lead_days", "eoq", "fixed_quantity"
    )


def policy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-cost policy out of 64 for each demand pattern on the calibration set."""
    return _build_decision_run(spark, data_dir).chosen_policies


def policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of the selected policies, the fixed policy and the baselines on the evaluation set."""
    evaluation = _build_decision_run(spark, data_dir).policy_evaluation
    return evaluation.select(
        "scenario", "policy", "total_cost", "reduction_pct", "is_best_baseline"
    )


def policy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost savings of the selected policies, with warnings where they may not be robust."""
    return _build_decision_run(spark, data_dir).policy_review


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the holdout forecasts and training demand variability for each part."""
    return _build_decision_run(spark, data_dir).forecast_summary


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock, reorder point, order quantity and stockout risk for each part with a forecast."""
    return _build_decision_run(spark, data_dir).recommendations


def top_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most urgent reorder recommendations."""
    return reorders.get_top_reorders(reorder_recommendations(spark, data_dir))


def _load_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorders.aggregate_stock_on_hand(
        pages.get_latest_snapshot(
            read_table(spark, data_dir, "api_pages"), "stock_records"
        )
    )


def live_stock_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck the reorder recommendations against the stock lots in the latest ingested snapshot."""
    return reorders.recheck_with_live_stock(
        reorder_recommendations(spark, data_dir), _load_stock_on_hand(spark, data_dir)
    )


def reorder_ahead(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Compute today's order for each part from its future demand forecast and the latest ingested stock.

    Uses the full history with no holdout. The mean forecast over the horizon is used as the daily demand for the
    entire lead time, regardless of its length.
    """
    series = materialize(load_series(spark, data_dir))
    mean_forecasts = (
        forecast_ahead(series, horizon)
        .groupBy("part_id")
        .agg(F.avg("forecast").alias("forecast_mean_daily"))
    )
    histories = series.withColumnRenamed("quantities", "history")
    demand_stats = mean_forecasts.join(
        histories.select("part_id", history_std().alias("demand_std_daily")), "part_id"
    )
    return reorders.compute_orders_due(
        demand_stats, load_parts(spark, data_dir), _load_stock_on_hand(spark, data_dir)
    )


def error_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors by stockout risk level and demand pattern."""
    run = _build_decision_run(spark, data_dir)
    return reorders.compute_error_by_risk_level(run.backtest, run.recommendations)


def decision_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a single-row summary of a decision run and write it as JSON along with the cost assumptions."""
    run = _build_decision_run(spark, data_dir, store_backtest=True)
    report = materialize(run.report)
    document = {**report.first().asDict(), "assumptions": asdict(run.settings.costs)}
    write_document(
        spark, document, f"{output_dir or make_scratch_folder(spark)}/decision_report"
    )
    return report
