"""The decision pipeline from holdout to reorder recommendations, with all steps sharing one set of forecasts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import costs, intervals, policies, reorders
from shelfcast.operators.backtest import (
    QuantileForecast,
    build_backtest_frame,
    moving_window_quantiles,
    pinball_loss,
)
from shelfcast.operators.keyed import union_all
from shelfcast.operators.series_forecasts import forecast_with_conformal_intervals
from shelfcast.operators.splits import Holdout
from shelfcast.settings import Settings
from shelfcast.sources.folders import materialize
from shelfcast.threads import run_concurrently

# The raw bounds are the 10th and 90th percentiles.
_RAW_NOMINAL_COVERAGE = 0.8


def _as_scalar_struct(df: DataFrame) -> Column:
    return df.select(F.struct("*")).scalar()


class DecisionRun:
    """The outputs of a decision run, each built lazily from its dependencies on first access.

    Set ``store_backtest`` to materialize the forecasts once. This is worthwhile when they come from a trained
    model or when many outputs are read.
    """

    def __init__(
        self,
        holdout: Holdout,
        settings: Settings = Settings(),
        quantiles: QuantileForecast = moving_window_quantiles,
        store_backtest: bool = False,
    ) -> None:
        self.holdout = holdout
        self.settings = settings
        backtest = build_backtest_frame(holdout, quantiles, settings)
        self.backtest = materialize(backtest) if store_backtest else backtest

    @cached_property
    def halves(self) -> DataFrame:
        """The backtest labelled by ``side``: 'calibration' to tune widths and policies, 'evaluation' to score them."""
        calibration, _ = self.holdout.test.split(
            self.settings.splits.calibration_fraction
        )
        return self.backtest.withColumn(
            "side", F.when(calibration.covers(), "calibration").otherwise("evaluation")
        )

    @cached_property
    def widths(self) -> DataFrame:
        """The calibrated interval width for each demand pattern."""
        return intervals.compute_calibration_widths(
            self.halves, self.settings.intervals
        )

    @cached_property
    def intervals(self) -> DataFrame:
        """The backtest with calibrated prediction intervals, or raw intervals if calibration is disabled."""
        if not self.settings.intervals.calibrate:
            return intervals.with_uncalibrated_intervals(self.halves)
        return intervals.with_calibrated_intervals(self.halves, self.widths)

    @cached_property
    def coverage_verdict(self) -> DataFrame:
        """A single row indicating whether interval coverage is sufficient on the evaluation split."""
        return intervals.coverage_verdict(self.intervals, self.settings.intervals)

    @cached_property
    def interval_comparison(self) -> DataFrame:
        """Coverage and width of the raw, calibrated and conformal intervals."""
        interval_settings = self.settings.intervals
        methods = [
            (
                "raw",
                _RAW_NOMINAL_COVERAGE,
                intervals.compute_interval_coverage(
                    self.backtest, ["raw_lower", "raw_upper"]
                ),
            )
        ]
        if interval_settings.compare_conformal:
            conformal_df = forecast_with_conformal_intervals(
                self.holdout, self.settings.series, interval_settings.conformal_nominal
            )
            coverage = intervals.compute_interval_coverage(
                conformal_df, ["lower_bound", "upper_bound"], "route"
            )
            methods.append(("conformal", interval_settings.conformal_nominal, coverage))
        if interval_settings.calibrate:
            evaluation_df = self.intervals.filter("side = 'evaluation'")
            coverage = intervals.compute_interval_coverage(
                evaluation_df, ["prediction_lower", "prediction_upper"]
            )
            methods.append(("calibrated", interval_settings.nominal, coverage))
        coverage_by_method = union_all(
            coverage.withColumns({"method": F.lit(method), "nominal": F.lit(nominal)})
            for method, nominal, coverage in methods
        )
        return coverage_by_method.select(
            "method",
            "is_total",
            "demand_pattern",
            "nominal",
            "row_count",
            "coverage",
            "average_width",
        )

    @cached_property
    def pinball_loss(self) -> DataFrame:
        """The pinball loss of each quantile forecast and of the selected forecast."""
        return pinball_loss(self.backtest, self.settings.quantiles.levels)

    @cached_property
    def cost_sensitivity(self) -> DataFrame:
        """The cost of the newsvendor policy versus the best baseline in each cost scenario."""
        return costs.cost_sensitivity(
            self.backtest, self.settings.costs, self.settings.quantiles.levels
        )

    @cached_property
    def policy_rows(self) -> DataFrame:
        """The backtest with policy input columns and the fixed policy's stock quantity."""
        return policies.with_policy_inputs(
            self.halves, self.settings.costs, self.settings.reorders.service_level
        )

    @cached_property
    def chosen_policies(self) -> DataFrame:
        """The lowest-cost policy for each demand pattern on the calibration split."""
        calibration_df = self.policy_rows.filter("side = 'calibration'")
        return materialize(
            policies.search_policies(
                calibration_df, self.settings.policies, self.settings.costs
            )
        )

    @cached_property
    def optimized_rows(self) -> DataFrame:
        """``policy_rows`` with the selected policy's stock quantity."""
        return policies.with_optimized_quantity(
            self.policy_rows, self.chosen_policies, self.settings.policies
        )

    @cached_property
    def policy_evaluation(self) -> DataFrame:
        """The costs of the selected and alternative policies on the evaluation split."""
        return policies.policy_evaluation(
            self.optimized_rows.filter("side = 'evaluation'"), self.settings.costs
        )

    @cached_property
    def policy_review(self) -> DataFrame:
        """The review of the selected policies, after verifying that the search did not modify the forecasts."""
        policies.require_same_forecasts(self.backtest, self.optimized_rows)
        return policies.policy_review(
            self.policy_evaluation, self.settings.policies, self.settings.costs
        )

    @cached_property
    def forecast_summary(self) -> DataFrame:
        """The forecasts and interval bounds, aggregated to one row per part."""
        return reorders.forecast_summary(self.intervals)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Reorder recommendations per part at the configured service level, regardless of the policy search."""
        parts = self.holdout.series.selectExpr(
            "part_id",
            "part_pattern as demand_pattern",
            "lead_time_days",
            "current_stock",
            "unit_cost",
        )
        settings = self.settings
        return reorders.build_reorder_recommendations(
            self.forecast_summary, parts, settings.reorders, settings.costs
        )

    def _policy_warnings(self) -> Column:
        return (
            self.policy_review.select("warnings").scalar()
            if self.settings.policies.search
            else F.lit("")
        )

    @cached_property
    def report(self) -> DataFrame:
        """A single-row summary of the run's date ranges, row counts, key metrics and warnings."""
        spark = self.backtest.sparkSession
        recommendations, policy_warnings = run_concurrently(
            spark, lambda: self.recommendations, self._policy_warnings
        )
        part_counts = recommendations.selectExpr(
            "count(*) as parts", "count_if(risk_level = 'high') as high_risk"
        )
        summary_df = spark.range(1, numPartitions=1).select(
            _as_scalar_struct(part_counts).alias("advice"),
            _as_scalar_struct(self.coverage_verdict).alias("verdict"),
            _as_scalar_struct(
                self.cost_sensitivity.filter(F.col("scenario") == costs.BASE_SCENARIO)
            ).alias("base"),
            _as_scalar_struct(
                self.pinball_loss.filter("forecast_name = 'selected'")
            ).alias("selected"),
            policy_warnings.alias("policy_warnings"),
        )
        warnings_sql = "array_append(split(policy_warnings, ';'), if(base.large_reduction, 'large_reduction_base', ''))"
        return summary_df.selectExpr(
            *[
                f"date'{day}' as {name}"
                for name, day in self.holdout.period_bounds().items()
            ],
            "selected.row_count as backtest_rows",
            "advice.parts as recommendation_rows",
            "advice.high_risk as high_risk_parts",
            "verdict.coverage",
            "verdict.average_width",
            "verdict.coverage_ok",
            "base.best_baseline",
            "base.reduction_pct",
            "selected.loss as selected_loss",
            f"array_join(sort_array(array_remove({warnings_sql}, '')), ';') as warnings",
        )
