"""Prediction intervals calibrated on the first half of a backtest and evaluated on the second.

The ``side`` column identifies each backtest row's split: 'calibration' or 'evaluation'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative
from shelfcast.functions.scores import is_covered
from shelfcast.operators.quantiles import higher_quantile, rank_values
from shelfcast.settings import IntervalSettings
from shelfcast.sources.folders import materialize

# Evaluation rows get a null residual, so aggregates ignore them but their patterns still get a width.
_RESIDUAL = "if(side = 'calibration', abs(quantity_demand - prediction), null)"


def _apply_width_fallback(
    widths_df: DataFrame, settings: IntervalSettings
) -> DataFrame:
    """Fall back to the overall width (the null-pattern row) for patterns with too few calibration rows."""
    materialized_df = materialize(widths_df)
    overall = F.zeroifnull(
        materialized_df.filter("demand_pattern is null").select("width").scalar()
    )
    return (
        materialized_df.filter("demand_pattern is not null")
        .withColumns(
            {
                "own_width": F.col("calibration_rows") >= settings.min_group_rows,
                "overall_width": overall,
            }
        )
        .selectExpr(
            "demand_pattern",
            "calibration_rows",
            "own_width",
            "if(own_width, width, overall_width) as width",
            "overall_width",
        )
    )


def compute_calibration_widths(
    backtest_df: DataFrame, settings: IntervalSettings = IntervalSettings()
) -> DataFrame:
    """Compute each demand pattern's width as the exact nominal quantile of its absolute calibration residuals."""
    residuals_df = backtest_df.selectExpr(
        "explode(array(demand_pattern, null)) as demand_pattern",
        f"{_RESIDUAL} as value",
    )
    widths_df = (
        rank_values(residuals_df, ["demand_pattern"])
        .groupBy("demand_pattern")
        .agg(
            F.max("value_count").alias("calibration_rows"),
            higher_quantile(settings.nominal).alias("width"),
        )
    )
    return _apply_width_fallback(widths_df, settings)


def compute_calibration_widths_approx(
    backtest_df: DataFrame,
    settings: IntervalSettings = IntervalSettings(),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the widths using mergeable quantile sketches, with relative rank error at most ``rank_error``."""
    residual = F.expr(_RESIDUAL)
    widths_df = backtest_df.rollup("demand_pattern").agg(
        F.count(residual).alias("calibration_rows"),
        F.percentile_approx(residual, settings.nominal, round(2 / rank_error)).alias(
            "width"
        ),
    )
    return _apply_width_fallback(widths_df, settings)


def _with_bounds(df: DataFrame, lower: Column, upper: Column) -> DataFrame:
    covered = is_covered(F.col("quantity_demand"), lower, upper)
    return df.withColumns(
        {"prediction_lower": lower, "prediction_upper": upper, "covered": covered}
    )


def with_calibrated_intervals(
    backtest_df: DataFrame, widths_df: DataFrame
) -> DataFrame:
    """Add bounds at each prediction plus or minus its pattern's width, clipping the lower bound at 0."""
    joined_df = backtest_df.join(
        widths_df.select("demand_pattern", "width"), "demand_pattern", "left"
    )
    return _with_bounds(
        joined_df,
        non_negative(F.expr("prediction - width")),
        F.expr("prediction + width"),
    )


def with_uncalibrated_intervals(backtest_df: DataFrame) -> DataFrame:
    """Add prediction intervals from the raw quantile bounds, without calibration."""
    return _with_bounds(backtest_df, F.col("raw_lower"), F.col("raw_upper"))


def compute_interval_coverage(
    df: DataFrame, bounds: Sequence[str], pattern_col: str = "demand_pattern"
) -> DataFrame:
    """Compute coverage and mean width, per pattern and overall, for rows where both ``bounds`` are non-null."""
    renamed_df = df.select(pattern_col, "quantity_demand", *bounds).toDF(
        "pattern", "actual", "lower", "upper"
    )
    actual = F.col("actual")
    lower = F.col("lower")
    upper = F.col("upper")
    is_complete = F.expr("pattern is not null and actual + lower + upper is not null")
    metrics_df = renamed_df.select(
        "pattern",
        F.when(is_complete, is_covered(actual, lower, upper).cast("int")).alias(
            "covered"
        ),
        F.when(is_complete, non_negative(upper - lower)).alias("width"),
    )
    # A rollup on empty input has no grand total, so append an all-null row that the aggregates ignore.
    padded_df = metrics_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return (
        padded_df.rollup("pattern")
        .agg(
            F.expr("grouping(pattern) = 1 as is_total"),
            F.expr("count(covered) as row_count"),
            F.expr("avg(covered) as coverage"),
            F.expr("avg(width) as average_width"),
        )
        .filter("is_total or row_count > 0")
        .withColumn("demand_pattern", F.expr("if(is_total, 'all', pattern)"))
        .select("is_total", "demand_pattern", "row_count", "coverage", "average_width")
    )


def coverage_verdict(
    intervals_df: DataFrame, settings: IntervalSettings = IntervalSettings()
) -> DataFrame:
    """Summarize the evaluation split in one row.

    ``coverage_ok`` is false if calibration is enabled and coverage is below the minimum on a large enough sample.
    """
    totals_df = intervals_df.filter("side = 'evaluation'").selectExpr(
        "count(*) as row_count",
        "avg(int(covered)) as coverage",
        "avg(prediction_upper - prediction_lower) as average_width",
    )
    has_low_coverage = (F.col("row_count") >= settings.guard_rows) & (
        F.col("coverage") < settings.min_coverage
    )
    return totals_df.withColumn(
        "coverage_ok", ~(has_low_coverage & F.lit(settings.calibrate))
    )
