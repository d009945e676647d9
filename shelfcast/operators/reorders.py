"""Reorder recommendations per part: reorder point, order quantity and stockout risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.numeric import EPSILON, concat_matching_labels
from shelfcast.functions.scores import error_metrics
from shelfcast.operators.keyed import get_latest_rows, get_top_rows
from shelfcast.settings import CostSettings, ReorderSettings

# Output columns of the published recommendations. The order is fixed.
RECOMMENDATION_COLUMNS = (
    "part_id",
    "demand_pattern",
    "service_level",
    "z_score",
    "lead_time_days",
    "current_stock",
    "unit_cost",
    "forecast_mean_daily",
    "prediction_lower",
    "prediction",
    "prediction_upper",
    "demand_std_daily",
    "demand_during_lead_time",
    "safety_stock",
    "reorder_point",
    "annual_demand",
    "order_cost",
    "annual_holding_cost_per_unit",
    "eoq",
    "stockout_risk",
    "risk_level",
    "newsvendor_quantile",
    "selected_quantile_alpha",
    "selected_quantile_forecast_daily",
    "warnings",
)


def forecast_summary(intervals: DataFrame) -> DataFrame:
    """Aggregate each part's backtest forecasts and prediction intervals into inputs for the reorder calculation."""
    return intervals.groupBy("part_id").agg(
        F.expr("avg(prediction) as forecast_mean_daily"),
        F.expr("avg(prediction_lower) as prediction_lower"),
        F.expr("avg(prediction_upper) as prediction_upper"),
        F.expr("avg(selected_forecast) as selected_quantile_forecast_daily"),
        # These three are derived from the part's price and history, so they are constant within each part.
        F.expr("max(critical_ratio) as newsvendor_quantile"),
        F.expr("max(selected_level) as selected_quantile_alpha"),
        F.expr("max(demand_std) as demand_std_daily"),
    )


def _with_stockout_risk(
    df: DataFrame, stock: str, settings: ReorderSettings
) -> DataFrame:
    risk = inventory.stockout_risk(
        *map(
            F.col, ("forecast_mean_daily", "demand_std_daily", "lead_time_days", stock)
        )
    )
    risk_level = inventory.stockout_level(
        F.col("stockout_risk"), settings.low_risk, settings.high_risk
    )
    return df.withColumn("stockout_risk", risk).withColumn("risk_level", risk_level)


def _compute_reorder_metrics(
    summary: DataFrame, parts: DataFrame, settings: ReorderSettings, costs: CostSettings
) -> DataFrame:
    z_score = inventory.service_level_z(settings.service_level)
    mean = F.col("forecast_mean_daily")
    lead_days = F.col("lead_time_days")
    order_cost = F.lit(float(costs.order_cost))
    safety_stock = inventory.safety_stock(z_score, F.col("demand_std_daily"), lead_days)
    annual_demand = mean * inventory.DAYS_PER_YEAR
    holding_cost = F.col("unit_cost") * costs.holding_rate
    warnings = {
        "non_positive_lead_time": F.expr("lead_time_days <= 0"),
        "negative_current_stock": F.expr("current_stock < 0"),
        "non_positive_unit_cost": F.expr("unit_cost is null or unit_cost <= 0"),
    }
    return (
        summary.join(parts, "part_id", "left")
        .fillna({"lead_time_days": 1, "current_stock": 0.0})
        .withColumns(
            {
                "service_level": F.lit(settings.service_level),
                "z_score": F.lit(z_score),
                "prediction": mean,
                "demand_during_lead_time": mean * lead_days,
                "safety_stock": safety_stock,
                "reorder_point": inventory.reorder_point(
                    mean * lead_days, safety_stock
                ),
                "annual_demand": annual_demand,
                "order_cost": order_cost,
                "annual_holding_cost_per_unit": holding_cost,
                "eoq": inventory.economic_order_quantity(
                    annual_demand, order_cost, holding_cost
                ),
                "warnings": concat_matching_labels(warnings),
            }
        )
    )


def build_reorder_recommendations(
    summary: DataFrame,
    parts: DataFrame,
    settings: ReorderSettings = ReorderSettings(),
    costs: CostSettings = CostSettings(),
) -> DataFrame:
    """Compute safety stock, reorder point, order quantity and stockout risk for each part in a forecast summary.

    Parts with suspect master data still get a recommendation, with the issues listed in ``warnings``. A missing lead
    time defaults to one day and missing stock to zero.
    """
    metrics_df = _compute_reorder_metrics(summary, parts, settings, costs)
    return _with_stockout_risk(metrics_df, "current_stock", settings).selectExpr(
        *RECOMMENDATION_COLUMNS
    )


def get_top_reorders(recommendations: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most urgent recommendations, ranked by risk level, risk rounded to six decimals, then part ID."""
    order_by = [
        F.expr("array_position(array('low', 'medium', 'high'), risk_level)").desc(),
        F.round("stockout_risk", 6).desc(),
        F.asc("part_id"),
    ]
    return get_top_rows(recommendations, order_by, limit, "urgency_rank").select(
        "part_id",
        "urgency_rank",
        "demand_pattern",
        "current_stock",
        "prediction",
        "safety_stock",
        "reorder_point",
        "eoq",
        "stockout_risk",
        "risk_level",
    )


def aggregate_stock_on_hand(stock: DataFrame) -> DataFrame:
    """Deduplicate the lots in one stock snapshot and return the lot count and total quantity per part."""
    lots_df = stock.filter("id is not null").select(
        "id", "part_id", "quantity", "page_id", "record_pos"
    )
    return (
        get_latest_rows(lots_df, ["id"], ["page_id", "record_pos"])
        .filter("quantity >= 0")
        .groupBy("part_id")
        .agg(F.count("*").alias("lot_count"), F.sum("quantity").alias("live_stock"))
    )


def _with_live_stock(
    recommendations: DataFrame, on_hand: DataFrame, settings: ReorderSettings
) -> DataFrame:
    joined_df = recommendations.join(on_hand, "part_id", "left").fillna(
        0, ["lot_count", "live_stock"]
    )
    needs_reorder = F.col("reorder_point") - F.col("live_stock") > EPSILON
    return _with_stockout_risk(joined_df, "live_stock", settings).withColumn(
        "needs_reorder", needs_reorder
    )


def recheck_with_live_stock(
    recommendations: DataFrame,
    on_hand: DataFrame,
    settings: ReorderSettings = ReorderSettings(),
) -> DataFrame:
    """Re-evaluate recommendations against stock on hand instead of the catalogue's stock level."""
    return _with_live_stock(recommendations, on_hand, settings).select(
        "part_id",
        "lot_count",
        "live_stock",
        "reorder_point",
        "eoq",
        "stockout_risk",
        "risk_level",
        "needs_reorder",
    )


def compute_orders_due(
    forecasts: DataFrame,
    parts: DataFrame,
    on_hand: DataFrame,
    settings: ReorderSettings = ReorderSettings(),
    costs: CostSettings = CostSettings(),
) -> DataFrame:
    """What to order now, from each part's ``forecast_mean_daily`` and ``demand_std_daily`` and its stock on hand.

    A part below its reorder point gets its economic order quantity, or its shortfall if that is more, in whole units.
    A part without a lot has no stock.
    """
    order_quantity = F.ceil(
        F.greatest("eoq", F.col("reorder_point") - F.col("live_stock")) - EPSILON
    )
    return _with_live_stock(
        _compute_reorder_metrics(forecasts, parts, settings, costs), on_hand, settings
    ).select(
        "part_id",
        "forecast_mean_daily",
        "demand_std_daily",
        "lead_time_days",
        "live_stock",
        "safety_stock",
        "reorder_point",
        F.when(F.col("needs_reorder"), order_quantity)
        .otherwise(0)
        .alias("order_quantity"),
        "stockout_risk",
        "risk_level",
        "warnings",
    )


def compute_error_by_risk_level(
    backtest: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Aggregate errors by risk level and demand pattern to show whether urgent reorders rely on poor forecasts."""
    part_errors_df = backtest.groupBy("part_id", "demand_pattern").agg(
        F.expr("count(*) as days"),
        F.expr("count_if(quantity_demand != 0) as demand_days"),
        *error_metrics(F.col("quantity_demand"), F.col("prediction")),
    )
    return (
        part_errors_df.join(
            recommendations.select("part_id", "risk_level"), "part_id", "left"
        )
        .groupBy("risk_level", "demand_pattern")
        .agg(
            F.expr("count(*) as part_count"),
            F.expr("sum(days) as row_count"),
            F.expr("sum(days * mae) / sum(days) as mae"),
            F.expr("sqrt(sum(days * rmse * rmse) / sum(days)) as rmse"),
            F.expr("try_divide(sum(demand_days * mape), sum(demand_days)) as mape"),
        )
    )
