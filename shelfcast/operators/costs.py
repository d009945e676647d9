"""Backtest the cost of stocking policies. Days are evaluated independently, with no inventory carryover."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.inventory import overage, shortage
from shelfcast.functions.numeric import EPSILON, reduction_pct
from shelfcast.operators.backtest import with_newsvendor_choice
from shelfcast.settings import CostSettings, QuantileSettings

BASE_SCENARIO = "base"


def with_scenarios(
    df: DataFrame, cost_ratios: Mapping[str, float], include_base: bool = False
) -> DataFrame:
    """Replicate each row per ``scenario``, setting ``under_cost`` to ``over_cost`` times the scenario's ratio.

    The optional 'base' scenario keeps the original ``under_cost``.
    """
    under_costs = {BASE_SCENARIO: F.col("under_cost")} if include_base else {}
    under_costs |= {
        scenario: F.col("over_cost") * ratio for scenario, ratio in cost_ratios.items()
    }
    stack_args = [
        column
        for scenario, cost in under_costs.items()
        for column in (F.lit(scenario), cost)
    ]
    other_cols = [name for name in df.columns if name != "under_cost"]
    return df.select(
        *other_cols,
        F.stack(F.lit(len(under_costs)), *stack_args).alias("scenario", "under_cost"),
    )


def compare_policies(
    df: DataFrame, policies: Mapping[str, str], baselines: Sequence[str]
) -> DataFrame:
    """Aggregate costs by ``scenario`` and policy in a single pass.

    ``policies`` maps policy names to stock quantity columns; each entry in ``baselines`` is both a name and a column.
    ``reduction_pct`` is the first policy's cost reduction relative to the row's policy. Ties for the best baseline
    are broken by list order.
    """
    demand = F.col("quantity_demand")
    under_cost = F.col("under_cost")
    over_cost = F.col("over_cost")

    def aggregate_costs(policy: str, stock_quantity: Column) -> Column:
        return F.struct(
            F.lit(policy).alias("policy"),
            F.sum(under_cost * shortage(demand, stock_quantity)).alias("shortage_cost"),
            F.sum(over_cost * overage(demand, stock_quantity)).alias("overage_cost"),
            F.avg(stock_quantity).alias("mean_quantity"),
        )

    quantity_cols = {**policies, **{name: name for name in baselines}}
    policy_totals = F.array(
        *[
            aggregate_costs(policy, F.col(column))
            for policy, column in quantity_cols.items()
        ]
    )
    scenario_window = Window.partitionBy("scenario")
    cost = F.col("total_cost")
    policy_index = F.col("place")
    is_baseline = policy_index >= len(policies)
    is_cheapest = is_baseline & (cost <= F.col("least_cost") * (1 + EPSILON))
    return (
        df.groupBy("scenario")
        .agg(F.count("*").alias("row_count"), policy_totals.alias("policies"))
        .selectExpr("scenario", "row_count", "posexplode(policies) as (place, totals)")
        .selectExpr(
            "* except (totals)",
            "totals.*",
            "totals.shortage_cost + totals.overage_cost as total_cost",
        )
        .withColumns(
            {
                "reduction_pct": reduction_pct(
                    cost, F.min_by(cost, policy_index).over(scenario_window)
                ),
                "least_cost": F.min(F.when(is_baseline, cost)).over(scenario_window),
            }
        )
        .withColumn(
            "is_best_baseline",
            policy_index
            == F.min(F.when(is_cheapest, policy_index)).over(scenario_window),
        )
        .drop("place", "least_cost")
    )


def cost_backtest(
    backtest: DataFrame, settings: CostSettings = CostSettings()
) -> DataFrame:
    """Compare the cost of the newsvendor policy with that of each baseline."""
    base_df = backtest.withColumn("scenario", F.lit(BASE_SCENARIO))
    return compare_policies(
        base_df, {"newsvendor": "selected_forecast"}, settings.baselines
    ).select(
        "policy",
        "shortage_cost",
        "overage_cost",
        "total_cost",
        "reduction_pct",
        "is_best_baseline",
    )


def cost_sensitivity(
    backtest: DataFrame,
    settings: CostSettings = CostSettings(),
    levels: Sequence[float] = QuantileSettings.levels,
) -> DataFrame:
    """Run the cost backtest for each scenario, reselecting the quantile level from that scenario's costs.

    ``large_reduction`` flags a suspiciously large cost reduction in the base scenario.
    """
    scenarios_df = with_newsvendor_choice(
        with_scenarios(backtest, settings.scenarios, include_base=True), levels
    )
    median_levels = (
        scenarios_df.groupBy("scenario", "selected_level")
        .count()
        .groupBy("scenario")
        .agg(F.expr("percentile(selected_level, 0.5, count) as median_level"))
    )
    is_large_reduction = (F.col("scenario") == BASE_SCENARIO) & (
        F.col("reduction_pct") >= settings.large_reduction_pct
    )
    return (
        compare_policies(
            scenarios_df, {"newsvendor": "selected_forecast"}, settings.baselines
        )
        .groupBy("scenario")
        .agg(
            F.expr(
                "max(total_cost) filter (where policy = 'newsvendor') as newsvendor_cost"
            ),
            F.expr("max(policy) filter (where is_best_baseline) as best_baseline"),
            F.expr(
                "max(total_cost) filter (where is_best_baseline) as best_baseline_cost"
            ),
            F.expr(
                "max(reduction_pct) filter (where is_best_baseline) as reduction_pct"
            ),
        )
        .join(median_levels, "scenario")
        .withColumn("large_reduction", is_large_reduction)
    )
