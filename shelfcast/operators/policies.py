"""Replenishment policies, tuned on the calibration split of a backtest and costed on the evaluation split."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import SafetyCheckError
from shelfcast.functions.inventory import (
    DAYS_PER_YEAR,
    economic_order_quantity,
    overage,
    service_level_z,
    shortage,
)
from shelfcast.functions.numeric import (
    EPSILON,
    concat_matching_labels,
    non_negative,
    reduction_pct,
)
from shelfcast.operators.costs import compare_policies, with_scenarios
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.settings import CostSettings, PolicySettings, ReorderSettings

_PARAMETERS = ("service_level", "safety_multiplier", "order_multiplier")

# Relative tolerance within which candidate costs are treated as tied.
_COST_TIE_TOLERANCE = 1e-12


def _quantity(
    safety_factor: Column | float, order_multiplier: Column | float
) -> Column:
    """Return the daily forecast plus the daily share of the safety stock and order quantity, floored at 0."""
    daily_safety = F.expr("demand_std / sqrt(lead_days)")
    daily_order = F.col("eoq") / DAYS_PER_YEAR
    return non_negative(
        F.col("prediction")
        + safety_factor * daily_safety
        + order_multiplier * daily_order
    )


def with_policy_inputs(
    backtest: DataFrame,
    costs: CostSettings = CostSettings(),
    service_level: float = ReorderSettings.service_level,
) -> DataFrame:
    """Add ``lead_days``, a per-row ``eoq`` and ``fixed_quantity`` (the policy with both multipliers set to 1)."""
    eoq = economic_order_quantity(
        F.col("prediction") * DAYS_PER_YEAR,
        F.lit(float(costs.order_cost)),
        F.col("over_cost") * DAYS_PER_YEAR,
    )
    inputs_df = backtest.withColumns(
        {"lead_days": F.expr("greatest(lead_time_days, 1L)"), "eoq": F.zeroifnull(eoq)}
    )
    return inputs_df.withColumn(
        "fixed_quantity", _quantity(service_level_z(service_level), 1.0)
    )


def search_policies(
    df: DataFrame,
    grid: PolicySettings = PolicySettings(),
    costs: CostSettings = CostSettings(),
) -> DataFrame:
    """Grid search for the policy with the lowest mean cost over the objective scenarios, per demand pattern.

    Cost is linear in the shortage ratio, so shortage and overage are aggregated for all candidates in a single pass
    and the scenarios are applied to the totals. Ties are broken by the smallest parameter values.
    """
    candidates = sorted(
        product(grid.service_levels, grid.safety_multipliers, grid.order_multipliers)
    )

    def candidate_value(values: list[float]) -> Column:
        return F.expr(
            f"array({', '.join(f'{value!r}d' for value in values)})[candidate]"
        )

    quantity = _quantity(
        candidate_value(
            [safety * service_level_z(level) for level, safety, _ in candidates]
        ),
        candidate_value([order for _, _, order in candidates]),
    )
    demand = F.col("quantity_demand")
    over_cost = F.col("over_cost")
    totals_df = (
        df.withColumn(
            "candidate", F.expr(f"explode(sequence(0, {len(candidates) - 1}))")
        )
        .groupBy("demand_pattern", "candidate")
        .agg(
            F.count("*").alias("calibration_rows"),
            F.sum(over_cost * shortage(demand, quantity)).alias("short"),
            F.sum(over_cost * overage(demand, quantity)).alias("spare"),
        )
    )
    scenario_costs = {
        name: F.col("short") * ratio + F.col("spare")
        for name, ratio in costs.scenarios.items()
    }
    objective = sum(
        scenario_costs[scenario] for scenario in grid.objective_scenarios
    ) / len(grid.objective_scenarios)
    window = Window.partitionBy("demand_pattern")
    return (
        totals_df.withColumn(
            "is_cheapest",
            objective <= F.min(objective).over(window) * (1 + _COST_TIE_TOLERANCE),
        )
        .withColumn(
            "chosen", F.min(F.expr("if(is_cheapest, candidate, null)")).over(window)
        )
        .filter("candidate = chosen")
        .select(
            "demand_pattern",
            "calibration_rows",
            *[
                candidate_value(list(values)).alias(name)
                for name, values in zip(_PARAMETERS, zip(*candidates))
            ],
            *[
                cost.alias(f"{scenario}_cost")
                for scenario, cost in scenario_costs.items()
            ],
            objective.alias("objective_cost"),
        )
    )


def with_optimized_quantity(
    df: DataFrame, policies: DataFrame, grid: PolicySettings = PolicySettings()
) -> DataFrame:
    """Add ``optimized_quantity`` using each demand pattern's selected policy, falling back to the fixed policy."""
    service_level = F.col("service_level")
    z_score = F.coalesce(
        *[
            F.when(service_level == value, service_level_z(value))
            for value in grid.service_levels
        ]
    )
    safety_factor = F.col("safety_multiplier") * z_score
    factors_df = policies.select(
        "demand_pattern", safety_factor.alias("safety"), "order_multiplier"
    )
    optimized_quantity = F.when(F.isnull("safety"), F.col("fixed_quantity")).otherwise(
        _quantity(F.col("safety"), F.col("order_multiplier"))
    )
    joined_df = df.join(factors_df, "demand_pattern", "left")
    return joined_df.withColumn("optimized_quantity", optimized_quantity).drop(
        "safety", "order_multiplier"
    )


def policy_evaluation(df: DataFrame, costs: CostSettings = CostSettings()) -> DataFrame:
    """Compare the costs of the optimized policy, the fixed policy and the baselines for each scenario."""
    policies = {"optimized": "optimized_quantity", "fixed": "fixed_quantity"}
    return compare_policies(
        with_scenarios(df, costs.scenarios), policies, costs.baselines
    )


def policy_review(
    evaluation: DataFrame,
    grid: PolicySettings = PolicySettings(),
    costs: CostSettings = CostSettings(),
) -> DataFrame:
    """Summarize a policy evaluation in one row, with the range of cost reductions and any robustness warnings."""
    is_fixed = F.expr("policy = 'fixed'")
    is_best = F.col("is_best_baseline")
    vs_fixed = F.when(is_fixed, F.col("reduction_pct"))
    vs_baseline = F.when(is_best, F.col("reduction_pct"))
    fixed_mean = F.max(F.when(is_fixed, F.col("mean_quantity")))
    optimized_mean = F.expr("max(mean_quantity) filter (where policy = 'optimized')")
    change_pct = 0.0 - reduction_pct(fixed_mean, optimized_mean)

    def scenario_max(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("scenario") == name, value))

    gains = {name: scenario_max(name, vs_fixed) > EPSILON for name in costs.scenarios}
    costliest_scenario = max(costs.scenarios, key=costs.scenarios.get)
    warnings = {
        "small_sample": F.max("row_count") < grid.small_sample_rows,
        "quantity_increase": change_pct >= grid.quantity_increase_pct,
        f"gain_concentrated_{costliest_scenario}": gains[costliest_scenario]
        & (F.min(vs_fixed) <= EPSILON),
        **{f"no_gain_{name}": ~has_gain for name, has_gain in gains.items()},
        **{
            f"large_reduction_{name}": scenario_max(name, vs_baseline)
            >= costs.large_reduction_pct
            for name in gains
        },
    }
    return evaluation.agg(
        F.max("row_count").alias("evaluation_rows"),
        F.min(vs_fixed).alias("min_vs_fixed"),
        F.max(vs_fixed).alias("max_vs_fixed"),
        F.min(vs_baseline).alias("min_vs_baseline"),
        F.max(vs_baseline).alias("max_vs_baseline"),
        fixed_mean.alias("fixed_mean"),
        optimized_mean.alias("optimized_mean"),
        change_pct.alias("change_pct"),
        concat_matching_labels(
            {name: warnings[name] for name in sorted(warnings)}
        ).alias("warnings"),
    )


def require_same_forecasts(before: DataFrame, after: DataFrame) -> None:
    """Raise ``SafetyCheckError`` if the row keys or predictions differ, using an order-independent checksum."""
    checksum = F.xxhash64(*PANEL_KEY, "prediction").cast("decimal(20)")
    checksum_diff_df = (
        before.select(checksum.alias("checksum"))
        .union(after.select(-checksum))
        .agg(F.sum("checksum"))
    )
    if checksum_diff_df.first()[0]:
        raise SafetyCheckError(
            "the policy search changed the forecasts that it was meant to stock"
        )
