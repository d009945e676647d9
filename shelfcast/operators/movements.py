"""Rule-based risk scores and anomaly features for the stock ledger."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import movements as checks
from shelfcast.functions.numeric import (
    EPSILON,
    concat_matching_labels,
    first_matching_label,
    is_finite,
)
from shelfcast.operators.keyed import HOT_KEY_ROWS, split_hot_keys, get_top_rows
from shelfcast.settings import RiskSettings
from shelfcast.sources.folders import materialize

ANOMALY_FEATURES = (
    "quantity",
    "movement_type_encoded",
    "day_of_week",
    "is_weekend",
    "quantity_zscore_per_part",
)

# The columns of the published risk scores.
RISK_COLUMNS = (
    "movement_id",
    "part_id",
    "moved_at",
    "movement_type",
    "quantity",
    "part_std",
    "nearby_count",
    "risk_score",
    "risk_level",
    "rules",
    "rule_triggered",
    "factors",
)

FACTOR_SEPARATOR = "; "

# Minimum number of movements per part for a meaningful z-score.
MIN_PART_MOVEMENTS = 3

# Fallback for a standard deviation that is zero or undefined.
_TINY_STD = 0.000001


def is_valid_movement() -> Column:
    """Check that a movement has a part id, a timestamp and a finite quantity. Never evaluates to null."""
    return F.expr(
        "part_id is not null and moved_at is not null and quantity is not null"
    ) & is_finite("quantity")


def _part_aggregates() -> dict[str, Column]:
    return {
        "part_rows": F.count("*"),
        "part_mean": F.avg("quantity"),
        "part_spread": F.stddev_samp("quantity"),
        "part_min": F.min("quantity"),
        "part_max": F.max("quantity"),
    }


def _nearby_count(movement_count: Column, days: int) -> Column:
    """Count a part's movements within ``days`` days before or after each row.

    Uses the difference of two running totals because a sliding window frame would recompute the sum for every row.
    """
    by_day = Window.partitionBy("part_id").orderBy("day")
    through_end, before_start = [
        by_day.rangeBetween(Window.unboundedPreceding, end) for end in (days, -days - 1)
    ]
    return F.sum(movement_count).over(through_end) - F.zeroifnull(
        F.sum(movement_count).over(before_start)
    )


def _statistics_by_window(movements_df: DataFrame, nearby_days: int) -> DataFrame:
    """Add part statistics for regular keys. Deduplication and all windows share one shuffle and one sort."""
    by_part = Window.partitionBy("part_id")
    is_duplicate = (
        F.lag("movement_id")
        .over(by_part.orderBy("day", "movement_id"))
        .eqNullSafe(F.col("movement_id"))
    )
    deduplicated_df = (
        movements_df.withColumn("is_copy", is_duplicate)
        .filter("not is_copy")
        .drop("is_copy")
    )
    unbounded_window = by_part.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    statistics = {
        name: aggregate.over(unbounded_window)
        for name, aggregate in _part_aggregates().items()
    }
    return deduplicated_df.withColumns(
        {**statistics, "nearby_count": _nearby_count(F.lit(1), nearby_days)}
    )


def _statistics_by_join(movements_df: DataFrame, nearby_days: int) -> DataFrame:
    """Add part statistics for hot keys. Windows run over daily counts, so movements stay distributed across tasks."""
    deduplicated_df = movements_df.distinct()
    stats_df = deduplicated_df.groupBy("part_id").agg(
        *[agg.alias(name) for name, agg in _part_aggregates().items()]
    )
    daily_df = deduplicated_df.groupBy("part_id", "day").count()
    nearby_df = daily_df.select(
        "part_id",
        "day",
        _nearby_count(F.col("count"), nearby_days).alias("nearby_count"),
    )
    return deduplicated_df.join(
        materialize(nearby_df.join(stats_df, "part_id")), ["part_id", "day"], "left"
    )


def profile_movements(
    ledger_df: DataFrame,
    settings: RiskSettings = RiskSettings(),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate valid movements and add the part statistics used by the risk rules and anomaly features.

    Adds ``part_rows``, ``part_mean``, ``part_spread`` (the sample standard deviation, null if zero or undefined) and
    ``nearby_count`` (the part's movements within ``nearby_days`` calendar days before or after).
    """
    valid_df = ledger_df.filter(is_valid_movement()).withColumn(
        "day", F.expr("unix_date(date(moved_at))")
    )
    regular_df, hot_df = split_hot_keys(valid_df, "part_id", hot_key_rows)
    profiled_df = _statistics_by_window(regular_df, settings.nearby_days)
    if hot_df is not None:
        profiled_df = profiled_df.unionByName(
            _statistics_by_join(hot_df, settings.nearby_days)
        )
    stddev = F.expr("if(part_min < part_max and part_spread > 0, part_spread, null)")
    return profiled_df.withColumn("part_spread", stddev).drop(
        "day", "part_min", "part_max"
    )


def _row_level_checks(settings: RiskSettings) -> dict[str, Column]:
    """Return the checks that depend only on the current row."""
    movement_type = F.col("movement_type")
    return {
        "extreme_negative": checks.is_extreme_negative(
            movement_type, F.col("quantity"), settings.extreme_negative
        ),
        "unknown_reference": ~checks.is_known_reference(F.col("reference")),
        "bad_type": ~checks.is_known_type(movement_type),
        "after_hours": checks.is_after_hours(
            F.col("moved_at"), settings.opening_hour, settings.closing_hour
        ),
    }


class _RiskRule(NamedTuple):
    weight: float
    fires: Column
    factor: str


def _risk_rules(settings: RiskSettings) -> dict[str, _RiskRule]:
    """Return the risk rules in order. Their explanations are SQL expressions that never include ledger free text."""
    return {
        "RULE_QUANTITY_SPIKE": _RiskRule(
            settings.spike_weight,
            F.col("quantity")
            > F.col("part_std") * (settings.spike_deviations + EPSILON),
            "'quantity is ' || bround(quantity / part_std, 1) || ' deviations of its part'",
        ),
        "RULE_EXTREME_NEGATIVE": _RiskRule(
            settings.extreme_negative_weight,
            F.col("extreme_negative"),
            "'stock adjusted by ' || quantity",
        ),
        "RULE_REPEATED_REVERSAL": _RiskRule(
            settings.repeated_weight,
            F.col("nearby_count") >= settings.nearby_movements,
            f"nearby_count || ' movements within {settings.nearby_days} days'",
        ),
        "RULE_UNKNOWN_REFERENCE": _RiskRule(
            settings.unknown_reference_weight,
            F.col("unknown_reference"),
            "'reference has no known form'",
        ),
        "RULE_DATA_QUALITY": _RiskRule(
            settings.bad_type_weight, F.col("bad_type"), "'movement type is unknown'"
        ),
    }


def score_movement_risk(
    df: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Score profiled movements by summing triggered rule weights, and add the rule names and readable ``factors``."""
    rules = _risk_rules(settings)
    conditions = {name: rule.fires for name, rule in rules.items()}
    # Sum weights as integer basis points to avoid floating-point error, so 0.2 + 0.1 is exactly 0.3.
    basis_points = sum(
        rule.fires.cast("int") * round(rule.weight * 10_000) for rule in rules.values()
    )
    factors = [F.when(rule.fires, F.expr(rule.factor)) for rule in rules.values()]
    first_triggered = first_matching_label(conditions)
    return (
        df.withColumns(
            {
                **_row_level_checks(settings),
                "part_std": F.coalesce("part_spread", F.lit(_TINY_STD)),
            }
        )
        .withColumns(
            {
                "risk_score": F.least(basis_points / 10_000, F.lit(1.0)),
                "rules": F.when(
                    first_triggered.isNotNull(), concat_matching_labels(conditions)
                ),
                "rule_triggered": first_triggered,
                "factors": F.concat_ws(FACTOR_SEPARATOR, *factors),
            }
        )
        .withColumn("risk_level", checks.movement_risk_level(F.col("risk_score")))
    )


def top_risk_parts(risk_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` parts with the most HIGH or CRITICAL movements, breaking ties by ascending part id."""
    high_risk_df = risk_df.filter(F.col("risk_level").isin(*checks.RISKY_LEVELS))
    counts_df = high_risk_df.groupBy("part_id").agg(
        F.count("*").alias("risky_movements")
    )
    ranked_df = get_top_rows(
        counts_df, [F.desc("risky_movements"), F.asc("part_id")], n, "risk_rank"
    )
    return ranked_df.select("part_id", "risk_rank", "risky_movements")


def build_anomaly_features(df: DataFrame) -> DataFrame:
    """Build ``ANOMALY_FEATURES`` from profiled movements. ``thin_part`` flags parts with too few rows for a z-score."""
    too_few_rows = f"part_rows < {MIN_PART_MOVEMENTS}"
    return df.withColumn(
        "movement_type_encoded", checks.encode_movement_type(F.col("movement_type"))
    ).selectExpr(
        "movement_id",
        "part_id",
        "moved_at",
        "quantity",
        "movement_type_encoded",
        "weekday(moved_at) as day_of_week",
        "int(weekday(moved_at) >= 5) as is_weekend",
        f"if({too_few_rows}, 0d, zeroifnull((quantity - part_mean) / part_spread)) as quantity_zscore_per_part",
        f"{too_few_rows} as thin_part",
    )


def filter_after_hours_movements(
    ledger_df: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return distinct movements recorded outside operating hours, including those that fail other checks."""
    after_hours_df = ledger_df.filter(_row_level_checks(settings)["after_hours"])
    deduplicated_df = after_hours_df.select(
        "movement_id", "part_id", "moved_at", "movement_type"
    ).distinct()
    return deduplicated_df.withColumn("hour_of_day", F.hour("moved_at"))


def filter_movements_for_review(
    ledger_df: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return valid movements that fail a row-level check, with one flag per check. Duplicates are retained."""
    row_checks = _row_level_checks(settings)
    flagged_df = (
        ledger_df.filter(is_valid_movement())
        .withColumns(row_checks)
        .filter(" or ".join(row_checks))
    )
    return flagged_df.select(
        "movement_id", "part_id", "moved_at", "quantity", *row_checks
    )
