"""Alerts that fire once a condition has been true for a minimum duration, and resolve when it clears."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.running import OrderedGroups

SERIES_KEY = ["site_id", "alert"]
EPISODE_KEY = [*SERIES_KEY, "started_at"]


class AlertRule(NamedTuple):
    """Fires when every sample of ``metric`` has equalled ``value`` for ``hold_seconds``."""

    alert: str
    metric: str
    value: float
    hold_seconds: int
    severity: str


ALERT_RULES = (
    AlertRule("target_down", "up", 0, 60, "critical"),
    AlertRule("drift_detected", "drift_detected", 1, 30, "warning"),
    AlertRule(
        "output_missing", "artifact_available:decision_summary", 0, 300, "warning"
    ),
)


def evaluate_rules(
    samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one row per sample and rule on its metric, with the result in ``holds`` (false for null or NaN)."""
    metric = F.col("metric")
    rule_exprs = [
        F.when(
            metric == rule.metric,
            F.struct(
                *[
                    F.lit(getattr(rule, name)).alias(name)
                    for name in ("alert", "severity", "hold_seconds")
                ],
                F.col("sample_value").eqNullSafe(rule.value).alias("holds"),
            ),
        )
        for rule in rules
    ]
    monitored = samples.filter(metric.isin([rule.metric for rule in rules]))
    return monitored.select(
        "site_id", "sampled_at", F.inline(F.array(*rule_exprs))
    ).filter("alert is not null")


def find_episodes(evaluations: DataFrame) -> DataFrame:
    """Group consecutive samples that meet a condition into episodes. Time gaps do not end an episode.

    ``fired_at`` is null if the episode has not lasted ``hold_seconds``, and ``resolved_at`` is null if it is ongoing.
    """
    is_episode_start = "holds and held_before is not true"
    samples = (
        OrderedGroups.of(evaluations.distinct(), SERIES_KEY, ["sampled_at"])
        .scan(lasts={"held_before": F.col("holds")})
        .scan(
            lasts={"earlier_start": F.expr(f"if({is_episode_start}, sampled_at, null)")}
        )
        .rows
    )
    hold_elapsed = "sampled_at >= started_at + make_dt_interval(0, 0, 0, hold_seconds)"
    return (
        samples.filter("holds or held_before")
        .withColumn(
            "started_at", F.expr(f"if({is_episode_start}, sampled_at, earlier_start)")
        )
        .groupBy(*EPISODE_KEY, "severity")
        .agg(
            F.expr(
                f"min(sampled_at) filter (where holds and {hold_elapsed}) as fired_at"
            ),
            F.expr("min(sampled_at) filter (where not holds) as resolved_at"),
            F.expr("count_if(holds) as sample_count"),
        )
    )


def find_fired_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return the alerts that fired in a batch of samples."""
    return find_episodes(evaluate_rules(samples, rules)).filter("fired_at is not null")
