"""Replay a model registry's event log without loading all of a model's events into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.running import OrderedGroups

MODEL_KEY = ["site_id", "model_name"]
_EVENT_ORDER = ["event_at", "event_id"]


def assign_model_versions(events: DataFrame) -> DataFrame:
    """Assign versions to the promoted runs of each site and model, starting at 1 and ordered by first promotion."""
    first_promotions_df = (
        events.filter("event_type = 'promote' and run_id is not null")
        .groupBy(*MODEL_KEY, "run_id")
        .agg(F.min(F.struct(*_EVENT_ORDER)).alias("first"))
        .select(*MODEL_KEY, "run_id", "first.*")
    )
    ranked = OrderedGroups.of(first_promotions_df, MODEL_KEY, _EVENT_ORDER).scan(
        sums={"earlier": F.lit(1)}
    )
    return ranked.rows.selectExpr(*MODEL_KEY, "run_id", "earlier + 1 as model_version")


def build_champion_history(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the champion version before and after each event, along with the resulting rollback target.

    A promotion, rejection or failure sets the rollback target to the champion before that event. A confirmed rollback
    restores the target as champion. The two therefore differ only right after a promotion, so the full state can be
    derived from two forward fills instead of a sequential replay.
    """
    promotions_df = versions.withColumn("event_type", F.lit("promote"))
    classified_df = (
        events.distinct()
        .join(promotions_df, [*MODEL_KEY, "run_id", "event_type"], "left")
        .selectExpr(
            *MODEL_KEY,
            *_EVENT_ORDER,
            "event_type",
            "model_version",
            "model_version is not null or event_type in ('reject', 'fail') as sets_target",
            "event_type = 'rollback' and confirmed is true as rolls_back",
        )
    )
    # ``just_promoted`` is the version of the last effective event, or 0 if that event was not a promotion.
    # Once promoted, version 1 remains champion until a target exists, as there is nothing to roll back to.
    replayed = (
        OrderedGroups.of(classified_df, MODEL_KEY, _EVENT_ORDER)
        .scan(
            lasts={
                "just_promoted": F.expr(
                    "if(sets_target or rolls_back, zeroifnull(model_version), null)"
                ),
                "first_version": F.expr("if(model_version is not null, 1L, null)"),
            }
        )
        .scan(
            lasts={
                "kept_promotion": F.expr(
                    "if(sets_target, nullif(just_promoted, 0), null)"
                ),
                "kept_first": F.expr("if(sets_target, first_version, null)"),
            }
        )
    )
    target_sql = "coalesce(kept_promotion, kept_first)"
    champion_before_sql = (
        f"coalesce(nullif(just_promoted, 0), {target_sql}, first_version)"
    )
    return replayed.rows.selectExpr(
        "event_id",
        *MODEL_KEY,
        "event_at",
        "event_type",
        "model_version",
        f"{champion_before_sql} as champion_before",
        f"coalesce(model_version, if(rolls_back, {target_sql}, null), {champion_before_sql}) as champion_after",
        f"if(sets_target, {champion_before_sql}, {target_sql}) as rollback_target",
    )


def get_current_champions(history: DataFrame) -> DataFrame:
    """Return the latest champion and rollback target for each site and model that has a champion."""
    latest_state = F.max_by(
        F.struct("champion_after", "rollback_target"), F.struct(*_EVENT_ORDER)
    )
    latest_df = history.groupBy(*MODEL_KEY).agg(latest_state.alias("last"))
    return latest_df.select(*MODEL_KEY, "last.*").filter("champion_after is not null")
