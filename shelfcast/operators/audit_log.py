"""Anomaly detection, event logging and the risk summary for a stock movement audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import first_matching_label
from shelfcast.operators.isolation import flag_anomalies
from shelfcast.operators.keyed import union_all
from shelfcast.operators.movements import (
    ANOMALY_FEATURES,
    FACTOR_SEPARATOR,
    MIN_PART_MOVEMENTS,
    top_risk_parts,
)
from shelfcast.settings import AnomalySettings

# Columns of a scored movement that the audit log requires.
LOGGED_COLUMNS = (
    "movement_id",
    "part_id",
    "part_rows",
    "after_hours",
    "risk_score",
    "risk_level",
    "factors",
)

_MAX_DESCRIPTION_LENGTH = 200
_MAX_LOGGED_FACTORS = 5


def detect_movement_anomalies(
    features: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Score materialized movement features with an isolation forest and flag the most anomalous movements."""
    flagged = flag_anomalies(features, "movement_id", ANOMALY_FEATURES, settings)
    return flagged.select(
        "movement_id",
        "part_id",
        "moved_at",
        "quantity",
        "anomaly_score",
        "is_anomaly",
        F.lit("|".join(ANOMALY_FEATURES)).alias("features_used"),
    )


def _build_event(
    event_type: str,
    description: str,
    *,
    when: str = "true",
    severity: str = "'INFO'",
    actor: str = "system",
    about: tuple[str, ...] = (),
    metadata: str = "'{}'",
) -> Column:
    """Build an event struct for rows matching ``when``, and null for all others.

    ``when``, ``description``, ``severity`` and ``metadata`` are SQL expressions.
    """
    ids_sql = ", ".join(
        f"{name if name in about else 'string(null)'} as {name}"
        for name in ("part_id", "movement_id")
    )
    return F.expr(
        f"""if({when}, struct(
        '{event_type}' as event_type, {severity} as severity, '{actor}' as actor, {ids_sql},
        left({description}, {_MAX_DESCRIPTION_LENGTH}) as description, {metadata} as metadata), null)"""
    )


def _explode_events(df: DataFrame, logged_at: datetime, *events: Column) -> DataFrame:
    timestamp = F.expr(f"timestamp_ntz'{logged_at:%Y-%m-%d %H:%M:%S}' as logged_at")
    return df.select(timestamp, F.inline(F.array(*events))).filter(
        "event_type is not null"
    )


def build_audit_events(
    risk_scores: DataFrame,
    logged_at: datetime,
    min_rows: int = AnomalySettings.min_rows,
) -> DataFrame:
    """Build rule-based audit events from scored movements, using a fixed schema. ``logged_at`` is in UTC."""
    system_events = _explode_events(
        risk_scores.selectExpr("count(*) as movements"),
        logged_at,
        _build_event(
            "SYSTEM_CHECK", "'Audit of ' || movements || ' movements started.'"
        ),
        _build_event(
            "SYSTEM_CHECK",
            f"'Anomaly detection needs at least {min_rows} movements.'",
            when=f"movements < {min_rows}",
            severity="'WARNING'",
        ),
    )
    factors_sql = f"array_remove(split(factors, '{FACTOR_SEPARATOR}'), '')"
    movement_events = _explode_events(
        risk_scores,
        logged_at,
        _build_event(
            "STOCK_MOVEMENT",
            "'Recorded outside operating hours; listed for review.'",
            when="after_hours",
            actor="batch_job",
            about=("part_id", "movement_id"),
        ),
        _build_event(
            "RISK_SCORE_GENERATED",
            "risk_level || ' risk, scored ' || risk_score || '.'",
            severity="case risk_level when 'HIGH' then 'WARNING' when 'CRITICAL' then 'CRITICAL' else 'INFO' end",
            about=("part_id", "movement_id"),
            metadata=f"to_json(struct(slice({factors_sql}, 1, {_MAX_LOGGED_FACTORS}) as factors))",
        ),
    )
    data_quality_events = _explode_events(
        risk_scores.filter(F.col("part_rows") < MIN_PART_MOVEMENTS)
        .select("part_id")
        .distinct(),
        logged_at,
        _build_event(
            "DATA_QUALITY_ISSUE",
            "'Too few movements to tell what is usual for the part.'",
            about=("part_id",),
        ),
    )
    return union_all([system_events, movement_events, data_quality_events])


def build_anomaly_events(anomalies: DataFrame, logged_at: datetime) -> DataFrame:
    """Build one warning event per flagged movement, with the same schema as ``build_audit_events``."""
    event = _build_event(
        "ANOMALY_DETECTED",
        "'Unlike most movements, scored ' || bround(anomaly_score, 4) || '.'",
        severity="'WARNING'",
        about=("part_id", "movement_id"),
    )
    return _explode_events(anomalies.filter("is_anomaly = 1"), logged_at, event)


def summarize_risk_posture(
    risk_scores: DataFrame,
    anomalies: DataFrame,
    skipped_movements: DataFrame,
    settings: AnomalySettings = AnomalySettings(),
) -> DataFrame:
    """Return one row of audit counts and risk posture. ``skipped_movements`` has one row per invalid movement."""
    ranked_ids = F.expr(
        "array_join(sort_array(collect_list(struct(risk_rank, part_id))).part_id, ',')"
    )
    anomaly_rate = F.col("anomaly_rate")
    posture_conditions = {
        "HIGH_RISK": (anomaly_rate >= settings.high_risk_rate)
        | F.expr("critical_risk_events > 0"),
        "ELEVATED": (anomaly_rate >= settings.elevated_rate)
        | F.expr("high_risk_events > 0"),
    }
    return (
        risk_scores.selectExpr(
            "date(min(moved_at)) as period_start",
            "date(max(moved_at)) as period_end",
            "count(*) as total_events",
            "count_if(risk_level = 'HIGH') as high_risk_events",
            "count_if(risk_level = 'CRITICAL') as critical_risk_events",
        )
        .select(
            "period_start",
            "period_end",
            "total_events",
            skipped_movements.agg(F.count("*")).scalar().alias("skipped_events"),
            "high_risk_events",
            "critical_risk_events",
            top_risk_parts(risk_scores)
            .agg(ranked_ids)
            .scalar()
            .alias("top_risk_parts"),
            anomalies.selectExpr("count_if(is_anomaly = 1)")
            .scalar()
            .alias("total_anomalies"),
        )
        .withColumn(
            "anomaly_rate",
            F.expr("zeroifnull(try_divide(total_anomalies, total_events))"),
        )
        .withColumn("posture", first_matching_label(posture_conditions, "CLEAN"))
    )
