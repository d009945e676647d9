"""Queries that audit the stock ledger."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audit_log, movements
from shelfcast.settings import Settings
from shelfcast.sources.files import write_json_lines
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import read_table


def _load_profiled_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.profile_movements(read_table(spark, data_dir, "stock_movements"))


def movement_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid movement against five weighted risk rules, with human-readable reasons."""
    return movements.score_movement_risk(
        _load_profiled_movements(spark, data_dir)
    ).select(*movements.RISK_COLUMNS)


def after_hours_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements recorded before 08:00 or at or after 20:00 UTC."""
    return movements.filter_after_hours_movements(
        read_table(spark, data_dir, "stock_movements")
    )


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five numeric features used to detect anomalous movements."""
    return movements.build_anomaly_features(
        _load_profiled_movements(spark, data_dir)
    ).drop("moved_at")


def movement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation score for each valid movement and flag the most anomalous 5%."""
    return audit_log.detect_movement_anomalies(
        materialize(
            movements.build_anomaly_features(_load_profiled_movements(spark, data_dir))
        )
    )


def top_risk_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten parts with the most high-risk movements."""
    return movements.top_risk_parts(
        movements.score_movement_risk(_load_profiled_movements(spark, data_dir))
    )


def audit_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plain_text_rows: int = Settings.plain_text_rows,
) -> DataFrame:
    """Build the rule-based audit log and write it as JSON Lines, gzipped above ``plain_text_rows`` movements."""
    scored_df = materialize(
        movements.score_movement_risk(_load_profiled_movements(spark, data_dir)).select(
            *audit_log.LOGGED_COLUMNS
        )
    )
    events = audit_log.build_audit_events(scored_df, datetime.now(UTC))
    write_json_lines(
        events,
        f"{output_dir or make_scratch_folder(spark)}/audit_log",
        scored_df.count() > plain_text_rows,
    )
    return events
