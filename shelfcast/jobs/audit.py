"""Jobs that audit the full stock ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import SafetyCheckError
from shelfcast.functions.text import find_sensitive_terms
from shelfcast.jobs.deliveries import load_ledger_files
from shelfcast.operators import audit_log, movements
from shelfcast.operators.keyed import union_all
from shelfcast.settings import Settings
from shelfcast.sources.files import (
    write_csv,
    write_document,
    write_json_lines,
    write_table,
)
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import read_table
from shelfcast.threads import run_concurrently


def require_no_sensitive_terms(outputs: Mapping[str, DataFrame]) -> None:
    """Raise if any string column contains a sensitive term. The error reports the term, never the surrounding text."""

    def scan_output(name: str, df: DataFrame) -> DataFrame:
        string_columns = [
            column for column, data_type in df.dtypes if data_type == "string"
        ]
        text_df = df.select(F.lower(F.concat_ws("\n", *string_columns)).alias("text"))
        return text_df.select(
            F.lit(name).alias("output"),
            F.explode(find_sensitive_terms(F.col("text"))).alias("term"),
        )

    matches = (
        union_all(scan_output(name, df) for name, df in outputs.items())
        .distinct()
        .collect()
    )
    if matches:
        raise SafetyCheckError(
            f"secret-like terms in the outputs: {sorted(map(tuple, matches))}"
        )


def audit_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score every movement, flag anomalies and return a one-row summary of counts and risk posture.

    Overwrites ``risk_scores`` and ``audit_log`` (JSON Lines), ``anomalies`` (CSV), ``security_summary`` (JSON) and
    ``quarantine`` (invalid movements). Nothing is written if an output contains a sensitive term. The first three
    outputs are gzip-compressed when the ledger has more than ``settings.plain_text_rows`` movements.
    """
    output_dir, started_at = output_dir or make_scratch_folder(spark), datetime.now(UTC)
    ledger = read_table(spark, data_dir, "stock_movements")
    profiled = materialize(movements.profile_movements(ledger, settings.risk))
    risk = movements.score_movement_risk(profiled, settings.risk)
    anomalies = audit_log.detect_movement_anomalies(
        movements.build_anomaly_features(profiled), settings.anomalies
    )
    events = audit_log.build_audit_events(
        risk, started_at, settings.anomalies.min_rows
    ).unionByName(audit_log.build_anomaly_events(anomalies, started_at))
    scores = risk.select(*movements.RISK_COLUMNS)
    require_no_sensitive_terms(
        {"risk_scores": scores, "anomalies": anomalies, "audit_log": events}
    )

    quarantined = write_table(
        ledger.filter(~movements.is_valid_movement()).distinct(),
        f"{output_dir}/quarantine",
    )
    compress = profiled.count() > settings.plain_text_rows
    risk_posture, *_ = run_concurrently(
        spark,
        lambda: materialize(
            audit_log.summarize_risk_posture(
                risk, anomalies, quarantined, settings.anomalies
            )
        ),
        lambda: write_json_lines(scores, f"{output_dir}/risk_scores", compress),
        lambda: write_csv(anomalies, f"{output_dir}/anomalies", compress),
        lambda: write_json_lines(events, f"{output_dir}/audit_log", compress),
    )
    metrics = (
        risk_posture.withColumnRenamed("total_events", "total_events_analyzed")
        .first()
        .asDict()
    )
    summary = {
        "generated_at": started_at.isoformat(),
        **metrics,
        "audit_log_path": "audit_log",
    }
    write_document(
        spark,
        summary | {"detector": asdict(settings.anomalies)},
        f"{output_dir}/security_summary",
    )
    return risk_posture


def audit_delivered_ledger(
    spark: SparkSession,
    deliveries_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load and audit the delivered stock movement files, writing both jobs' outputs to one directory.

    Returns the audit summary with ``delivered_records`` and ``quarantined_records`` counts added. Quarantined records
    are excluded from the audit, so their count indicates how reliable the reported risk posture is.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    records = load_ledger_files(spark, deliveries_dir, output_dir)
    counts = records.selectExpr(
        "count(*) as delivered_records",
        "count_if(status != 'ok') as quarantined_records",
    )
    count_columns = {
        name: F.lit(count).cast("long")
        for name, count in counts.first().asDict().items()
    }
    return audit_movements(spark, output_dir, output_dir, settings).withColumns(
        count_columns
    )
