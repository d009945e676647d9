"""Tests for anomaly detection and the audit job."""

from __future__ import annotations

import gzip
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.errors import SafetyCheckError
from shelfcast.jobs.audit import audit_delivered_ledger, audit_movements
from shelfcast.operators import audit_log, movements
from shelfcast.operators.isolation import flag_anomalies
from shelfcast.plans import audit
from shelfcast.schemas import TABLES
from shelfcast.settings import RiskSettings, Settings
from shelfcast.sources.files import read_json_lines
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    append_parquet_file,
    make_timestamp,
    make_input_table,
)


def lines_of(directory):
    return [
        json.loads(line)
        for file in directory.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def read_gzip_lines(directory):
    return [
        line
        for file in directory.glob("part-*")
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]


def test_flags_injected_outliers_regardless_of_row_order(spark):
    rng = random.Random(8)
    rows = [(i, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(1000)]
    rows += [(-1, 9.0, 0.0), (-2, 0.0, -9.0), (-3, 5.0, 5.0), (-4, 5.0, 5.0)]
    forward_df, reversed_df = (
        flag_anomalies(
            make_df(spark, "id int, x double, y double", ordered_rows), "id", ["x", "y"]
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    flagged = {
        row.id: row.anomaly_score
        for row in forward_df.filter("is_anomaly = 1").collect()
    }
    assert (
        len(flagged) == 51
        and {-1, -2, -3, -4} <= set(flagged)
        and flagged[-3] == flagged[-4]
    )


def test_scores_match_isolation_forest_path_length_formula(spark):
    # Every tree is trained on all rows and isolates the outlier with its first split.
    df = make_df(spark, "id int, x double", [(i, float(i == 0)) for i in range(101)])

    def average_path_length(count):
        return 2 * (sum(1 / k for k in range(1, count)) - (count - 1) / count)

    outlier_score, inlier_score = (
        2 ** -(length / average_path_length(101))
        for length in (1, 1 + average_path_length(100))
    )
    scores = {
        row.x: row.anomaly_score for row in flag_anomalies(df, "id", ["x"]).collect()
    }
    assert scores == approx({0.0: 0.0, 1.0: inlier_score - outlier_score}, abs=1e-3)


def test_flags_five_percent_of_sample_ledger_including_spikes(spark):
    dataset_dir = data_dir("sf0.01")
    df = audit.movement_anomalies(spark, dataset_dir).join(
        audit.anomaly_features(spark, dataset_dir), "movement_id"
    )
    spike_recall_expr = "avg(is_anomaly) filter (where quantity_zscore_per_part > 6)"
    anomaly_rate, spike_recall = df.selectExpr(
        "avg(is_anomaly)", spike_recall_expr
    ).first()
    assert anomaly_rate == approx(0.05, abs=0.001) and spike_recall >= 0.9


def test_higher_weights_yield_critical_risk_with_score_capped_at_one(spark):
    ledger = make_input_table(
        spark,
        "stock_movements",
        [("m", "a", make_timestamp(hours=9), "gift", 5.0, None)],
    )
    risk = movements.score_movement_risk(
        movements.profile_movements(ledger), RiskSettings(spike_weight=0.9)
    )
    assert risk.select("risk_score", "risk_level").first() == (1.0, "CRITICAL")
    event = (
        audit_log.build_audit_events(risk, make_timestamp())
        .filter("event_type = 'RISK_SCORE_GENERATED'")
        .first()
    )
    assert (
        event.logged_at,
        event.severity,
        len(json.loads(event.metadata)["factors"]),
    ) == (make_timestamp(), "CRITICAL", 3)


@pytest.mark.parametrize("count", [0, 5])
def test_small_ledger_is_reported_clean_with_warning(spark, tmp_path, count):
    rows = [
        (f"m{i}", "a", make_timestamp(days=9 * i, hours=9), "in", float(i), "PO-1234")
        for i in range(count)
    ]
    result = audit_movements(
        spark,
        append_parquet_file(tmp_path, "stock_movements", rows),
        str(tmp_path / "out"),
    ).first()
    assert (
        result.total_events,
        result.anomaly_rate,
        result.top_risk_parts,
        result.posture,
    ) == (count, 0, "", "CLEAN")
    warnings = spark.read.json(f"{tmp_path}/out/audit_log").filter(
        F.col("severity") == "WARNING"
    )
    assert_same_rows(warnings.select("event_type"), [("SYSTEM_CHECK",)])


def test_suspected_secret_aborts_audit_before_writing(spark, tmp_path):
    # This is a dummy credential for testing.
    dataset_dir = append_parquet_file(
        tmp_path,
        "stock_movements",
        [("m", "a", make_timestamp(), "API_KEY=abc123", 1.0, None)],
    )
    with pytest.raises(SafetyCheckError, match="api_key") as exc_info:
        audit_movements(spark, dataset_dir, str(tmp_path / "out"))
    assert "abc123" not in str(exc_info.value) and not (tmp_path / "out").exists()


def test_audit_output_is_compressed_for_large_deliveries(spark, tmp_path):
    records = [f"m{i},a,2024-01-0{i} 09:00:00,in,{i},PO-1234" for i in range(1, 4)]
    (delivery_dir := tmp_path / "deliveries" / "1").mkdir(parents=True)
    (delivery_dir / "stock_movements.csv").write_text(
        "\n".join([",".join(TABLES["stock_movements"]), *records])
    )
    result = audit_delivered_ledger(
        spark,
        str(delivery_dir.parent),
        str(tmp_path / "out"),
        Settings(plain_text_rows=2),
    )
    assert result.select("delivered_records", "total_events").first() == (3, 3)
    scores = map(json.loads, read_gzip_lines(tmp_path / "out" / "risk_scores"))
    assert sorted(score["movement_id"] for score in scores) == ["m1", "m2", "m3"]
