"""Test that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random

import pytest
from shelfcast.streaming import inventory, service
from shelfcast.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_demand_rows,
    append_parquet_file,
    make_timestamp,
    make_part_row,
    session_options,
)

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)


def test_alert_fires_across_restart_and_is_retracted_by_late_sample(spark, tmp_path):
    def process_samples(*samples):
        input_dir = append_parquet_file(
            tmp_path,
            "metric_samples",
            [
                (1, "up", make_timestamp(seconds=offset), value)
                for offset, value in samples
            ],
        )
        alerts_df = service.sustained_alerts(spark, input_dir, f"{tmp_path}/out")
        return alerts_df.select("fired_at", "resolved_at", "sample_count")

    assert_same_rows(process_samples((0, 0.0), (30, 0.0)), [])
    assert_same_rows(
        process_samples((60, 0.0)), [(make_timestamp(seconds=60), None, 3)]
    )
    assert_same_rows(
        process_samples((75, 1.0)),
        [(make_timestamp(seconds=60), make_timestamp(seconds=75), 3)],
    )
    assert_same_rows(process_samples((15, 1.0)), [])
    assert_same_rows(process_samples(), [])
    assert_same_rows(
        process_samples((-200_000, 0.0)),
        [(make_timestamp(), make_timestamp(seconds=15), 2)],
    )


@pytest.mark.parametrize(
    ("job", "table", "history", "state"),
    [
        (service.sustained_alerts, "metric_samples", "samples", "series"),
        (inventory.stream_demand_features, "demand_history", "daily", "recent"),
    ],
)
def test_in_order_batch_does_not_read_history_after_many_batches(
    spark, tmp_path, job, table, history, state
):
    def land_batch(batch_no):
        samples = [
            (
                site_id,
                "up",
                make_timestamp(minutes=batch_no),
                float(site_id * batch_no % 5 == 4),
            )
            for site_id in (0, 1)
        ]
        demand_rows = [
            ("a", day(i), float(i % 9), 0, "regular", i)
            for i in range(3 * batch_no, 3 * batch_no + 3)
        ]
        append_parquet_file(
            tmp_path, table, samples if table == "metric_samples" else demand_rows
        )

    input_dir = append_parquet_file(tmp_path, "part_master", [make_part_row("a", 1)])
    output_dir = tmp_path / "out"
    for batch_no in range(17):
        land_batch(batch_no)
    with session_options(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        job(spark, input_dir, str(output_dir), ONE_FILE_AT_A_TIME)

    # Deliberately corrupt these files so the next batch fails if it reads any of them.
    for file in (
        *output_dir.glob(f"{history}/**/*.parquet"),
        *output_dir.glob(f"{state}/*/batch_no=?/*.parquet"),
    ):
        file.write_bytes(b"unreadable")
    land_batch(17)
    assert_matches_sql(job(spark, input_dir, str(output_dir)), job.__name__, input_dir)


def test_correction_rewrites_only_rows_with_affected_lookback_windows(spark, tmp_path):
    input_dir = append_parquet_file(tmp_path, "part_master", [make_part_row("a", 1)])
    append_parquet_file(
        tmp_path, "demand_history", make_demand_rows({"a": range(100), "b": range(100)})
    )
    append_parquet_file(
        tmp_path,
        "demand_history",
        [("a", day(10), 500.0, 0, "regular", 999), ("a", None, 1.0, 0, None, 1000)],
    )
    features_df = inventory.stream_demand_features(
        spark, input_dir, f"{tmp_path}/out", ONE_FILE_AT_A_TIME
    )
    assert_matches_sql(features_df, "demand_features", input_dir)
    assert (
        spark.read.parquet(f"{tmp_path}/out/features/changes/batch_no=1").count() == 29
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line_no"), [(1000,)]
    )
