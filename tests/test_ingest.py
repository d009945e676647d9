"""Test the outputs and rerun behavior of the ingestion and validation jobs."""

from __future__ import annotations

import json

import pytest
from shelfcast.jobs.deliveries import load_demand_deliveries
from shelfcast.jobs.ingest import ingest_snapshots
from tests.support import assert_same_rows, append_parquet_file, make_timestamp


def test_newer_snapshot_overwrites_tables_and_retains_raw_history(spark, tmp_path):
    old_pages = [
        (1, make_timestamp(days=1), "parts", '[{"pk": 1, "name": "old"}]'),
        (2, make_timestamp(days=1), "companies", '[{"pk": 5}]'),
    ]
    new_pages = [
        (3, make_timestamp(days=2), "parts", '[{"pk": 2, "name": "new"}]'),
        (4, make_timestamp(days=2), "parts", "<html>"),
    ]
    old_dir = append_parquet_file(tmp_path / "1", "api_pages", old_pages)
    new_dir = append_parquet_file(tmp_path / "2", "api_pages", new_pages)
    output_dir = tmp_path / "out"
    for input_dir in (old_dir, new_dir, new_dir, old_dir):
        ingest_snapshots(spark, input_dir, str(output_dir))

    raw_df = spark.read.json(f"{output_dir}/raw").select(
        "snapshot_id", "resource", "pk"
    )
    assert_same_rows(
        raw_df,
        [
            ("20240102T000000Z", "parts", 1),
            ("20240102T000000Z", "companies", 5),
            ("20240103T000000Z", "parts", 2),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/normalized/parts").select("name"), [("new",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/normalized/companies").select("id"), [("5",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/bad_pages").select("page_id"), [(4,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/failures").select("page_id", "column_name"),
        [(2, "name")],
    )
