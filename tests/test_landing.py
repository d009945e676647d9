"""Test splitting delivery files into records and loading a ledger from them."""

from __future__ import annotations

import random

import pytest

from shelfcast.jobs.audit import audit_delivered_ledger
from shelfcast.jobs.deliveries import (
    land_deliveries,
    load_ledger_files,
    validate_deliveries,
)
from shelfcast.operators.deliveries import FILE_KEY
from shelfcast.operators.running import OrderedGroups
from shelfcast.plans.audit import movement_risk
from shelfcast.sources.csv_text import extract_records_from_blocks
from shelfcast.sources.files import write_csv
from shelfcast.sources.tables import read_table
from tests.support import (
    LARGE_DATA_OPTIONS,
    assert_same_rows,
    data_dir,
    make_timestamp,
    session_options,
    make_input_table,
)

LEDGER = [
    (
        1,
        1,
        "m1",
        "NA",
        make_timestamp(days=69, hours=2.5, microseconds=123456),
        "in",
        1.0,
        'two\r\n\n5,"lines"',
        "ok",
    ),
    (1, 2, "m2", "a", make_timestamp(hours=-5.25), None, 20.0, '5" bolt', "ok"),
    (1, 3, "m3", "a", make_timestamp(days=59), "out", 3.0, "z", "ok"),
    (1, 4, "m4", "a", make_timestamp(days=366, seconds=3599), "out", 4.0, None, "ok"),
    (1, 5, "m5", "a", None, "out", 5.0, None, "unreadable"),
    (1, 6, "m6", "a", make_timestamp(hours=10), "out", None, None, "unreadable"),
    (1, 7, "m7", None, make_timestamp(), "out", 7.0, None, "incomplete"),
    *[(1, record_no, *[None] * 6, "malformed") for record_no in (8, 9)],
    *[
        (2, record_no, "m1", None, None, None, 1.0, None, "incomplete")
        for record_no in (1, 2)
    ],
]


def reference_split_records(text: str) -> list[tuple[str, bool]]:
    records, state = [""], "field start"
    for char in text.removeprefix("\ufeff"):
        if state == "quoted":
            state = "field start" if char == '"' else state
        elif char in ",\r\n":
            state = "field start"
            if char != ",":
                records.append("")
                continue
        else:
            state = "quoted" if char == '"' and state == "field start" else "plain"
        records[-1] += char
    records_with_flags = [
        (record, state == "quoted" and i == len(records))
        for i, record in enumerate(records, 1)
    ]
    return [pair for pair in records_with_flags if pair[0].strip(" \t")]


def test_extracts_records_from_empty_duplicate_and_arbitrarily_split_blocks(spark):
    # Generate synthetic files from random sequences of characters that affect CSV parsing.
    rng, blocks, expected = random.Random(5), [], []
    for delivery_id in range(1500):
        text = rng.choice(["", "\ufeff"]) + "".join(
            rng.choices('"",,\n\n\r \tab\u2028', k=rng.randrange(60))
        )
        offsets = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randrange(15))),
            len(text),
        ]
        blocks += [
            (delivery_id, "a.csv", i, text[start:stop])
            for i, (start, stop) in enumerate(zip(offsets, offsets[1:]))
        ]
        expected += [
            (delivery_id, "a.csv", i, *record)
            for i, record in enumerate(reference_split_records(text))
        ]
    blocks_df = make_input_table(spark, "delivery_blocks", blocks + blocks[::3])
    with session_options(spark, LARGE_DATA_OPTIONS):
        assert_same_rows(extract_records_from_blocks(blocks_df, FILE_KEY), expected)


def test_records_are_numbered_without_sorting_their_text(spark, monkeypatch):
    captured_rows, original_of = [], OrderedGroups.of
    monkeypatch.setattr(
        OrderedGroups,
        "of",
        lambda df, *args: captured_rows.extend(df.collect()) or original_of(df, *args),
    )
    blocks_df = make_input_table(
        spark, "delivery_blocks", [(1, "a.csv", i, "7,bolt\n" * 100) for i in range(3)]
    )
    assert sorted(
        row.record_no
        for row in extract_records_from_blocks(blocks_df, FILE_KEY).collect()
    ) == list(range(300))
    assert len(captured_rows) <= 7 and "bolt" not in str(captured_rows)


def test_audit_results_match_for_csv_and_parquet_ledgers(spark, tmp_path):
    write_csv(
        read_table(spark, data_dir("sf0.001"), "stock_movements"),
        f"{tmp_path}/stock_movements.csv",
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "60k"}):
        # Empty CSV fields are read as null, so convert Parquet's empty strings to null before comparing.
        csv_df, parquet_df = (
            movement_risk(spark, input_dir)
            for input_dir in (str(tmp_path), data_dir("sf0.001"))
        )
        assert_same_rows(
            *(df.drop("factors").replace("", None) for df in (csv_df, parquet_df))
        )


def test_csv_read_preserves_64_bit_ids(spark, tmp_path):
    (tmp_path / "job_artifacts.csv").write_text(
        "artifact_id,site_id,artifact,written_at,body\n"
        f"{2**53 + 1},{1 - 2**63}.0,a,2024-01-01T00:00,\n{2**63},1e3,b,,\n"
    )
    df = read_table(spark, str(tmp_path), "job_artifacts")
    assert_same_rows(
        df,
        [
            (2**53 + 1, 1 - 2**63, "a", make_timestamp(), None),
            (None, 1000, "b", None, None),
        ],
    )
