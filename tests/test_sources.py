"""Test file readers, writers and incrementally updated tables."""

from __future__ import annotations

import csv
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.text import parse_csv_fields
from shelfcast.jobs.deliveries import land_deliveries
from shelfcast.jobs.ingest import land_pages
from shelfcast.settings import Settings, load_settings
from shelfcast.sources import files
from shelfcast.sources.folders import (
    exists,
    materialize,
    make_scratch_folder,
    short_lived_scratch,
)
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    session_options,
)

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    " pad ",
    "a\r\nb",
    "a\rb",
    "\n",
    "NA",
    "null",
    "#",
    "手",
    "x" * 50_000,
]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (files.write_csv, files.read_csv),
        (files.write_json_lines, files.read_json_lines),
    ],
)
def test_exports_round_trip_and_overwrite_previous_output(spark, tmp_path, write, read):
    schema = "text string, at timestamp_ntz, amount double"
    rows = [
        (text, make_timestamp(microseconds=1), 0.1 + 0.2)
        for text in [*EDGE_CASE_TEXTS, None]
    ] + [("x", None, None)]
    for _ in range(2):
        write(make_df(spark, schema, rows), str(tmp_path))
    assert sorted(
        map(tuple, read(spark, str(tmp_path), schema).collect()), key=repr
    ) == sorted(rows, key=repr)


def test_csv_read_maps_columns_by_header_and_numbers_rows_by_position(spark, tmp_path):
    (tmp_path / "demand_history.csv").write_bytes(
        b"demand_date,part_id,quantity_demand,stockout_flag,demand_pattern\r\n"
        b'2024-01-01,NA,2.5,1.0,regular\r\n2024-01-02,"0,7",many,0,\r\n'
    )
    df = read_table(spark, str(tmp_path), "demand_history")
    assert_same_rows(
        df, [("NA", day(0), 2.5, 1, "regular", 0), ("0,7", day(1), None, 0, None, 1)]
    )


def test_missing_table_or_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        read_table(spark, str(tmp_path), "part_categories")
    (tmp_path / "part_categories.csv").write_text("category_id,name,description\n")
    with pytest.raises(InputError, match="parent_id"):
        read_table(spark, str(tmp_path), "part_categories")


def test_delivery_files_are_split_into_records_across_tasks(spark, tmp_path):
    rng, expected = random.Random(4), []
    for delivery_id, line_ending in ((7, "\n"), (8, "\r\n")):
        records = [
            [str(i), rng.choice([*EDGE_CASE_TEXTS[:-1], "a\n\nb"])] for i in range(300)
        ]
        expected += [
            (delivery_id, "part_master.csv", i, record)
            for i, record in enumerate(records)
        ]
        path = tmp_path / "deliveries" / str(delivery_id) / "part_master.csv"
        path.parent.mkdir(parents=True)
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending).writerows([*records, []])

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        for _ in range(2):
            land_deliveries(spark, str(tmp_path / "deliveries"), str(tmp_path / "data"))
    landed_df = read_table(spark, str(tmp_path / "data"), "csv_records")
    assert_same_rows(
        landed_df.withColumn("record_text", parse_csv_fields(F.col("record_text"))),
        expected,
    )


def test_quote_in_unquoted_field_does_not_merge_lines(spark, tmp_path):
    records = ['1,5" bolt', '2,"two\nlines"', '3,"nut"', '4,"never closed\n5,x']
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "parts.csv").write_text("\n".join(records))
    landed_df = land_deliveries(spark, str(tmp_path), str(tmp_path / "data"))
    assert_same_rows(landed_df.select("record_no", "record_text"), enumerate(records))


def test_land_pages_parses_metadata_from_file_path(spark, tmp_path):
    path = tmp_path / "pages" / "20240101T083000Z" / "parts" / "17.json"
    path.parent.mkdir(parents=True)
    path.write_text('[\n{"pk": 1}\n]')
    landed_df = land_pages(spark, str(tmp_path / "pages"), str(tmp_path / "data"))
    assert_same_rows(
        landed_df, [(17, make_timestamp(hours=8.5), "parts", '[\n{"pk": 1}\n]')]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_short_lived_scratch_removes_only_dirs_created_in_its_context(spark):
    existing_dir = make_scratch_folder(spark)
    with short_lived_scratch(spark):
        scoped_dir = make_scratch_folder(spark)
    assert [
        exists(spark, path)
        for path in (existing_dir, scoped_dir, make_scratch_folder(spark))
    ] == [True, False, True]


def test_cluster_without_checkpoint_dir_raises_input_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        make_scratch_folder(mock_spark)


def test_load_settings_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "site_id = 7\n[trees]\ntrees = 60\n[quantiles]\nlevels = [0.1, 0.5, 0.9, 0.95]\n"
    )
    settings = load_settings(str(path))
    assert (settings.site_id, settings.trees.trees, settings.quantiles.levels[-1]) == (
        7,
        60,
        0.95,
    )
    assert (settings.trees.learning_rate, settings.costs) == (0.05, Settings().costs)


@pytest.mark.parametrize(
    "text",
    [
        "[trees]\ntress = 60",
        "trees = 60",
        "[splits]\ntrain_fraction = 1.0",
        "[quantiles]\nlevels = [0.5]",
        "[tuning]\ntrials = 21",
        "[series]\nregular_model = 'croston'",
        "[policies]\nobjective_scenarios = ['extreme']",
        "[drift]\nnumeric_columns = []\ncategorical_columns = []",
        "not toml",
    ],
)
def test_invalid_settings_raise_input_error(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(InputError):
        load_settings(str(tmp_path / "settings.toml"))
