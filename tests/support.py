"""Helpers for comparing results and building small inputs."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.panel import (
    deduplicate_daily_demand,
    build_demand_series,
    build_parts_metadata,
)
from shelfcast.operators.splits import Holdout
from shelfcast.reference_sql import reference_sql
from shelfcast.schemas import TABLES, table_schema
from shelfcast.settings import QuantileSettings, Settings, TreeSettings, TuningSettings
from shelfcast.sources.folders import materialize

# Small models for tests that don't depend on model quality. Accuracy tests use the defaults.
FAST_SETTINGS = Settings(
    trees=TreeSettings(trees=4, learning_rate=0.5),
    quantiles=QuantileSettings(trees=2),
    tuning=TuningSettings(trials=3),
)

# Disable partition coalescing and broadcast joins so small inputs exercise the same code paths as large ones.
LARGE_DATA_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(name: str) -> str:
    """Return the path to a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_input_table(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return make_df(spark, table_schema(table), rows)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], expression: Column
) -> list:
    """Evaluate a column expression on each row and return the values."""
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def append_parquet_file(dataset_dir: Path, table: str, rows: Iterable[Sequence]) -> str:
    """Append a Parquet file to a table, with a later mtime than its existing files. Return the dataset directory."""
    path = dataset_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    file = path / f"part-{file_index}.parquet"
    pq.write_table(_to_arrow_table(table_schema(table), rows), file)
    os.utime(file, (time.time() + file_index,) * 2)
    return str(dataset_dir)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_timestamp(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 00:00 on ``day(0)``."""
    return datetime(2024, 1, 1) + timedelta(**offset)


def make_part_row(part_id: str | None, line_no: int, **overrides: object) -> tuple:
    """Build a ``part_master`` row from valid defaults, applying any ``overrides``."""
    defaults = (
        part_id,
        "SKU",
        "bolt",
        "1",
        "501",
        10.0,
        40.0,
        10.0,
        7,
        50.0,
        0,
        "regular",
        line_no,
    )
    return tuple((dict(zip(TABLES["part_master"], defaults)) | overrides).values())


def make_demand_rows(
    series: Mapping[str, Sequence[float | None]],
    patterns: Mapping[str, str | None] | None = None,
) -> list[tuple]:
    """Build ``demand_history`` rows from daily quantities per part, skipping days whose quantity is None."""
    rows = [
        (
            part_id,
            day(offset),
            float(quantity),
            0,
            (patterns or {}).get(part_id, "regular"),
        )
        for part_id, quantities in series.items()
        for offset, quantity in enumerate(quantities)
        if quantity is not None
    ]
    return [(*row, line_no) for line_no, row in enumerate(rows)]


def make_holdout(
    spark: SparkSession,
    series: Mapping[str, Sequence[float | None]],
    patterns: Mapping[str, str] | None = None,
) -> Holdout:
    """Build a holdout split from daily quantities per part, with a valid ``part_master`` row for each part."""
    parts = build_parts_metadata(
        make_input_table(
            spark,
            "part_master",
            [make_part_row(part_id, i) for i, part_id in enumerate(series)],
        )
    )
    daily_demand = deduplicate_daily_demand(
        make_input_table(spark, "demand_history", make_demand_rows(series, patterns))
    )
    return Holdout.of(materialize(build_demand_series(daily_demand, parts)))


def run_sql(sql: str, dataset_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``dataset_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(dataset_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame, query_name: str, dataset_dir: str | Path
) -> None:
    """Assert that the result's columns, types and rows match those of the reference SQL query ``query_name``."""
    actual, expected = result.toArrow(), run_sql(reference_sql(query_name), dataset_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"

    floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            for row, pair in enumerate(
                zip(actual[column].to_pylist(), expected[column].to_pylist())
            ):
                assert _is_close(
                    *pair
                ), f"{column}: expected {pair[1]!r} in {actual.slice(row, 1).to_pylist()}"


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
