"""Writers that overwrite an output directory, and matching readers for a lossless round trip."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import InputError
from shelfcast.sources.folders import exists

# Spark's default timestamp format only has millisecond precision.
_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMPS,
}

# gzip needs no native Hadoop libraries and is widely supported. Its fastest level works well on repetitive text.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _text_writer(rows: DataFrame, compress: bool) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**(_GZIP if compress else {}))


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Overwrite ``path`` with CSV files that include a header and preserve the column order of ``rows``."""
    _text_writer(rows, compress).options(**_CSV, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record or header that does not match the schema."""
    # Without an explicit line separator, the parser normalizes line breaks inside values.
    options = {
        **_CSV,
        "multiLine": "true",
        "lineSep": "\n",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_json_lines(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Overwrite ``path`` with JSON Lines files. Null fields are included, so every line has the same keys."""
    _text_writer(rows, compress).options(**_TIMESTAMPS, ignoreNullFields="false").json(
        path
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_json_lines``, failing on any line that does not match the schema."""
    return spark.read.schema(schema).options(**_TIMESTAMPS, mode="FAILFAST").json(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).format(file_format).save(path)


def create_small_table(
    spark: SparkSession, records: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as the results of a run."""
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def write_document(spark: SparkSession, document: dict[str, Any], path: str) -> None:
    """Overwrite ``path`` with one small JSON document, such as a summary. Dates and times are written as strings."""
    text = json.dumps(document, default=str)
    spark.range(1, numPartitions=1).select(F.lit(text)).write.mode("overwrite").text(
        path
    )


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by ``write_document``."""
    first_row = spark.read.text(path).first() if exists(spark, path) else None
    if first_row is None:
        raise InputError(f"no document at {path}")
    return json.loads(first_row.value)
