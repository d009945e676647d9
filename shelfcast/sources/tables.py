"""Access input tables in a data directory, stored as NAME.parquet or NAME.csv (a file or a directory of files)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.text import parse_value
from shelfcast.schemas import LINE_NO, TABLES, require_columns, table_schema
from shelfcast.sources.csv_text import read_csv_text
from shelfcast.sources.files import create_small_table
from shelfcast.sources.folders import exists, is_folder


def _candidate_paths(data_dir: str, table: str) -> list[str]:
    return [f"{data_dir}/{table}.parquet", f"{data_dir}/{table}.csv"]


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's path, preferring Parquet over CSV. Raise ``InputError`` if the table is missing."""
    for path in _candidate_paths(data_dir, table):
        if exists(spark, path):
            return path
    raise InputError(f"table {table} is absent from {data_dir}")


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its source schema. CSV columns are read as strings.

    A single-file export may omit ``line_no``, in which case it is derived from the row position.
    """
    path = resolve_table_path(spark, data_dir, table)
    index_col = LINE_NO if LINE_NO in TABLES.get(table, ()) else None
    if path.endswith(".csv"):
        return read_csv_text(spark, path, index_col)
    df = spark.read.parquet(path)
    if index_col and index_col not in df.columns and len(df.inputFiles()) == 1:
        return df.withColumn(index_col, F.monotonically_increasing_id())
    return df


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in ``data_dir`` as Parquet or CSV."""
    return any(exists(spark, path) for path in _candidate_paths(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Invalid values become null; missing columns raise an error."""
    df = read_raw_table(spark, data_dir, table)
    declared_types = TABLES[table]
    if df.dtypes == list(declared_types.items()):
        return df
    require_columns(df, declared_types, f"table {table}")
    source_types = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        col, data_type = F.col(name), declared_types[name]
        return (
            parse_value(col, data_type)
            if source_types[name] == "string"
            else col.try_cast(data_type)
        ).alias(name)

    return df.select(*map(cast_column, declared_types))


def read_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet, as in a new installation."""
    if has_table(spark, data_dir, table):
        return read_table(spark, data_dir, table)
    return create_small_table(spark, [], table_schema(table))


def append_new(
    df: DataFrame, data_dir: str, table: str, key_cols: list[str]
) -> DataFrame:
    """Append rows whose key is not already in the Parquet table, and return the full table."""
    spark = df.sparkSession
    path = f"{data_dir}/{table}.parquet"
    reader = spark.read.schema(table_schema(table))
    new_df = (
        df.join(reader.parquet(path), key_cols, "left_anti")
        if exists(spark, path)
        else df
    )
    new_df.select(*TABLES[table]).write.mode("append").parquet(path)
    return reader.parquet(path)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the partition count is at most half the default parallelism."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. Larger scans are returned unchanged.

    Text compresses so well that a file too small for Spark to split can still be slow to parse.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet table as a stream with its declared schema, picking up new files as they arrive."""
    path = resolve_table_path(spark, data_dir, table)
    if not path.endswith(".parquet"):
        raise InputError(f"table {table} must be Parquet to be read as a stream")
    if not is_folder(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(table_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
