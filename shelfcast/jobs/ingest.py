"""Jobs that ingest API snapshots, refresh the normalized tables and validate the inventory tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import snapshot_id
from shelfcast.operators import pages
from shelfcast.plans.ingest import validate_tables
from shelfcast.sources.files import replace_partitions, write_table
from shelfcast.sources.folders import glob_paths, materialize, make_scratch_folder
from shelfcast.sources.landing import read_page_files
from shelfcast.sources.tables import append_new, read_table, repartition_small_scan
from shelfcast.threads import run_concurrently

_SNAPSHOT_KEY = ["snapshot_at", "resource"]
_PARTITION_COLUMNS = ["snapshot_id", "resource"]


def land_pages(spark: SparkSession, pages_dir: str, data_dir: str) -> DataFrame:
    """Append new API responses saved as SNAPSHOT/RESOURCE/NUMBER.json to the ``api_pages`` table."""
    return append_new(
        read_page_files(spark, pages_dir), data_dir, "api_pages", ["page_id"]
    )


def check_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate the five inventory tables against their contracts and write failure counts to ``table_failures``."""
    return write_table(validate_tables(spark, data_dir), f"{output_dir}/table_failures")


def _with_snapshot_id(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_id", snapshot_id(F.col("snapshot_at")))


def _refresh_table(elements: DataFrame, resource: str, output_dir: str) -> None:
    """Overwrite a normalized table with the latest snapshot, unless a previous run already landed a newer one."""
    resource_elements = elements.filter(F.col("resource") == resource)
    max_snapshot_at = F.max("snapshot_at")
    latest_at, latest_id = resource_elements.agg(
        max_snapshot_at.cast("string"), snapshot_id(max_snapshot_at)
    ).first()
    partition_paths = glob_paths(
        elements.sparkSession, f"{output_dir}/raw/snapshot_id=*/resource={resource}"
    )
    landed_ids = [
        path.split("/")[-2].removeprefix("snapshot_id=") for path in partition_paths
    ]
    if all(landed_id <= (latest_id or "") for landed_id in landed_ids):
        latest_snapshot = resource_elements.filter(
            F.col("snapshot_at") == F.lit(latest_at).cast("timestamp_ntz")
        )
        write_table(
            pages.normalize(latest_snapshot, resource),
            f"{output_dir}/normalized/{resource}",
        )


def _write_snapshots(df: DataFrame, path: str) -> DataFrame:
    replace_partitions(
        _with_snapshot_id(df).hint("rebalance", *_PARTITION_COLUMNS),
        path,
        _PARTITION_COLUMNS,
    )
    return df


def _snapshot_counts(elements: DataFrame, failures: DataFrame) -> DataFrame:
    counts = elements.groupBy(*_SNAPSHOT_KEY).agg(
        F.expr("count_if(zeroifnull(record_pos) = 0) as page_count"),
        F.expr("count_if(not is_page) as bad_pages"),
        F.expr("count_if(is_record) as raw_records"),
    )
    invalid_counts = failures.groupBy(*_SNAPSHOT_KEY).agg(
        F.count_distinct(*pages.RECORD_KEY).alias("invalid_records")
    )
    return _with_snapshot_id(
        counts.join(invalid_counts, _SNAPSHOT_KEY, "left")
    ).selectExpr(
        *_SNAPSHOT_KEY,
        "snapshot_id",
        "page_count",
        "bad_pages",
        "raw_records",
        "zeroifnull(invalid_records) as invalid_records",
        "snapshot_at = max(snapshot_at) over (partition by resource) as is_current",
    )


def ingest_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all snapshots, refresh the normalized tables from the latest one and return the counts.

    Writes ``raw`` (JSON Lines), ``bad_pages`` and ``failures`` partitioned by snapshot and resource, ``normalized``
    with one table per resource, and ``counts``. A rerun overwrites the partitions for the snapshots in its input
    and preserves all others.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    api_pages = read_table(spark, data_dir, "api_pages").filter(
        F.col("resource").isin(*pages.RESOURCE_FIELDS)
    )
    elements = materialize(pages.parse_page_elements(repartition_small_scan(api_pages)))
    raw = (
        _with_snapshot_id(pages.extract_page_records(elements))
        .select(*_PARTITION_COLUMNS, "record_json")
        .hint("rebalance", *_PARTITION_COLUMNS)
    )
    failures, *_ = run_concurrently(
        spark,
        lambda: _write_snapshots(
            materialize(pages.validate_normalized_tables(elements)),
            f"{output_dir}/failures",
        ),
        lambda: _write_snapshots(
            pages.get_invalid_pages(elements), f"{output_dir}/bad_pages"
        ),
        lambda: replace_partitions(
            raw, f"{output_dir}/raw", _PARTITION_COLUMNS, "text"
        ),
        *[
            partial(_refresh_table, elements, resource, output_dir)
            for resource in pages.RESOURCE_FIELDS
        ],
    )
    return write_table(_snapshot_counts(elements, failures), f"{output_dir}/counts")
