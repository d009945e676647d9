"""Load landing files (API pages, CSV deliveries and job outputs) as the raw tables that jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.operators.deliveries import FILE_KEY
from shelfcast.operators.documents import CSV_OUTPUT, EXPECTED_OUTPUTS, REQUIRED_KEYS
from shelfcast.operators.keyed import union_all
from shelfcast.sources.csv_text import extract_records_from_blocks, read_file_records
from shelfcast.sources.folders import glob_paths
from shelfcast.sources.tables import has_table, read_table


def _path_part(index_from_end: int) -> Column:
    """Return a segment of the input file path: 1 is the file name, 2 its parent directory, and so on."""
    return F.element_at(F.split("_metadata.file_path", "/"), -index_from_end)


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``api_pages`` from one file per response, with paths like ROOT/20260328T123106Z/parts/17.json.

    File numbers must be unique and increase in fetch order.
    """
    return spark.read.text(f"{root}/*/*/*.json", wholetext=True).select(
        F.substring_index(_path_part(1), ".", 1).cast("bigint").alias("page_id"),
        F.to_timestamp_ntz(_path_part(3), F.lit("yyyyMMdd'T'HHmmss'Z'")).alias(
            "snapshot_at"
        ),
        _path_part(2).alias("resource"),
        F.col("value").alias("payload"),
    )


def read_deliveries(
    spark: SparkSession, root: str, file_name: str | None = None
) -> DataFrame:
    """Read delivered CSV records with their ``unclosed`` quote flag, optionally filtered by ``file_name``.

    ``root`` contains either the uploaded ``delivery_blocks`` table or one numbered directory per delivery, with paths
    like ROOT/42/demand_history.csv.
    """
    if has_table(spark, root, "delivery_blocks"):
        blocks = read_table(spark, root, "delivery_blocks")
        return extract_records_from_blocks(
            blocks.filter(F.col("file_name") == file_name) if file_name else blocks,
            FILE_KEY,
        )
    file_key = dict(zip(FILE_KEY, (_path_part(2).cast("bigint"), _path_part(1))))
    return read_file_records(spark, f"{root}/*/{file_name or '*.csv'}", file_key)


def read_job_outputs(spark: SparkSession, output_dir: str, site_id: int) -> DataFrame:
    """Read ``job_artifacts`` from the job outputs in ``output_dir`` or its immediate subdirectories.

    Each line of a JSON output and each file of the CSV output is one document. Documents that do not specify a site
    default to ``site_id``.
    """

    def read_artifacts(artifact_type: str, paths: list[str]) -> DataFrame:
        return spark.read.text(paths, wholetext=artifact_type == CSV_OUTPUT).selectExpr(
            "xxhash64(_metadata.file_path, value) as artifact_id",
            f"coalesce(try_cast(get_json_object(value, '$.site_id') as bigint), {site_id:d}) as site_id",
            f"'{artifact_type}' as artifact",
            "timestamp_ntz'1970-01-01' + unix_millis(_metadata.file_modification_time) * interval '0.001' second"
            " as written_at",
            "value as body",
        )

    paths_by_type = {
        artifact_type: glob_paths(spark, f"{output_dir}/{artifact_type}")
        + glob_paths(spark, f"{output_dir}/*/{artifact_type}")
        for artifact_type in (*EXPECTED_OUTPUTS, *REQUIRED_KEYS)
    }
    if not any(paths_by_type.values()):
        raise InputError(f"no job outputs in {output_dir}")
    return union_all(
        read_artifacts(artifact_type, paths)
        for artifact_type, paths in paths_by_type.items()
        if paths
    )
