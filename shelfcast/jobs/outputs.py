"""Jobs that collect output artifacts into a table and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import documents
from shelfcast.settings import Settings
from shelfcast.sources.files import write_table
from shelfcast.sources.folders import make_scratch_folder
from shelfcast.sources.landing import read_job_outputs
from shelfcast.sources.tables import append_new, read_table


def collect_outputs(
    spark: SparkSession, jobs_dir: str, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Append the current version of each job output to the ``job_artifacts`` table."""
    return append_new(
        read_job_outputs(spark, jobs_dir, settings.site_id),
        data_dir,
        "job_artifacts",
        ["artifact_id"],
    )


def check_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all artifact validation failures to ``output_faults``. Only latest-version failures block a release."""
    failures = documents.output_faults(read_table(spark, data_dir, "job_artifacts"))
    return write_table(
        failures, f"{output_dir or make_scratch_folder(spark)}/output_faults"
    )
