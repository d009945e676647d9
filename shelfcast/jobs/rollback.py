"""Roll back champion models to the target versions in their rollback manifests."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.registry import ModelRegistry
from shelfcast.jobs.run_log import log_registry_events
from shelfcast.operators import documents
from shelfcast.schemas import table_schema
from shelfcast.settings import Settings
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import read_table
from shelfcast.sources.upserts import BatchLog


def roll_back(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    confirm: bool = False,
    reason: str = "requested by an operator",
) -> DataFrame:
    """Validate each site's latest manifest and return the rollback outcome. Runs as a dry run unless ``confirm`` is set.

    A confirmed rollback updates the champions in the ``registry`` and appends a new version of each executed
    manifest to ``manifests``. Model versions and history entries are never deleted.
    """
    manifest_log = BatchLog(
        spark, f"{output_dir}/manifests", table_schema("job_artifacts")
    )
    artifacts = read_table(spark, data_dir, "job_artifacts").unionByName(
        manifest_log.read()
    )
    plan = documents.plan_rollbacks(artifacts, confirm)
    if confirm:
        plan = materialize(plan)
        champion_updates = plan.filter("champion_moved").select(
            "site_id",
            F.lit(settings.model_name).alias("model_name"),
            F.col("rollback_target").alias("champion"),
        )
        ModelRegistry(spark, f"{output_dir}/registry").move_champions(champion_updates)
        rollback_events = champion_updates.selectExpr(
            "site_id", "string(null) as run_id"
        )
        log_registry_events(
            rollback_events, output_dir, settings.model_name, "rollback"
        )
        batch_id = max(manifest_log.batches(), default=-1) + 1
        manifest_log.append(
            documents.executed_manifests(plan, datetime.now(UTC), reason), batch_id
        )
    return plan.select(
        "site_id",
        "mode",
        "outcome",
        "rollback_target",
        "champion_moved",
        "history_length",
    )


def rollback_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a rollback of every site against a scratch registry, first as a dry run and then confirmed."""
    output_dir = make_scratch_folder(spark)
    return roll_back(spark, data_dir, output_dir).unionByName(
        roll_back(spark, data_dir, output_dir, confirm=True)
    )
