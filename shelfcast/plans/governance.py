"""Queries over the training runs, registry events and job artifacts logged by each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import documents, registry_log, runs
from shelfcast.sources.tables import read_table


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started run for each site and experiment."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return runs.latest_runs(
        runs_df.select("site_id", "experiment", "run_id", "start_time", "run_status")
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of logged error metrics per run and model."""
    return runs.run_metrics(read_table(spark, data_dir, "model_runs"))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree model with the per-series models in each baseline run."""
    return runs.champion_challenger(read_table(spark, data_dir, "model_runs"))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each retraining run's candidate model qualifies for promotion to champion."""
    return runs.promotion_gate(read_table(spark, data_dir, "model_runs"))


def temporal_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's test period starts strictly after its training period ends."""
    return runs.temporal_leakage(read_table(spark, data_dir, "model_runs"))


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model version, champion and rollback target after each registry event."""
    events = read_table(spark, data_dir, "registry_events")
    return registry_log.build_champion_history(
        events, registry_log.assign_model_versions(events)
    ).drop("event_at")


def document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job artifact is parseable and usable."""
    return documents.document_checks(read_table(spark, data_dir, "job_artifacts"))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required keys missing from retraining summaries, rollback manifests and audit summaries."""
    return documents.missing_keys(read_table(spark, data_dir, "job_artifacts"))


def sensitive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each job artifact for terms that may indicate secrets."""
    return documents.sensitive_terms(read_table(spark, data_dir, "job_artifacts"))


def output_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and age of each site's expected artifacts."""
    return documents.output_freshness(read_table(spark, data_dir, "job_artifacts"))


def output_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's artifact status, latest drift flag and latest model decision."""
    return documents.output_health(read_table(spark, data_dir, "job_artifacts"))
