"""Queries on feature drift and data quality. The first 80% of the dates are the reference period."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import drift, profiles
from shelfcast.operators.features import build_features
from shelfcast.operators.splits import build_complete_features
from shelfcast.plans.inputs import load_holdout
from shelfcast.schemas import INVENTORY_CONTRACTS
from shelfcast.settings import DriftSettings, SplitSettings
from shelfcast.sources.tables import read_table
from shelfcast.threads import parallel_map

_DRIFT_SETTINGS = DriftSettings()


def _load_complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = load_holdout(spark, data_dir)
    return drift.with_period(
        build_complete_features(holdout.series),
        holdout.period,
        SplitSettings.reference_fraction,
    )


def _load_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = load_holdout(spark, data_dir)
    return drift.with_period(
        build_features(holdout.series), holdout.period, SplitSettings.reference_fraction
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature using the exact Wasserstein distance."""
    return drift.numeric_drift(_load_complete_features(spark, data_dir))


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the numeric drift scores from binned values, to within 0.008 plus 0.25% of the exact scores."""
    return drift.numeric_drift_approx(_load_complete_features(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each numeric feature."""
    return drift.ks_drift(_load_complete_features(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each categorical feature's distribution using the Jensen-Shannon distance."""
    return drift.categorical_drift(_load_complete_features(spark, data_dir))


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each categorical feature."""
    return drift.chi_square_drift(_load_complete_features(spark, data_dir))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift status for each monitored column and for the dataset as a whole."""
    return drift.drift_summary(_load_complete_features(spark, data_dir)).drop(
        "reference_rows", "current_rows"
    )


def drift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift status per part category to help locate the source of drift."""
    categorical_columns = tuple(
        name for name in _DRIFT_SETTINGS.categorical_columns if name != "category_id"
    )
    settings = replace(_DRIFT_SETTINGS, categorical_columns=categorical_columns)
    summary_df = drift.drift_summary(
        _load_complete_features(spark, data_dir), settings, by=["category_id"]
    )
    return summary_df.drop("threshold").withColumnRenamed(
        "dataset_drift", "category_drift"
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature in both periods: missing values, range, mean, spread and exact quartiles."""
    return profiles.numeric_profile(
        _load_all_features(spark, data_dir), _DRIFT_SETTINGS.numeric_columns
    )


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature using quantile sketches for the quartiles, with at most 0.1% rank error."""
    return profiles.numeric_profile_approx(
        _load_all_features(spark, data_dir), _DRIFT_SETTINGS.numeric_columns
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical feature in both periods."""
    return profiles.category_profile(
        _load_all_features(spark, data_dir), _DRIFT_SETTINGS.categorical_columns
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five inventory tables: duplicate and empty rows, missing values, constant or duplicate columns."""
    tables = parallel_map(
        spark, lambda table: read_table(spark, data_dir, table), INVENTORY_CONTRACTS
    )
    return profiles.dataset_profile(dict(zip(INVENTORY_CONTRACTS, tables)))
