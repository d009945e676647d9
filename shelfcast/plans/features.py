"""Queries that build the demand panel, its features and its time-based splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import asof, features, splits
from shelfcast.operators.backtest import history_std
from shelfcast.operators.keyed import union_all
from shelfcast.plans.ingest import normalize_stock
from shelfcast.plans.inputs import load_holdout, load_panel, load_parts, load_series
from shelfcast.settings import PanelSettings
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import read_table

SMOKE_PANEL = PanelSettings(max_parts=10, max_days=90)


def parts_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part catalogue deduplicated to one row per part for use in joins."""
    return load_parts(spark, data_dir)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily demand panel: one row per part and day, with part attributes."""
    return load_panel(spark, data_dir)


def subset_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of the panel for smoke tests."""
    return load_panel(spark, data_dir, SMOKE_PANEL)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with calendar, lag and rolling features."""
    return features.build_features(load_series(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with complete features, labelled 'train' or 'test' by date."""
    return load_holdout(spark, data_dir).rows()


def split_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges and sizes of the holdout, drift and calibration splits."""
    return splits.summarize_splits(load_holdout(spark, data_dir))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feature table is ready for training, before and after dropping incomplete rows."""
    series = materialize(load_series(spark, data_dir))
    stages = {
        "all": features.build_features(series),
        "complete": splits.build_complete_features(series),
    }
    return union_all(
        features.check_training_readiness(df).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of each part's training demand, used to size safety stock."""
    histories = load_holdout(spark, data_dir).histories().filter("history_rows > 0")
    return histories.select(
        "part_id",
        F.expr("bigint(history_rows) as train_rows"),
        history_std().alias("demand_std"),
    )


def _load_movement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof.distinct_movement_times(read_table(spark, data_dir, "stock_movements"))


def demand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stock movement to the latest demand known on its date, with a two-year lookback."""
    return asof.with_demand_as_of(
        _load_movement_times(spark, data_dir),
        read_table(spark, data_dir, "demand_history"),
    )


def stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stock movement to the latest stock record ingested for its part, with a 30-day lookback."""
    return asof.with_stock_as_of(
        _load_movement_times(spark, data_dir), normalize_stock(spark, data_dir)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table of the demand and stock known at the time of each stock movement."""
    return asof.with_stock_as_of(
        demand_as_of(spark, data_dir), normalize_stock(spark, data_dir)
    )
