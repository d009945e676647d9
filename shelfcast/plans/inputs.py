"""Input loaders shared by queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import panel
from shelfcast.operators.splits import Holdout
from shelfcast.settings import PanelSettings, SeriesSettings, Settings
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import is_underpartitioned, read_table

# Closed-form series forecasts: no parameters are fitted, so results can be verified by hand.
CLOSED_FORM_SETTINGS = Settings(series=SeriesSettings(regular_model="seasonal_naive"))


def load_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load part metadata, one row per part."""
    return panel.build_parts_metadata(read_table(spark, data_dir, "part_master"))


def _apply_panel_limits(demand_df: DataFrame, limits: PanelSettings) -> DataFrame:
    return panel.subset_panel(
        demand_df.filter(panel.is_valid_demand()), limits.max_parts, limits.max_days
    )


def load_panel(
    spark: SparkSession, data_dir: str, limits: PanelSettings = PanelSettings()
) -> DataFrame:
    """Load the demand panel: one row per part and day, with part attributes."""
    daily_df = panel.deduplicate_daily_demand(
        _apply_panel_limits(read_table(spark, data_dir, "demand_history"), limits)
    )
    return panel.build_training_table(daily_df, load_parts(spark, data_dir))


def load_series(
    spark: SparkSession, data_dir: str, limits: PanelSettings = PanelSettings()
) -> DataFrame:
    """Load one row per part with its demand series and metadata."""
    demand_df = read_table(spark, data_dir, "demand_history")
    # Spark sizes partitions by bytes, so it would coalesce a small input into one or two and limit downstream parallelism.
    partition_args = (
        [spark.sparkContext.defaultParallelism]
        if is_underpartitioned(demand_df)
        else []
    )
    # Duplicates per part and day are rare, so fully deduplicating before the shuffle would only add a sort.
    partitioned_df = panel.deduplicate_hot_key_demand(
        _apply_panel_limits(demand_df, limits)
    ).repartition(*partition_args, "part_id")
    return panel.build_demand_series(partitioned_df, load_parts(spark, data_dir))


def load_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Holdout:
    """Materialize the demand series and split them into training and test periods."""
    return Holdout.of(
        materialize(load_series(spark, data_dir, settings.panel)),
        settings.splits.train_fraction,
    )
