"""Build clean daily time series from raw demand lines and the part catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null, is_finite
from shelfcast.operators.keyed import HOT_KEY_ROWS, get_latest_rows, split_hot_keys
from shelfcast.schemas import LINE_NO

PANEL_KEY = ("part_id", "demand_date")
PART_ATTRIBUTES = ("category_id", "supplier_id", "lead_time_days")
UNKNOWN_PATTERN = "unknown"

# Default SQL expressions for columns missing from the catalogue.
_CATALOGUE_DEFAULTS = {
    "demand_pattern": "string(null)",
    "lead_time_days": "1L",
    "current_stock": "0d",
    "unit_cost": "double(null)",
}


def build_parts_metadata(catalogue_df: DataFrame) -> DataFrame:
    """Deduplicate the catalogue to one row per part for joins, taking all values from the part's first line."""
    existing_cols = catalogue_df.columns
    defaults = {
        name: F.expr(value)
        for name, value in _CATALOGUE_DEFAULTS.items()
        if name not in existing_cols
    }
    first_line = F.min_by(
        F.struct("category_id", "supplier_id", *_CATALOGUE_DEFAULTS), LINE_NO
    )
    return (
        catalogue_df.withColumns(defaults)
        .filter("part_id is not null")
        .groupBy("part_id")
        .agg(first_line.alias("first_line"), F.count("*").alias("source_rows"))
        .select("part_id", "first_line.*", "source_rows")
        .withColumns(
            {
                name: finite_or_null(F.col(name))
                for name in ("current_stock", "unit_cost")
            }
        )
        .fillna(UNKNOWN_PATTERN, ["demand_pattern"])
    )


def is_valid_demand() -> Column:
    """Check that a demand line has a part id, a date and a finite, non-negative quantity. Never evaluates to null."""
    is_complete = F.expr(
        "part_id is not null and demand_date is not null and quantity_demand is not null"
    )
    return is_complete & is_finite("quantity_demand") & F.expr("quantity_demand >= 0")


def _filter_valid_demand(demand_df: DataFrame) -> DataFrame:
    return demand_df.filter(is_valid_demand()).select(
        *PANEL_KEY, "quantity_demand", "demand_pattern", LINE_NO
    )


def deduplicate_daily_demand(demand_df: DataFrame) -> DataFrame:
    """Keep the valid line with the highest line number per part and day, so corrections override earlier lines."""
    return get_latest_rows(_filter_valid_demand(demand_df), PANEL_KEY, [LINE_NO])


def deduplicate_hot_key_demand(
    demand_df: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return valid demand lines, deduplicating by day only for parts with more than ``hot_key_rows`` rows.

    This bounds the group size when the lines are later aggregated into an array per part.
    """
    regular_df, hot_df = split_hot_keys(
        _filter_valid_demand(demand_df), "part_id", hot_key_rows
    )
    return (
        regular_df
        if hot_df is None
        else regular_df.unionByName(deduplicate_daily_demand(hot_df))
    )


def build_training_table(daily_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Join daily demand to part attributes, excluding stock and cost fields to prevent target leakage."""
    attributes_df = parts_df.select(
        "part_id", F.col("demand_pattern").alias("part_pattern"), *PART_ATTRIBUTES
    )
    pattern = F.coalesce("demand_pattern", "part_pattern", F.lit(UNKNOWN_PATTERN))
    return daily_df.join(attributes_df, "part_id", "left").select(
        *PANEL_KEY, "quantity_demand", pattern.alias("demand_pattern"), *PART_ATTRIBUTES
    )


def subset_panel(
    df: DataFrame, max_parts: int | None, max_days: int | None
) -> DataFrame:
    """Select a deterministic subset for smoke tests: the first parts by id, then the earliest dates in their rows."""
    for name, limit in zip(PANEL_KEY, (max_parts, max_days)):
        if limit is not None:
            selected_keys_df = df.select(name).distinct().orderBy(name).limit(limit)
            df = df.join(selected_keys_df, name, "left_semi").select(*df.columns)
    return df


def build_demand_series(demand_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Build one row per part with its metadata and date-ordered ``dates``, ``quantities`` and ``patterns`` arrays.

    ``demand_df`` should come from ``deduplicate_daily_demand`` or ``deduplicate_hot_key_demand``, which bound the rows
    per part. Duplicates within a day resolve to the highest line number. With this layout, features, splits and
    per-series forecasts need no further shuffle or join.
    """
    grouped_df = demand_df.groupBy("part_id").agg(
        F.expr(
            f"collect_list(struct(demand_date, {LINE_NO}, quantity_demand, demand_pattern)) as days"
        )
    )
    # Spark sorts numbers much faster than structs, so pack each element's date and index into a bigint sort key.
    sort_keys = "transform(days, (day, index) -> shiftleft(bigint(unix_date(day.demand_date)), 32) + index)"
    sorted_by_date = (
        f"transform(sort_array({sort_keys}), key -> days[int(key & {2**32 - 1})])"
    )
    # Only lines within the same day can still be out of order, so the struct sort is cheap.
    sorted_df = grouped_df.withColumn("days", F.sort_array(F.expr(sorted_by_date)))
    latest_per_day = "filter(days, (day, index) -> day.demand_date is distinct from get(days, index + 1).demand_date)"
    series_df = sorted_df.withColumn("days", F.expr(latest_per_day)).selectExpr(
        "part_id",
        "days.demand_date as dates",
        "days.quantity_demand as quantities",
        "days.demand_pattern as patterns",
    )
    metadata_df = parts_df.drop("source_rows").withColumnRenamed(
        "demand_pattern", "part_pattern"
    )
    return series_df.join(metadata_df, "part_id", "left").fillna(
        UNKNOWN_PATTERN, ["part_pattern"]
    )
