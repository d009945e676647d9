"""Calendar, lag and rolling features for demand series. Features only use demand from earlier days."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.numeric import concat_matching_labels, finite_or_null
from shelfcast.operators.panel import PANEL_KEY, PART_ATTRIBUTES

LAGS = (7, 14, 28)

# Number of preceding rows required for all of a row's features to be populated.
WARM_UP_ROWS = 28

FEATURES = {
    "day_of_week": "int",
    "month": "int",
    "week_of_year": "int",
    "is_weekend": "int",
    "lag_7": "double",
    "lag_14": "double",
    "lag_28": "double",
    "rolling_mean_7": "double",
    "rolling_mean_28": "double",
    "rolling_std_28": "double",
    "category_id": "string",
    "supplier_id": "string",
    "lead_time_days": "bigint",
    "demand_pattern_intermittent": "int",
}

# Stock and cost fields derive from demand or from decisions based on it, so using them would cause target leakage.
LEAKAGE_FIELDS = (
    "current_stock",
    "reorder_point",
    "safety_stock",
    "unit_cost",
    "order_cost",
    "annual_holding_cost_per_unit",
    "stockout_flag",
)


def select_model_features(
    features: Iterable[str] | None = None, excluded: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the demand model's input columns, defaulting to all features and the part id, minus ``excluded``.

    Raises ``InputError`` if ``features`` contains a stock field, a cost field, the target or an excluded feature.
    """
    if features is None:
        return tuple(name for name in (*FEATURES, "part_id") if name not in excluded)
    selected = tuple(features)
    disallowed = [
        name
        for name in selected
        if name in (*LEAKAGE_FIELDS, "quantity_demand", *excluded)
    ]
    if disallowed:
        raise InputError(f"these fields must not be forecast features: {disallowed}")
    return selected


def _offset_sum_sql(window: int, template: str = "{}") -> str:
    """Build SQL that sums ``template`` over the previous ``window`` values, expressed as offsets from the latest one.

    Offsets avoid catastrophic cancellation in the variance and make it exactly 0 for a constant window. The sum is
    unrolled so that Spark can use codegen; array lambdas and sliding window frames are interpreted.
    """
    offsets = [
        f"coalesce(get(quantities, position - {lag}) - previous, 0d)"
        for lag in range(2, window + 1)
    ]
    weekly_sums = [
        " + ".join(map(template.format, offsets[i : i + 7]))
        for i in range(0, len(offsets), 7)
    ]
    return f"(({') + ('.join(weekly_sums)}))"


def _rolling_mean_sql(window: int) -> str:
    return f"(count_{window} * previous + {_offset_sum_sql(window)}) / count_{window}"


def _rolling_std_sql(window: int) -> str:
    # Spark extracts a common subexpression into its own method, keeping the generated code small enough for the JIT.
    sum_squares = _offset_sum_sql(window, "pow({}, 2d)")
    centred_sum = f"{sum_squares} - least(pow({_offset_sum_sql(window)}, 2d) / count_{window}, {sum_squares})"
    return f"coalesce(sqrt(({centred_sum}) / greatest(count_{window} - 1d, 1d)), 0d)"


def build_features(
    series_df: DataFrame,
    start: Column | None = None,
    stop: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each series into feature rows from zero-based position ``start`` to ``stop`` (exclusive).

    Lags and rolling windows are measured in rows, not days, and only the requested rows are computed. ``keep`` lists
    additional series columns to pass through to each row.
    """
    bounds = {
        "start": F.lit(0) if start is None else start,
        "stop": F.size("dates") if stop is None else stop,
    }
    positions_df = series_df.withColumns(bounds).selectExpr(
        "*", "explode(if(start < stop, sequence(start, stop - 1), null)) as position"
    )
    observations_df = positions_df.selectExpr(
        "*",
        "dates[position] as demand_date",
        "coalesce(patterns[position], part_pattern) as demand_pattern",
        "get(quantities, position - 1) as previous",
        *[
            f"double(greatest(least(position, {window}), 1)) as count_{window}"
            for window in (7, 28)
        ],
    )
    return observations_df.selectExpr(
        *PANEL_KEY,
        "quantities[position] as quantity_demand",
        "demand_pattern",
        "weekday(demand_date) as day_of_week",
        "month(demand_date) as month",
        "weekofyear(demand_date) as week_of_year",
        "int(weekday(demand_date) >= 5) as is_weekend",
        *[f"get(quantities, position - {lag}) as lag_{lag}" for lag in LAGS],
        f"{_rolling_mean_sql(7)} as rolling_mean_7",
        f"{_rolling_mean_sql(28)} as rolling_mean_28",
        f"{_rolling_std_sql(28)} as rolling_std_28",
        *PART_ATTRIBUTES,
        "int(demand_pattern = 'intermittent') as demand_pattern_intermittent",
        *keep,
    )


def null_feature_count() -> Column:
    """Count the null features in each row."""
    return F.expr(" + ".join(f"int({name} is null)" for name in FEATURES))


def check_training_readiness(features_df: DataFrame) -> DataFrame:
    """Validate a feature table for training, returning one row with the result and any failure reasons."""
    daily_counts_df = features_df.groupBy("demand_date").agg(
        F.count("*").alias("day_rows"),
        F.sum(null_feature_count()).alias("day_nulls"),
        F.count(finite_or_null(F.col("quantity_demand"))).alias("day_targets"),
    )
    totals_df = daily_counts_df.selectExpr(
        "zeroifnull(sum(day_rows)) as row_count",
        "count(demand_date) as date_count",
        "zeroifnull(sum(day_nulls)) as null_cells",
        "zeroifnull(sum(day_targets)) as finite_targets",
    )
    part_count = features_df.agg(F.count_distinct("part_id")).scalar()
    reasons = concat_matching_labels(
        {
            "empty": F.expr("row_count = 0"),
            "null_features": F.expr("null_cells > 0"),
            "non_finite_target": F.expr("finite_targets < row_count"),
            "too_few_dates": F.expr("date_count < 2"),
        }
    )
    return totals_df.select(
        "row_count",
        part_count.alias("part_count"),
        "date_count",
        "null_cells",
        reasons.alias("reasons"),
        (reasons == "").alias("passed"),
    )
