"""Classify demand by frequency and size variability (Syntetos, Boylan and Croston, 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import first_matching_label

DENSE_CLASSES = ("smooth", "erratic")
SPARSE_CLASSES = ("intermittent", "lumpy")

# Published thresholds at or above which demand is considered sparse (ADI) or variable (CV2).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def with_demand_class(series: DataFrame) -> DataFrame:
    """Add ``row_count``, ``demand_days``, ``adi``, ``cv2`` and ``demand_class`` to demand series.

    ``adi`` (average demand interval) is the row count divided by the number of days with demand. ``cv2`` is the squared
    coefficient of variation of nonzero demand. For a series with no demand, both are null and the class is 'no_demand'.
    """
    # Normalize demand sizes by the maximum to avoid overflow when squaring.
    normalized_df = (
        series.withColumn("largest", F.array_max("quantities"))
        .withColumn(
            "sizes",
            F.expr("transform(array_remove(quantities, 0d), size -> size / largest)"),
        )
        .selectExpr(
            "*",
            "bigint(size(quantities)) as row_count",
            "bigint(size(sizes)) as demand_days",
        )
        .withColumn(
            "mean_size",
            F.expr(
                "try_divide(aggregate(sizes, 0d, (total, size) -> total + size), demand_days)"
            ),
        )
    )
    sum_of_squares = F.expr(
        "aggregate(sizes, 0d, (total, size) -> total + size * size)"
    )
    cv2 = F.try_divide(sum_of_squares, "demand_days") / F.pow("mean_size", 2) - 1
    metrics_df = normalized_df.withColumns(
        {
            "adi": F.try_divide("row_count", "demand_days"),
            "cv2": F.when(cv2 < 1e-9, 0.0).otherwise(cv2),
        }
    )
    is_sparse = F.round("adi", 9) >= ADI_THRESHOLD
    is_variable = F.round("cv2", 9) >= CV2_THRESHOLD
    has_no_demand = F.col("demand_days") == 0
    class_conditions = {
        "no_demand": has_no_demand,
        "lumpy": is_sparse & is_variable,
        "intermittent": is_sparse,
        "erratic": is_variable,
    }
    return metrics_df.withColumn(
        "demand_class", first_matching_label(class_conditions, "smooth")
    ).drop("largest", "sizes", "mean_size")


def classify_demand(series: DataFrame) -> DataFrame:
    """Return each part's computed demand class and whether it matches the pattern stated on its earliest row."""
    stated_pattern = F.expr("coalesce(patterns[0], part_pattern)")
    expected_pattern = F.when(
        F.col("demand_class").isin(*DENSE_CLASSES), "regular"
    ).otherwise("intermittent")
    return with_demand_class(series).select(
        "part_id",
        "row_count",
        "demand_days",
        "adi",
        "cv2",
        "demand_class",
        stated_pattern.alias("stated_pattern"),
        (stated_pattern == expected_pattern).alias("pattern_agrees"),
    )
