"""Skew-tolerant helpers for deduplicating and selecting rows by key and sort order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.folders import materialize

# A key with more rows than this is treated as a hot key and never sent to a single task.
HOT_KEY_ROWS = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each key, with ``extra_aggs`` appended.

    Unlike a ranking window, this partially aggregates each key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    aggregated_df = df.groupBy(*keys).agg(latest_row.alias("winner"), *extra_aggs)
    return aggregated_df.select(
        *keys, "winner.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def keep_latest(
    keys: Sequence[str], *order_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies ``get_latest_rows``, for use as a keyed table's merge function."""
    return lambda df: get_latest_rows(df, keys, order_by)


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def split_hot_keys(
    df: DataFrame, key: str, limit: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys (at most ``limit`` rows each) and hot keys, or None if there are no hot keys."""
    hot_keys_df = materialize(
        df.groupBy(key).count().filter(F.col("count") > limit).select(key)
    )
    if hot_keys_df.isEmpty():
        return df, None
    return df.join(hot_keys_df, key, "left_anti"), df.join(
        hot_keys_df, key, "left_semi"
    )
