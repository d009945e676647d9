"""Point-in-time joins that enrich stock movements with the part data available at movement time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null
from shelfcast.operators.keyed import get_latest_rows
from shelfcast.sources.folders import materialize


def as_of_join(
    events: DataFrame,
    facts: DataFrame,
    join_key: str,
    event_time_col: str,
    fact_time_col: str,
    ttl_days: int,
    tie_breakers: Sequence[str],
    bucket_days: int = 16,
) -> DataFrame:
    """Left-join each event to the latest fact for its key at or before the event time, within ``ttl_days``.

    Facts are deduplicated by key and time, keeping the highest ``tie_breakers``. Fact times are dates or snapshot
    timestamps, so their cardinality per key is bounded. Each fact is exploded into every date bucket its validity
    interval overlaps, and events are joined on key and bucket. This avoids a window over the events: a hot key is
    spread across its buckets, and Spark splits any partition that is still skewed.
    """

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(timestamp.cast("date")) / bucket_days)

    deduped_facts = get_latest_rows(
        facts.dropna(subset=[join_key, fact_time_col]),
        [join_key, fact_time_col],
        tie_breakers,
    ).drop(*tie_breakers)
    valid_from = F.col(fact_time_col).cast("timestamp_ntz")
    expires_at = valid_from + F.make_dt_interval(F.lit(ttl_days))
    replaced_at = F.col("replaced_at")
    bucketed_facts = (
        deduped_facts.withColumn(
            "replaced_at",
            F.lead(valid_from).over(
                Window.partitionBy(join_key).orderBy(fact_time_col)
            ),
        )
        .withColumn(
            "bucket",
            F.explode(
                F.sequence(
                    to_bucket(valid_from), to_bucket(F.least(expires_at, replaced_at))
                )
            ),
        )
        .withColumnRenamed(join_key, "fact_key")
    )
    event_time = F.col(event_time_col)
    join_conditions = [
        F.col(join_key) == F.col("fact_key"),
        to_bucket(event_time) == F.col("bucket"),
        event_time.between(valid_from, expires_at),
        replaced_at.isNull() | (event_time < replaced_at),
    ]
    return events.join(bucketed_facts, join_conditions, "left").drop(
        "fact_key", "bucket", "replaced_at"
    )


def distinct_movement_times(ledger: DataFrame) -> DataFrame:
    """Return the distinct combinations of movement ID, part ID and timestamp."""
    return ledger.select("movement_id", "part_id", "moved_at").distinct()


def with_demand_as_of(
    movements: DataFrame, demand: DataFrame, ttl_days: int = 730
) -> DataFrame:
    """Add the part's latest demand record as of each movement. Corrections supersede earlier lines."""
    facts = demand.withColumn(
        "quantity_demand", finite_or_null(F.col("quantity_demand"))
    )
    return as_of_join(
        movements, facts, "part_id", "moved_at", "demand_date", ttl_days, ["line_no"]
    )


def with_stock_as_of(
    movements: DataFrame, stock: DataFrame, ttl_days: int = 30
) -> DataFrame:
    """Add the part's last fetched stock record as of each movement. Quantities are not summed across lots."""
    fetch_order = ["page_id", "record_pos"]
    quantity = F.col("quantity").alias("stock_quantity")
    facts = stock.select(
        "part_id", "snapshot_at", quantity, "location_id", "status", *fetch_order
    )
    # Materialize first; otherwise pushing down the join predicates would repeat the JSON parsing.
    facts = materialize(facts)
    # Use a different bucket size from the demand join; if chained they would share a shuffle, disabling skew handling.
    return as_of_join(
        movements,
        facts,
        "part_id",
        "moved_at",
        "snapshot_at",
        ttl_days,
        fetch_order,
        bucket_days=10,
    )
