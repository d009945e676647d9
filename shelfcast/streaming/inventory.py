"""Streaming jobs that incrementally update stock lots, demand features and the movement review list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import pages
from shelfcast.operators.features import WARM_UP_ROWS, build_features
from shelfcast.operators.keyed import keep_latest, get_latest_rows, union_all
from shelfcast.operators.movements import is_valid_movement, filter_movements_for_review
from shelfcast.operators.panel import (
    PANEL_KEY,
    deduplicate_daily_demand,
    build_demand_series,
    is_valid_demand,
    build_parts_metadata,
)
from shelfcast.schemas import LINE_NO
from shelfcast.settings import RiskSettings
from shelfcast.sources.folders import cached, materialize, make_scratch_folder
from shelfcast.sources.tables import read_table, repartition_small_scan, stream_table
from shelfcast.sources.upserts import BATCH, BatchLog, TimeLog, UpsertTable, state_table
from shelfcast.streaming.runner import Pace, append_deduplicated, run_batches
from shelfcast.threads import run_concurrently

# Maximum number of part IDs in an IN filter, which is pushed down to skip the Parquet pages of other parts.
_MAX_FILTER_PART_IDS = 1000


def _lot_records(elements: DataFrame) -> DataFrame:
    return pages.normalize(elements, "stock_records").withColumn(
        "first_seen_at", F.col("snapshot_at")
    )


def _latest_lots(lots: DataFrame) -> DataFrame:
    first_seen = F.min("first_seen_at").alias("earliest")
    latest_df = get_latest_rows(
        lots, ["id"], ["snapshot_at", *pages.RECORD_KEY], first_seen
    )
    return latest_df.withColumn("first_seen_at", F.col("earliest")).drop("earliest")


def stream_stock_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert one row per stock lot as API pages arrive. Late-arriving pages never overwrite newer values.

    Invalid pages and records without an ID are quarantined. Lots removed from the source are retained with
    ``is_current`` set to false.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "api_pages", pace.files_per_batch).filter(
        "resource = 'stock_records'"
    )
    schema = _lot_records(pages.parse_page_elements(stream)).schema
    page_quarantine = BatchLog(spark, f"{output_dir}/quarantine/pages", stream.schema)
    record_quarantine = BatchLog(spark, f"{output_dir}/quarantine/records", schema)
    lots = UpsertTable(spark, f"{output_dir}/lots", schema, _latest_lots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            pages.parse_page_elements(repartition_small_scan(batch_df))
        ) as elements, cached(_lot_records(elements)) as records:
            lots.upsert(_latest_lots(records.filter("id is not null")), batch_id)
            run_concurrently(
                spark,
                lambda: page_quarantine.append(
                    pages.get_invalid_pages(elements), batch_id
                ),
                lambda: record_quarantine.append(
                    records.filter("id is null"), batch_id
                ),
            )

    run_batches(stream, process_batch, output_dir, pace)
    lots_df = lots.read()
    is_current = F.col("snapshot_at") == lots_df.agg(F.max("snapshot_at")).scalar()
    fields = [name for name in pages.RESOURCE_FIELDS["stock_records"] if name != "id"]
    return lots_df.select(
        "id", "snapshot_at", *fields, "first_seen_at", is_current.alias("is_current")
    )


def _recompute_affected_features(
    updates_df: DataFrame, daily_df: DataFrame, parts: DataFrame
) -> DataFrame:
    """Recompute features for the updated dates and for later rows whose lookback window includes them."""
    date_ranges = updates_df.groupBy("part_id").agg(
        F.min("demand_date").alias("since"), F.max("demand_date").alias("until")
    )
    series = build_demand_series(
        daily_df.join(date_ranges, "part_id", "left_semi"), parts
    ).join(date_ranges, "part_id")
    start = F.expr("int(array_position(dates, since)) - 1")
    stop = F.expr(
        f"least(int(array_position(dates, until)) + {WARM_UP_ROWS}, size(dates))"
    )
    return build_features(series, start, stop)


def _recent_days(daily_df: DataFrame) -> DataFrame:
    """Collect each part's latest rows into ``days``, the lookback window needed for a new day's features."""
    day_struct = F.struct(*[name for name in daily_df.columns if name != "part_id"])
    latest_first = F.sort_array(F.collect_list(day_struct), asc=False)
    return daily_df.groupBy("part_id").agg(
        F.slice(latest_first, 1, WARM_UP_ROWS).alias("days")
    )


def _add_lookback_days(
    updates_df: DataFrame, recent_df: DataFrame, daily_table: UpsertTable
) -> DataFrame:
    """Combine the updates with each part's lookback window, or with its full history if it has late-arriving data."""
    min_dates = updates_df.groupBy("part_id").agg(F.min("demand_date").alias("since"))
    affected_parts = materialize(recent_df.join(min_dates, "part_id"))
    is_late = F.expr("since <= days[0].demand_date")
    late_parts = affected_parts.filter(is_late).select("part_id")
    lookback_df = affected_parts.filter(~is_late).select("part_id", F.inline("days"))
    late_part_ids = [row.part_id for row in late_parts.take(_MAX_FILTER_PART_IDS + 1)]
    if not late_part_ids:
        return lookback_df.unionByName(updates_df)
    if len(late_part_ids) <= _MAX_FILTER_PART_IDS:
        history_df = daily_table.read().filter(F.col("part_id").isin(late_part_ids))
    else:
        history_df = daily_table.read().join(late_parts, "part_id", "left_semi")
    return materialize(
        union_all(
            [
                lookback_df,
                updates_df.join(late_parts, "part_id", "left_anti"),
                history_df,
            ]
        )
    )


def stream_demand_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the demand feature table from new, late-arriving and corrected daily demand.

    New dates need only each part's latest rows; the stored demand history is read for late or corrected dates. Invalid
    rows are quarantined. The part catalogue is read as a static table.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "demand_history", pace.files_per_batch)
    parts = build_parts_metadata(read_table(spark, data_dir, "part_master"))
    quarantine = BatchLog(spark, f"{output_dir}/quarantine", stream.schema)
    daily_table = UpsertTable(
        spark,
        f"{output_dir}/daily",
        deduplicate_daily_demand(stream).schema,
        keep_latest(PANEL_KEY, LINE_NO),
    )
    schema = build_features(build_demand_series(daily_table.read(), parts)).schema
    feature_table = UpsertTable(
        spark, f"{output_dir}/features", schema, keep_latest(PANEL_KEY, BATCH)
    )
    lookback_state = state_table(
        spark,
        f"{output_dir}/recent",
        _recent_days(daily_table.read()).schema,
        ["part_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, updates_df = run_concurrently(
            spark,
            lambda: quarantine.append(batch_df.filter(~is_valid_demand()), batch_id),
            lambda: daily_table.upsert(deduplicate_daily_demand(batch_df), batch_id),
        )
        daily_df = (
            updates_df
            if daily_table.is_new(before=batch_id)
            else _add_lookback_days(
                updates_df, lookback_state.read(before=batch_id), daily_table
            )
        )
        run_concurrently(
            spark,
            lambda: feature_table.upsert(
                _recompute_affected_features(updates_df, daily_df, parts), batch_id
            ),
            lambda: lookback_state.upsert(_recent_days(daily_df), batch_id),
        )

    run_batches(stream, process_batch, output_dir, pace)
    return feature_table.read()


def stream_movement_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Maintain a deduplicated log of movements that fail a stateless audit check. Invalid rows are quarantined."""
    output_dir = output_dir or make_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "stock_movements", pace.files_per_batch)
    quarantine = BatchLog(spark, f"{output_dir}/quarantine", stream.schema)
    schema = filter_movements_for_review(stream, settings).schema
    review_log = TimeLog(
        spark, f"{output_dir}/review", schema, "moved_at", hours_per_span=7 * 24
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine.append(batch_df.filter(~is_valid_movement()), batch_id),
            lambda: append_deduplicated(
                review_log,
                filter_movements_for_review(batch_df, settings),
                "movement_id",
                batch_id,
            ),
        )

    run_batches(stream, process_batch, output_dir, pace)
    return review_log.read()
