"""Streaming metrics and alerts over the service's request log and gauge samples."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import service_metrics
from shelfcast.operators.alerts import (
    ALERT_RULES,
    SERIES_KEY,
    EPISODE_KEY,
    AlertRule,
    evaluate_rules,
    find_episodes,
)
from shelfcast.operators.keyed import keep_latest
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import stream_table
from shelfcast.sources.upserts import BATCH, TimeLog, UpsertTable, state_table
from shelfcast.streaming.runner import Pace, append_deduplicated, run_batches

_EPISODE_SCHEMA = (
    "site_id bigint, alert string, started_at timestamp_ntz, severity string, fired_at timestamp_ntz, "
    "resolved_at timestamp_ntz, sample_count bigint, withdrawn boolean"
)

# State per series: the latest sample timestamp and the episode open at that time, if any.
_OPEN_EPISODE_COLUMNS = ["started_at", "fired_at", "sample_count"]
_STATE_SCHEMA = (
    "site_id bigint, alert string, last_at timestamp_ntz, "
    "open struct<started_at: timestamp_ntz, fired_at: timestamp_ntz, sample_count: bigint>"
)


def _accumulate_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: Pace,
    count_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate each micro-batch of requests, add its window counts to a stored table, and return that table."""
    stream = stream_table(spark, data_dir, "api_requests", pace.files_per_batch)
    schema = count_fn(stream).schema
    *key_cols, count_col = schema.names
    request_log = TimeLog(
        spark, f"{output_dir}/requests", stream.schema, "requested_at"
    )
    window_counts = UpsertTable(
        spark,
        f"{output_dir}/windows",
        schema,
        lambda df: df.groupBy(*key_cols).agg(F.sum(count_col).alias(count_col)),
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        window_counts.upsert(
            count_fn(
                append_deduplicated(request_log, requests, "request_id", batch_id)
            ),
            batch_id,
        )

    run_batches(stream, process_batch, output_dir, pace)
    return window_counts.read()


def request_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally compute request rates over sliding five-minute windows, by method, endpoint and status code."""
    counts = _accumulate_window_counts(
        spark,
        data_dir,
        output_dir or make_scratch_folder(spark),
        pace,
        service_metrics.status_counts,
    )
    return service_metrics.compute_request_rates(counts)


def latency_quantile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally compute p95 latency over sliding five-minute windows, by method and endpoint."""
    counts = _accumulate_window_counts(
        spark,
        data_dir,
        output_dir or make_scratch_folder(spark),
        pace,
        service_metrics.latency_counts,
    )
    return service_metrics.compute_latency_quantile(counts)


def _extend_episodes(new_samples: DataFrame) -> DataFrame:
    """Return the episodes for in-order samples, continuing any ``open`` episode from its stored start and count."""
    open_episodes = (
        new_samples.filter("open is not null").drop("sampled_at", "holds").distinct()
    )
    start_samples = open_episodes.withColumns(
        {"sampled_at": F.col("open.started_at"), "holds": F.lit(True)}
    )
    episodes = find_episodes(new_samples.unionByName(start_samples).drop("open"))
    return (
        episodes.join(
            open_episodes.select(*SERIES_KEY, "open.started_at", "open"),
            EPISODE_KEY,
            "left",
        )
        .withColumn("fired_at", F.coalesce("open.fired_at", "fired_at"))
        .withColumn(
            "sample_count", F.expr("sample_count + zeroifnull(open.sample_count - 1)")
        )
        .select(*episodes.columns, F.lit(False).alias("withdrawn"))
    )


def _next_state(batch_series: DataFrame, changes: DataFrame) -> DataFrame:
    open_episodes = changes.filter("resolved_at is null and not withdrawn")
    last_at = batch_series.select(
        *SERIES_KEY, F.greatest("last_at", "newest").alias("last_at")
    )
    return last_at.join(
        open_episodes.select(
            *SERIES_KEY, F.struct(*_OPEN_EPISODE_COLUMNS).alias("open")
        ),
        SERIES_KEY,
        "left",
    )


def _recompute_episodes(
    new_samples: DataFrame, sample_log: TimeLog, stored_episodes: DataFrame
) -> DataFrame:
    """Return updates to the stored episodes, which a late-arriving sample can extend, split or start earlier.

    Each series is replayed from its earliest new sample, or from the start of the episode that was open at that time.
    Stored episodes that the replay no longer produces are marked as withdrawn.
    """
    earliest = new_samples.groupBy(*SERIES_KEY).agg(F.min("sampled_at").alias("since"))
    overlaps_replay = "not withdrawn and (resolved_at is null or resolved_at >= since)"
    affected_episodes = stored_episodes.join(earliest, SERIES_KEY).filter(
        overlaps_replay
    )
    replay_starts = (
        earliest.union(affected_episodes.select(*EPISODE_KEY))
        .groupBy(*SERIES_KEY)
        .agg(F.min("since").alias("since"))
    )
    replay_starts = materialize(replay_starts)
    first_span = min(sample_log.spans_of(replay_starts, "since"), default=math.inf)
    recent_samples = sample_log.read(
        span for span in sample_log.spans() if span >= first_span
    )
    episodes = find_episodes(
        recent_samples.join(replay_starts, SERIES_KEY)
        .filter("sampled_at >= since")
        .drop("since")
    )
    stale_episodes = affected_episodes.drop("since").join(
        episodes, EPISODE_KEY, "left_anti"
    )
    return episodes.withColumn("withdrawn", F.lit(False)).unionByName(
        stale_episodes.withColumn("withdrawn", F.lit(True))
    )


def sustained_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    rules: Sequence[AlertRule] = ALERT_RULES,
) -> DataFrame:
    """Maintain a table of firing and resolved alerts from streaming metric samples, with no limit on lateness.

    In-order samples need only one state row per series. Stored samples are replayed for series with late data.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    stream = evaluate_rules(
        stream_table(spark, data_dir, "metric_samples", pace.files_per_batch), rules
    )
    sample_log = TimeLog(spark, f"{output_dir}/samples", stream.schema, "sampled_at")
    episode_table = UpsertTable(
        spark, f"{output_dir}/spells", _EPISODE_SCHEMA, keep_latest(EPISODE_KEY, BATCH)
    )
    state = state_table(spark, f"{output_dir}/series", _STATE_SCHEMA, SERIES_KEY)

    def process_batch(evaluations: DataFrame, batch_id: int) -> None:
        new_samples = sample_log.append(evaluations, batch_id)
        time_bounds = F.min("sampled_at").alias("oldest"), F.max("sampled_at").alias(
            "newest"
        )
        batch_series = (
            new_samples.groupBy(*SERIES_KEY)
            .agg(*time_bounds)
            .join(state.read(before=batch_id), SERIES_KEY, "left")
        )
        if episode_table.is_new(before=batch_id):
            changes = find_episodes(new_samples).withColumn("withdrawn", F.lit(False))
        else:
            batch_series = materialize(
                batch_series.withColumn(
                    "is_late", F.expr("(oldest <= last_at) is true")
                )
            )
            late_series = batch_series.filter("is_late")
            in_order_series = batch_series.filter("not is_late").select(
                *SERIES_KEY, "open"
            )
            changes = _extend_episodes(new_samples.join(in_order_series, SERIES_KEY))
            if not late_series.isEmpty():
                to_replay = new_samples.join(late_series, SERIES_KEY, "left_semi")
                changes = changes.unionByName(
                    _recompute_episodes(
                        to_replay, sample_log, episode_table.read(before=batch_id)
                    )
                )
        state.upsert(
            _next_state(batch_series, episode_table.upsert(changes, batch_id)), batch_id
        )

    run_batches(stream, process_batch, output_dir, pace)
    return (
        episode_table.read()
        .filter("fired_at is not null and not withdrawn")
        .drop("withdrawn")
    )
