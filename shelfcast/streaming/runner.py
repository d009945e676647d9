"""Shared utilities for the streaming jobs.

Jobs keep their state in persisted tables instead of using watermarks, so late data is never dropped and executor
memory does not grow with history. Writes are idempotent, keyed by micro-batch ID. When Spark replays a batch after a
restart, each earlier write is either kept or overwritten, which gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.folders import short_lived_scratch
from shelfcast.sources.upserts import TimeLog


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings: run a micro-batch every ``interval`` or, if unset, process available files and stop."""

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    writer: DataStreamWriter, output_dir: str, trigger_settings: Pace
) -> None:
    """Run a streaming query until it terminates, resuming from its checkpoint in ``output_dir``."""
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_settings: Pace,
) -> None:
    """Run a stream, calling ``process_batch`` with each micro-batch and its batch ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    run_stream(
        stream.writeStream.foreachBatch(process_with_cleanup),
        output_dir,
        trigger_settings,
    )


def append_deduplicated(
    log: TimeLog, df: DataFrame, key_col: str, batch_id: int
) -> DataFrame:
    """Append and return the distinct rows whose ``key_col`` value does not appear in an earlier batch.

    Duplicates share the same event time, so only stored rows in the batch's time ranges are read.
    """
    new_df = df.distinct()
    if log.spans():
        new_df = new_df.join(log.read_around(df, before=batch_id), key_col, "left_anti")
    return log.append(new_df, batch_id)
