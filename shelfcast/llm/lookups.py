"""Look up counts for texts in sharded hash tables of any size.

Tables that fit on one machine are memory-mapped in full by every task, which avoids a shuffle. For larger tables, each
chunk of texts sends its distinct keys to the tasks that map the matching shards and is then cogrouped with the
responses. Both strategies produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import counts_to_offsets, iter_chunks
from shelfcast.llm.hash_tables import HashTable, distinct_hashes
from shelfcast.sources.folders import materialize

# Returns the counts for an array of keys, like ``HashTable.look_up``.
LookupFn = Callable[[np.ndarray], np.ndarray]

_MESSAGE_SCHEMA = "piece long, table_no long, shard long, numbers array<long>"


@dataclass(frozen=True)
class TextPass:
    """A computation to run on each chunk of a DataFrame with a ``text`` column.

    ``keys`` returns the keys that a chunk needs from each of the ``tables``. ``kernel`` takes the chunk's rows and one
    lookup function per table, valid for exactly those keys, and produces rows with the schema ``returns``.
    """

    tables: Sequence[HashTable]
    keys: Callable[[pa.Array], Sequence[np.ndarray]]
    kernel: Callable[[pa.RecordBatch, Sequence[LookupFn]], pa.RecordBatch]
    returns: str
    piece_bytes: int


def run_mapped(rows: DataFrame, work: TextPass) -> DataFrame:
    """Run a pass with map-side lookups, where every task memory-maps all shards."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"], work.piece_bytes):
                yield work.kernel(
                    batch[: len(texts)], [table.look_up for table in work.tables]
                )
                batch = batch[len(texts) :]

    return rows.mapInArrow(process_partition, work.returns)


def run_routed(rows: DataFrame, work: TextPass) -> DataFrame:
    """Run a pass with shuffle-based lookups, where a task holds only one chunk of texts or one shard at a time."""

    def build_requests(chunk: pa.Table) -> pa.Table:
        requests = []
        for table_index, lookup_keys in enumerate(
            work.keys(chunk["text"].combine_chunks())
        ):
            keys = distinct_hashes(lookup_keys)[0]
            shards, offsets = work.tables[table_index].shard_runs(keys)
            routing_columns = {
                "piece": pa.repeat(chunk["piece"][0], len(shards)),
                "table_no": np.full_like(shards, table_index),
            }
            payload = pa.ListArray.from_arrays(offsets, keys.view(np.int64))
            requests.append(
                pa.table(routing_columns | {"shard": shards, "numbers": payload})
            )
        return pa.concat_tables(requests)

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_index, table in enumerate(work.tables):
                table_requests = batch.filter(pc.equal(batch["table_no"], table_index))
                counts = table.look_up(
                    table_requests["numbers"].flatten().to_numpy().view(np.uint64)
                )
                offsets = len(counts) * counts_to_offsets(
                    table_requests["numbers"].value_lengths().to_numpy()
                )
                payload = pa.ListArray.from_arrays(
                    offsets, counts.T.ravel().astype(np.int64)
                )
                yield table_requests.drop_columns("numbers").append_column(
                    "numbers", payload
                )

    def apply_kernel(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def look_up(table_index: int, lookup_keys: np.ndarray) -> np.ndarray:
            keys, key_indices = distinct_hashes(lookup_keys)
            table_responses = responses.filter(
                pc.equal(responses["table_no"], table_index)
            ).sort_by("shard")
            return (
                pc.list_flatten(table_responses["numbers"])
                .to_numpy()
                .reshape(len(keys), -1)[key_indices]
                .T.astype(float)
            )

        lookups = [
            partial(look_up, table_index) for table_index in range(len(work.tables))
        ]
        return pa.table(work.kernel(chunk.combine_chunks().to_batches()[0], lookups))

    # Assign chunks by row position rather than content so that duplicate texts do not cause skew. The ids are
    # nondeterministic, so materialize them to keep the assignment stable.
    hashed_rows = materialize(
        rows.withColumn("piece", F.xxhash64(F.monotonically_increasing_id()))
    )
    total_bytes = hashed_rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    by_chunk = hashed_rows.withColumn(
        "piece", F.pmod("piece", F.lit(math.ceil(total_bytes / work.piece_bytes)))
    ).groupBy("piece")
    requests = by_chunk.applyInArrow(build_requests, _MESSAGE_SCHEMA).repartition(
        "table_no", "shard"
    )
    responses = requests.sortWithinPartitions("table_no", "shard").mapInArrow(
        serve_requests, _MESSAGE_SCHEMA
    )
    return by_chunk.cogroup(responses.groupBy("piece")).applyInArrow(
        apply_kernel, work.returns
    )
