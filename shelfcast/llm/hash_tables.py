"""Counts keyed by 64-bit hashes, aggregated by Spark, stored as sorted arrays and memory-mapped for lookups.

Keys are range-partitioned into shards. Because they are hashes, shards stay balanced however skewed the counts are,
and a hot key is shuffled only once per packet. Most n-grams in a corpus are singletons, which are stored without counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles

from shelfcast.llm.arrays import find_sorted
from shelfcast.llm.storage import mounted_path, open_file, publish_file

PACKET_SCHEMA = "shard int, keys binary, counts binary"

# The operating system limits the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 8192
_INTERPOLATION_THRESHOLD = 100


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices, as ``np.unique`` does.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its hash.
    """
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    is_first = np.ones(len(hashes), bool)
    inverse = np.empty_like(order)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes.take(np.flatnonzero(is_first)), inverse


def find_hashes(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted ``keys`` and return the indices of the matches in ``queries`` and in ``keys``.

    Hashes are uniformly distributed, so three interpolation search steps get within a few positions of a key and touch
    far fewer pages than binary search. The rare query outside that window falls back to binary search.
    """
    if min(len(keys), len(queries)) < _INTERPOLATION_THRESHOLD:
        return find_sorted(keys, queries)
    density = len(keys) / max(float(keys[-1] - keys[0]), 2.0**32)
    targets = queries.astype(float)
    positions = np.zeros(len(queries), np.int64)
    for _ in range(3):
        positions = (
            (positions + (targets - keys.take(positions)) * density)
            .clip(0, len(keys) - 1)
            .astype(np.int64)
        )
    window_starts = positions - 16
    positions = window_starts.copy()
    for step in (16, 8, 4, 2, 1):
        positions += step * (keys.take(positions + step, mode="clip") <= queries)
    outside_window = np.flatnonzero(
        (positions == window_starts) | (positions == window_starts + 31)
    )
    positions[outside_window] = np.searchsorted(keys, queries[outside_window])
    found = np.flatnonzero(keys.take(positions, mode="clip") == queries)
    return found, positions[found].clip(0, len(keys) - 1)


@dataclass(frozen=True)
class HashTable:
    """Count table stored as shard files in a shared folder. Singletons (first count of 1) take the counts in ``once``.

    Each file has a header (both key array lengths and the byte width of a count), the singleton keys, the repeated keys
    and their counts. Files on a shared mount are memory-mapped in place. Files in other stores are mapped from the
    executor's local disk if Spark has ``copied`` them there, and are otherwise read into memory one at a time.

    If ``all_known`` is set, every queried key is assumed to exist, so any key that is not repeated is a singleton.
    Lookups then skip the singleton keys, which make up most of each file.
    """

    folder: str
    shards: int
    once: tuple[int, ...]
    copied: bool = False
    all_known: bool = False
    _open: dict[int, tuple[np.ndarray, ...]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def shard_runs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard IDs for the sorted ``keys`` and the offsets that delimit each shard's keys."""
        shards = ((keys >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return shards[starts], np.append(starts, len(keys))

    def _by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        shards, offsets = self.shard_runs(keys)
        return zip(shards.tolist(), starmap(slice, pairwise(offsets.tolist())))

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialize sorted distinct keys and their rows of partial counts into one compressed packet per shard."""
        compress = zstandard.ZstdCompressor(3).compress
        packets = []
        for shard, span in self._by_shard(keys):
            # Delta-encode and byte-shuffle the keys: the high bytes are zero and compress well when contiguous.
            deltas = (
                np.diff(keys[span], prepend=np.uint64(0))
                .view(np.uint8)
                .reshape(-1, 8)
                .T
            )
            packets.append(
                {
                    "shard": shard,
                    "keys": compress(deltas.tobytes()),
                    "counts": compress(counts[span]),
                }
            )
        return pa.RecordBatch.from_pylist(
            packets,
            pa.schema(
                {"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
            ),
        )

    def store(
        self, shard: int, packets: Iterator[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Sum a shard's packets into integer counts and write its file. Return the keys, counts and file size."""
        keys, counts = self._sum(packets)
        is_singleton = counts[:, 0] == 1
        header = np.array(
            [is_singleton.sum(), len(keys) - is_singleton.sum(), counts.itemsize],
            np.uint64,
        )
        with publish_file(f"{self.folder}/{shard}.bin") as file:
            for array in (
                header,
                keys[is_singleton],
                keys[~is_singleton],
                counts[~is_singleton],
            ):
                file.write(array.tobytes())
            return keys, counts, file.tell()

    def _sum(self, packets: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        all_keys, all_counts = bytearray(), bytearray()
        for batch in packets:
            for packed_keys, packed_counts in zip(batch["keys"], batch["counts"]):
                deltas = (
                    np.frombuffer(zstandard.decompress(packed_keys.as_py()), np.uint8)
                    .reshape(8, -1)
                    .T
                )
                all_keys += np.cumsum(deltas.ravel().view(np.uint64)).data
                all_counts += zstandard.decompress(packed_counts.as_py())
        keys, inverse = distinct_hashes(np.frombuffer(all_keys, np.uint64))
        columns = []
        for partial_counts in (
            np.frombuffer(all_counts, np.float32).reshape(-1, len(self.once)).T
        ):
            total = np.rint(np.bincount(inverse, partial_counts))
            columns.append(total.astype(np.min_scalar_type(int(total.max(initial=0)))))
        return keys, np.column_stack(columns)

    def _arrays(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self._open:
            local = (
                SparkFiles.get(self.folder.rpartition("/")[2])
                if self.copied
                else mounted_path(self.folder)
            )
            if len(self._open) >= (_MAX_MAPPED_SHARDS if local else 1):
                self._open.popitem()
            with (
                pa.memory_map(f"{local}/{shard}.bin")
                if local
                else open_file(f"{self.folder}/{shard}.bin")
            ) as file:
                num_singletons, num_repeated, width = np.frombuffer(
                    file.read(24), np.uint64
                ).tolist()
                keys = [
                    np.frombuffer(file.read_buffer(8 * n), np.uint64)
                    for n in (num_singletons, num_repeated)
                ]
                counts = np.frombuffer(
                    file.read_buffer(num_repeated * len(self.once) * width), f"u{width}"
                )
            self._open[shard] = (*keys, counts.reshape(-1, len(self.once)))
        return self._open[shard]

    def look_up(self, queries: np.ndarray) -> np.ndarray:
        """Return the counts for the queried keys, with one row per count type. Missing keys get zeros."""
        keys, inverse = distinct_hashes(queries)
        # Row 0 is shared by all missing keys and row 1 by all singletons.
        rows = [np.array([[0] * len(self.once), self.once])]
        row_count = 2
        row_indices = np.full(len(keys), self.all_known, np.int64)
        for shard, span in self._by_shard(keys):
            singleton_keys, repeated_keys, counts = self._arrays(shard)
            found, positions = find_hashes(repeated_keys, keys[span])
            row_indices[span.start + found] = np.arange(
                row_count, row_count := row_count + len(found)
            )
            rows.append(counts.take(positions, axis=0))
            if not self.all_known:
                unmatched = span.start + np.flatnonzero(row_indices[span] == 0)
                row_indices[
                    unmatched[find_hashes(singleton_keys, keys[unmatched])[0]]
                ] = 1
        return (
            np.concatenate(rows)
            .T.astype(float, order="C")
            .take(row_indices.take(inverse), axis=1)
        )
