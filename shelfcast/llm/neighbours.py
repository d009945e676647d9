"""Approximate nearest neighbour search by inner product, using an inverted multi-index sharded across Spark tasks.

Every vector is assigned to a cell. A query probes cells, nearest first, until it has enough candidates. It is then
routed to the shards that hold those cells and scored exactly against their entries. The number of candidates is
calibrated against brute-force search, so recall holds whether or not the vectors are clustered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import counts_to_offsets, find_sorted, concat_ranges
from shelfcast.llm.multi_index import Codebooks
from shelfcast.llm.sampling import bounded_sample
from shelfcast.sources.folders import materialize

_PAIR_SCHEMA = "query_id long, vec_id long, cell long, score double"
_SCORES_PER_BATCH = 1 << 21
_QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Each codebook is fitted on at most ``training_rows`` and has at most ``max_centroids``."""

    training_rows: int = 32_768
    max_centroids: int = 1024
    rows_per_cell: int = 32
    rounds: int = 10


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. Search depth is calibrated to reach ``recall`` on a sample of ``recall_queries`` queries."""

    neighbours: int = 20
    recall: float = 0.95
    recall_queries: int = 200
    shard_rows: int = 32_768


@dataclass(frozen=True)
class VectorIndex:
    """The codebooks and a materialized DataFrame of ``vec_id``, ``embedding`` and ``cell``."""

    codebooks: Codebooks
    entries: DataFrame


@dataclass(frozen=True)
class _ShardLayout:
    """A range partitioning of entries, ordered by cell, into equal-sized shards. Large cells span multiple shards."""

    bounds: np.ndarray
    shards: int

    def shard_at(self, positions: np.ndarray) -> np.ndarray:
        return (positions * self.shards // max(self.bounds[-1], 1)).astype(np.int32)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


@dataclass(frozen=True)
class _IndexEntries:
    """In-memory index entries, sorted by cell."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimension: int) -> _IndexEntries:
        rows = rows.sort_by("cell")
        return cls(
            rows["vec_id"].to_numpy(),
            rows["cell"].to_numpy(),
            _to_matrix(rows["embedding"], dimension),
        )

    def _products(self, vectors: np.ndarray, probed_cells: pa.ListArray) -> np.ndarray:
        """Return each query's inner products with the entries in its probed cells, and -inf for all other entries."""
        cells, cell_starts = np.unique(self.cells, return_index=True)
        found, cell_indices = find_sorted(cells, probed_cells.flatten().to_numpy())
        probe_mask = np.zeros((len(cells), len(vectors)), bool)
        probe_mask[
            cell_indices,
            np.repeat(np.arange(len(vectors)), probed_cells.value_lengths())[found],
        ] = True
        products = np.full((len(vectors), len(self.ids)), -np.inf)
        for query_indices, (start, end) in zip(
            map(np.flatnonzero, probe_mask), pairwise([*cell_starts, len(self.ids)])
        ):
            products[query_indices, start:end] = (
                vectors[query_indices] @ self.vectors[start:end].T
            )
        return products

    def rerank(
        self, queries: pa.RecordBatch | pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` entries, including ties, searching only its ``cells`` if that column exists."""
        if not len(self.ids):
            return
        batch_size = max(1, _SCORES_PER_BATCH // len(self.ids))
        kth = -min(k, len(self.ids))
        max_norm = np.linalg.norm(self.vectors, axis=1).max()
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            ids, vectors = batch["vec_id"].to_numpy(), _to_matrix(
                batch["embedding"], self.vectors.shape[1]
            )
            is_probe = "cells" in batch.column_names
            products = (
                self._products(vectors, batch["cells"])
                if is_probe
                else vectors @ self.vectors.T
            )
            # Rounding error in a matrix product depends on position. Rescore all candidates above the cutoff or within
            # that error of it, so that identical vectors tie exactly.
            thresholds = np.partition(products, kth)[
                :, kth
            ] - 1e-12 * max_norm * np.linalg.norm(vectors, axis=1)
            query_indices, entry_indices = np.nonzero(products > thresholds[:, None])
            scores = sum(
                vectors[query_indices, dim] * self.vectors[entry_indices, dim]
                for dim in range(vectors.shape[1])
            )
            yield pa.record_batch(
                {
                    "query_id": ids[query_indices],
                    "vec_id": self.ids[entry_indices],
                    "cell": self.cells[entry_indices],
                    "score": scores,
                }
            )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index each row's ``embedding`` by its ``vec_id``. Duplicate rows count once.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite component.
    Shorter vectors are zero-padded to the largest dimension.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows, dimension = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample = bounded_sample(valid_vectors, settings.training_rows, "vec_id").toArrow()[
        "embedding"
    ]
    num_centroids = min(
        math.isqrt(num_rows // settings.rows_per_cell) + 1, settings.max_centroids
    )
    points = (
        _to_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension or 2))
    )
    codebooks = Codebooks.fit(points, num_centroids, settings.rounds)

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(_to_matrix(embeddings, codebooks.dimension)))

    return VectorIndex(
        codebooks,
        materialize(
            valid_vectors.withColumn(
                "cell", F.arrow_udf(assign_cells, "long")("embedding")
            )
        ),
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` pairs per query. Spark applies the limit map-side, so tasks shuffle few rows per query."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _estimate_search_depth(
    index: VectorIndex,
    cell_sizes: np.ndarray,
    queries: DataFrame,
    settings: SearchSettings,
) -> int:
    """Estimate how many entries to scan to reach the target recall, using brute-force ground truth for a sample."""
    sample = bounded_sample(queries, settings.recall_queries, "vec_id").toArrow()
    dimension = index.codebooks.dimension
    k = settings.neighbours

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _IndexEntries.of(pa.table(batch), dimension).rerank(
                sample, k + 1
            )

    candidates = index.entries.mapInArrow(scan_partition, _PAIR_SCHEMA).filter(
        "vec_id != query_id"
    )
    ground_truth = _top_k_per_query(candidates, k).select("query_id", "cell").toArrow()
    query_ids, cells = (column.to_numpy() for column in ground_truth.columns)
    depths = []
    for query_id, vector in zip(
        sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"], dimension)
    ):
        distances = np.add.outer(*index.codebooks.distances(vector)).ravel()
        order = np.argsort(distances)
        neighbour_cells = cells[query_ids == query_id]
        num_scanned = counts_to_offsets(cell_sizes[order])[
            np.searchsorted(distances[order], distances[neighbour_cells], side="right")
        ]
        depths.extend(num_scanned - cell_sizes[neighbour_cells] + 1)
    return max(int(np.quantile(depths or [0], settings.recall, method="higher")), k + 1)


def _build_probes(
    queries: DataFrame, codebooks: Codebooks, layout: _ShardLayout, depth: int
) -> DataFrame:
    """Return one row per query and target shard, with the ``cells`` to probe in that shard."""

    def route_batch(batch: pa.RecordBatch, cell_sizes: list[int]) -> pa.RecordBatch:
        probe_keys = []
        for row, vector in enumerate(
            _to_matrix(batch["embedding"], codebooks.dimension)
        ):
            num_scanned = 0
            for cell in codebooks.walk(vector):
                if cell_sizes[cell]:
                    probe_keys.append(row * len(cell_sizes) + cell)
                if (num_scanned := num_scanned + cell_sizes[cell]) >= depth:
                    break
        rows, cells = np.divmod(
            np.sort(np.array(probe_keys, np.int64)), len(cell_sizes)
        )
        first_shard = layout.shard_at(layout.bounds[cells])
        last_shard = layout.shard_at(layout.bounds[cells + 1] - 1)
        spans = last_shard - first_shard + 1
        rows = np.repeat(rows, spans)
        cells = np.repeat(cells, spans)
        shards = concat_ranges(first_shard, spans)
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
        routed = batch.take(rows[starts]).append_column(
            "shard", pa.array(shards[starts], pa.int32())
        )
        return routed.append_column(
            "cells",
            pa.ListArray.from_arrays([*starts, len(cells)], cells.astype(np.int32)),
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = np.diff(layout.bounds).tolist()
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                yield route_batch(batch[start : start + _QUERIES_PER_BATCH], cell_sizes)

    vector_type = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(
        route_partition,
        f"vec_id long, embedding {vector_type}, shard int, cells array<int>",
    )


def _prune_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector. Duplicates tie on score, so the rest cannot be in the top k."""
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("cell", "embedding").orderBy("vec_id")
    )
    return (
        entries.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k)
        .drop("copy_no")
        .distinct()
    )


def _rerank_in_shards(
    index: VectorIndex, probes: DataFrame, layout: _ShardLayout, k: int
) -> DataFrame:
    """Return the top ``k`` entries for each probe. Each task loads one shard into memory and streams its probes."""
    cell_sizes = np.diff(layout.bounds)
    dimension = index.codebooks.dimension

    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            layout.shard_at(
                layout.bounds[cell_ids] + hashes.to_numpy() % cell_sizes[cell_ids]
            )
        )

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches = []
        for batch in batches:
            entry_batches.append(batch[: batch["cells"].null_count])
            if len(entry_batches[-1]) < len(batch):
                shard_entries = _IndexEntries.of(
                    pa.Table.from_batches(entry_batches), dimension
                )
                for queries in chain([batch[len(entry_batches[-1]) :]], batches):
                    yield from shard_entries.rerank(queries, k)

    sharded = index.entries.withColumn(
        "shard", F.arrow_udf(assign_shards, "int")("cell", F.xxhash64("vec_id"))
    )
    entries_and_probes = sharded.unionByName(
        probes, allowMissingColumns=True
    ).repartitionById(layout.shards, "shard")
    return entries_and_probes.sortWithinPartitions(F.isnotnull("cells")).mapInArrow(
        rerank_partition, _PAIR_SCHEMA
    )


def search(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the approximate nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as ``score``; ties go to the
    smaller id. A query returns fewer rows than requested only if the index has too few entries. Invalid queries are
    dropped, and the rest are deduplicated.
    """
    # Queries with the same embedding share a search. Fetch one extra entry so that each can exclude its self-match.
    search_k = settings.neighbours + 1
    queries = materialize(_filter_valid_vectors(queries).distinct())
    searches = queries.select(
        F.xxhash64("embedding").alias("vec_id"), "embedding"
    ).distinct()
    index = VectorIndex(
        index.codebooks, materialize(_prune_duplicate_vectors(index.entries, search_k))
    )

    cell_sizes = np.zeros(index.codebooks.cell_count, np.int64)
    cells, entry_counts = index.entries.groupBy("cell").count().toArrow().columns
    cell_sizes[cells.to_numpy()] = entry_counts.to_numpy()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    layout = _ShardLayout(
        counts_to_offsets(cell_sizes),
        max(math.ceil(cell_sizes.sum() / settings.shard_rows), parallelism),
    )

    depth = _estimate_search_depth(index, cell_sizes, queries, settings)
    probes = _build_probes(
        searches.repartition(layout.shards), index.codebooks, layout, depth
    )
    results = _top_k_per_query(
        _rerank_in_shards(index, probes, layout, search_k), search_k
    )
    results = materialize(
        results.select(F.col("query_id").alias("search_id"), "vec_id", "score")
    )
    query_keys = queries.select(
        F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("search_id")
    )
    candidates = query_keys.join(results, "search_id").filter("vec_id != query_id")
    return _top_k_per_query(candidates, settings.neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )
