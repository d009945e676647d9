"""Isolation forest anomaly detection (Liu et al., 2008): anomalies take fewer random splits to isolate.

Each tree is trained within a task on its own small subsample, as in the paper. All rows are then scored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import linear_quantile, rank_values
from shelfcast.settings import AnomalySettings
from shelfcast.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_ROWS_PER_CHUNK = 256

# Upper bin edges per feature, leaf bitsets per feature, and each leaf's contribution to the mean path length.
_LeafIndex = tuple[list[np.ndarray], list[np.ndarray], np.ndarray]


class _Leaves(NamedTuple):
    """A tree's leaves as bounding boxes: a leaf contains the rows with ``low < value <= high`` for every feature."""

    low: np.ndarray
    high: np.ndarray
    path_length: np.ndarray


def _expected_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` rows."""
    return (
        max(size - 1, 0)
        if size <= 2
        else 2 * (math.log(size - 1) + np.euler_gamma - (size - 1) / size)
    )


def _build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Iterator[tuple[list, list, float]]:
    """Build one isolation tree and yield its leaves.

    Nodes split on a random feature and threshold until no feature varies or ``max_depth`` is reached.
    """
    unbounded = np.full(sample.shape[1], np.inf)
    stack = [(sample, 0, -unbounded, unbounded)]
    while stack:
        rows, depth, low, high = stack.pop()
        mins = rows.min(axis=0, initial=np.inf)
        maxs = rows.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            yield low.tolist(), high.tolist(), float(
                depth + _expected_path_length(len(rows))
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        left_high, right_low = high.copy(), low.copy()
        left_high[feature] = right_low[feature] = (1 - fraction) * mins[
            feature
        ] + fraction * maxs[feature]
        right_mask = rows[:, feature] > right_low[feature]
        stack += [
            (rows[~right_mask], depth + 1, low, left_high),
            (rows[right_mask], depth + 1, right_low, high),
        ]


def _build_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    row_count: int,
    settings: AnomalySettings,
) -> list[_Leaves]:
    """Train the trees, sampling by hash of ``key`` so that the result is independent of row order and partitioning."""
    num_trees = settings.trees
    sample_size = min(settings.rows_per_tree, row_count)
    seed = settings.seed
    max_depth = math.ceil(math.log2(sample_size))

    # Oversample each tree's candidate rows by about 2x. In a small table, a row is replicated to several trees.
    expected_replicas = 2 * num_trees * sample_size / row_count
    num_replicas = min(num_trees, math.ceil(expected_replicas))
    candidates_df = (
        df.selectExpr(key, *features, f"explode(sequence(1, {num_replicas})) as offer")
        .selectExpr(
            f"pmod(shiftright(xxhash64({key}, {seed}), 1) + offer, {num_trees}) as tree",
            f"shiftrightunsigned(xxhash64({key}, {seed}, offer), 11) / {2**53}d as draw",
            # Round so that floating-point noise does not determine whether a node is split.
            *[f"round(double({name}), 9) as {name}" for name in features],
        )
        .filter(F.col("draw") < expected_replicas / num_replicas)
    )

    def fit_tree(candidates: pa.Table) -> pa.Table:
        sample_table = candidates.sort_by("draw").slice(0, sample_size)
        sample = np.column_stack([sample_table[name].to_numpy() for name in features])
        tree_id = candidates["tree"][0].as_py()
        leaves = zip(
            *_build_tree(sample, max_depth, np.random.default_rng([seed, tree_id]))
        )
        return pa.Table.from_pylist(
            [{"tree": tree_id, **dict(zip(_Leaves._fields, leaves))}]
        )

    schema = "tree bigint, low array<array<double>>, high array<array<double>>, path_length array<double>"
    num_tasks = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)
    tree_rows = (
        candidates_df.repartition(num_tasks, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, schema)
        .collect()
    )
    return [_Leaves(*map(np.array, arrays)) for _, *arrays in sorted(tree_rows)]


def _index_leaves(trees: Sequence[_Leaves]) -> _LeafIndex:
    """Build a bitset index that finds a row's leaf in all trees at once, without traversal (Lucchese et al., 2015).

    Each feature's split thresholds divide it into bins, and each bin has a bit set for every leaf that spans it.
    Trees are padded to a word boundary with empty leaves.
    """

    def pad_to_word(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [values, np.zeros((-len(values) % _WORD_BITS, *values.shape[1:]))]
        )

    low, high, path_length = (
        np.concatenate([pad_to_word(array) for array in arrays])
        for arrays in zip(*trees)
    )
    bin_edges = [np.unique(upper_bounds) for upper_bounds in high.T]
    leaf_bitsets = [
        np.packbits(
            (lower < edges[:, None]) & (edges[:, None] <= upper),
            axis=1,
            bitorder="little",
        ).view("<u8")
        for lower, upper, edges in zip(low.T.copy(), high.T.copy(), bin_edges)
    ]
    # An extra zero entry per word handles the case where no bit is set.
    return (
        bin_edges,
        leaf_bitsets,
        np.pad(path_length.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))) / len(trees),
    )


def _mean_path_length(index: _LeafIndex, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each row's mean path length across the trees.

    Intersecting the bitsets of a row's bins leaves one bit set per tree, and therefore at most one per word.
    """
    bin_edges, leaf_bitsets, contributions = index
    masks = [
        bits[np.searchsorted(edges, values)]
        for bits, edges, values in zip(leaf_bitsets, bin_edges, columns)
    ]
    bit_positions = np.bitwise_count(reduce(np.bitwise_and, masks) - np.uint64(1))
    return contributions.take(
        np.arange(0, contributions.size, _WORD_BITS + 1) + bit_positions
    ).sum(axis=1)


def _negated_anomaly_score(
    forest: Broadcast[_LeafIndex], features: Sequence[str], sample_size: int
) -> Column:
    """Compute the paper's anomaly score, negated: near -1 for outliers and above -0.5 for inliers."""

    def score(*columns: pa.Array) -> pa.Array:
        path_lengths = [
            _mean_path_length(
                forest.value,
                [column.slice(start, _ROWS_PER_CHUNK).to_numpy() for column in columns],
            )
            for start in range(0, len(columns[0]), _ROWS_PER_CHUNK)
        ]
        return pa.array(
            -np.exp2(-np.concatenate(path_lengths) / _expected_path_length(sample_size))
        )

    return F.arrow_udf(score, "double")(*features)


def flag_anomalies(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    settings: AnomalySettings = AnomalySettings(),
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` columns. ``key`` must be unique.

    Scores are shifted so that the most anomalous ``contamination`` fraction of rows is negative, and those rows are
    flagged. With fewer than ``min_rows`` rows, all scores and flags are 0. Counting, sampling and scoring each scan
    the input, so pass a materialized DataFrame.
    """
    row_count = df.count()
    if row_count < settings.min_rows:
        return df.withColumns({"anomaly_score": F.lit(0.0), "is_anomaly": F.lit(0)})

    trees = _build_forest(df, key, features, row_count, settings)
    # Safe to broadcast: the forest's size is bounded by its settings, regardless of data volume.
    forest = df.sparkSession.sparkContext.broadcast(_index_leaves(trees))
    raw_score = _negated_anomaly_score(
        forest, features, min(settings.rows_per_tree, row_count)
    )
    scored_df = materialize(df.withColumn("value", raw_score))
    threshold = (
        rank_values(scored_df, [])
        .agg(linear_quantile(settings.contamination))
        .first()[0]
    )
    score = F.col("value") - threshold
    return scored_df.withColumns(
        {"anomaly_score": score, "is_anomaly": (score < 0).cast("int")}
    ).drop("value")
