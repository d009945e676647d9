"""Exact per-row Shapley values for the tree model (Lundberg et al., 2020).

A leaf's contribution to a row's Shapley values depends only on the row's decisions at the leaf's ancestor splits.
At depth five there are 32 such decision patterns, so contributions are precomputed and looked up for each row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.boosting import DemandModel
from shelfcast.operators.histogram_trees import UNSPLIT, Tree
from shelfcast.operators.panel import PANEL_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRIBUTION_PREFIX = "from_"
_ROWS_PER_BATCH = 2048


class _Node(NamedTuple):
    """A split node, or a leaf node with its ``value``."""

    feature: int | None
    threshold: float
    value: float


# Nodes keyed by ID, parents first. The root is 1; node n has children 2n (at or below the threshold) and 2n + 1.
_Tree = dict[int, _Node]


def _prune_tree(tree: Tree, node: int = 1, number: int = 1) -> _Tree:
    """Return the subtree at ``node`` with no-op splits removed, renumbered so its root has ID ``number``."""
    if node >= len(tree.values):
        return {number: _Node(None, 0.0, float(tree.values[node - len(tree.values)]))}
    if tree.thresholds[node] == UNSPLIT:
        return _prune_tree(tree, 2 * node, number)
    split = _Node(int(tree.features[node]), float(tree.thresholds[node]), 0.0)
    return (
        {number: split}
        | _prune_tree(tree, 2 * node, 2 * number)
        | _prune_tree(tree, 2 * node + 1, 2 * number + 1)
    )


def _encode_inputs(
    model: DemandModel, df: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    input_exprs = [
        f"double({name}) as input_{i}"
        for i, name in enumerate(model.inputs.numeric_columns)
    ]
    return model.inputs.encode(df).selectExpr(*key_cols, *input_exprs)


def _count_rows_per_node(
    model: DemandModel, trees: list[_Tree], train_df: DataFrame
) -> list[dict[int, int]]:
    """Count the training rows that reach each node. Only one count per node is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sum(map(len, trees)), np.int64)
        for batch in batches:
            inputs = [column.to_numpy() for column in batch.columns]
            counts = []
            for tree in trees:
                row_masks = {1: np.ones(batch.num_rows, bool)}
                for node_id, node in tree.items():
                    counts.append(np.count_nonzero(row_masks[node_id]))
                    if node.feature is not None:
                        row_masks[2 * node_id] = row_masks[node_id] & (
                            inputs[node.feature] <= node.threshold
                        )
                        row_masks[2 * node_id + 1] = (
                            row_masks[node_id] ^ row_masks[2 * node_id]
                        )
            totals += counts
        yield pa.record_batch({"node": np.arange(len(totals)), "reached": totals})

    partial_counts = _encode_inputs(model, train_df).mapInArrow(
        count_partition, "node bigint, reached bigint"
    )
    totals = iter(sorted(partial_counts.groupBy("node").sum("reached").collect()))
    return [{node_id: next(totals)[1] for node_id in tree} for tree in trees]


@cache
def _quadrature(features: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((features + 1) // 2)
    return (points + 1) / 2, weights / 2


def _build_leaf_table(
    tree: _Tree, node_counts: dict[int, int], leaf_id: int, num_features: int
) -> np.ndarray:
    """Build a lookup table of a leaf's contributions, with one column per feature and a last one for the prediction.

    Rows are indexed by decision pattern: a bitmask with one bit per ancestor split, set for the right branch. The
    least significant bit corresponds to the leaf's parent.
    """
    depth = leaf_id.bit_length() - 1
    patterns = np.arange(2**depth)
    follows_path: dict[int, np.ndarray] = {}
    cover_fractions: dict[int, float] = {}
    for height in range(depth):
        child = leaf_id >> height
        parent = leaf_id >> (height + 1)
        feature = tree[parent].feature
        follows_path[feature] = follows_path.get(feature, True) & (
            (patterns >> height) % 2 == child % 2
        )
        cover_fractions[feature] = (
            cover_fractions.get(feature, 1.0)
            * node_counts[child]
            / max(node_counts[parent], 1)
        )
    one_fractions = np.array(list(follows_path.values()), float).T
    zero_fractions = np.maximum(list(cover_fractions.values()), 1e-30)

    # The weighted sum over all coalitions equals the integral of a polynomial over [0, 1] (Owen, 1972).
    points, weights = _quadrature(len(cover_fractions))
    factors = zero_fractions + points[:, None, None] * (one_fractions - zero_fractions)
    leave_one_out = factors.prod(axis=2, keepdims=True) / factors
    table = np.zeros((len(patterns), num_features + 1))
    table[:, list(cover_fractions)] = (one_fractions - zero_fractions) * (
        weights[:, None, None] * leave_one_out
    ).sum(axis=0)
    table[leaf_id % 2**depth, num_features] = 1.0
    return tree[leaf_id].value * table


def _build_split_tables(
    tree: _Tree, node_counts: dict[int, int], num_features: int
) -> dict[tuple[int, ...], np.ndarray]:
    """Build leaf contribution tables keyed by parent split IDs.

    Sibling leaves have the same decision patterns, so their tables are summed. The patterns of sibling splits differ
    only in the last bit, so each pair is merged into one table whose index includes both bits.
    """
    tables: dict[int, np.ndarray] = {}
    for node_id, node in tree.items():
        if node.feature is None and node_id > 1:
            tables[node_id // 2] = tables.get(node_id // 2, 0.0) + _build_leaf_table(
                tree, node_counts, node_id, num_features
            )
    merged_tables = {}
    for left_id in [
        node_id for node_id in tables if node_id % 2 == 0 and node_id + 1 in tables
    ]:
        left, right = (
            tables.pop(node_id).reshape(-1, 2, num_features + 1)
            for node_id in (left_id, left_id + 1)
        )
        merged_tables[left_id, left_id + 1] = (
            left[:, :, None] + right[:, None]
        ).reshape(-1, num_features + 1)
    return merged_tables | {(node_id,): table for node_id, table in tables.items()}


def compute_shapley_values(
    model: DemandModel, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Decompose each row's unclipped prediction into ``base_value`` plus one ``from_`` column per feature.

    The base value is the mean prediction over ``train_df``. Features outside a coalition are marginalized by
    weighting the branches of each split by their training row counts.
    """
    trees = [*map(_prune_tree, model.trees)]
    num_features = len(model.inputs.features)
    offset = model.inputs.mean_demand
    node_counts = _count_rows_per_node(model, trees, train_df)
    base_value = offset + sum(
        node.value * counts[node_id] / counts[1]
        for tree, counts in zip(trees, node_counts)
        for node_id, node in tree.items()
    )
    constant_term = offset + sum(tree[1].value for tree in trees)
    # The broadcast size depends on the number and depth of the trees, not on the data volume.
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        [_build_split_tables(*pair, num_features) for pair in zip(trees, node_counts)]
    )
    output_cols = [
        "raw_prediction",
        "base_value",
        *[f"{_ATTRIBUTION_PREFIX}{name}" for name in model.inputs.features],
    ]
    key_cols = list(PANEL_KEY)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [column.to_numpy() for column in batch.columns[len(key_cols) :]]
            contributions = np.zeros((batch.num_rows, num_features + 1))
            for tree, tables in zip(trees, broadcast_tables.value):
                patterns = {0: np.int16(0)}
                for node_id, node in tree.items():
                    if node.feature is not None:
                        patterns[node_id] = 2 * patterns[node_id // 2] + (
                            inputs[node.feature] > node.threshold
                        )
                for (node_id, *sibling), table in tables.items():
                    indices = (
                        2 * patterns[node_id] + (patterns[sibling[0]] & 1)
                        if sibling
                        else patterns[node_id]
                    )
                    for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                        chunk = slice(start, start + _ROWS_PER_BATCH)
                        contributions[chunk] += table.take(indices[chunk], axis=0)
            values = [
                contributions[:, num_features] + constant_term,
                np.full(batch.num_rows, base_value),
                *contributions.T[:num_features],
            ]
            yield pa.record_batch(
                [*batch.columns[: len(key_cols)], *values],
                names=[*key_cols, *output_cols],
            )

    schema = ", ".join(
        [
            "part_id string",
            "demand_date date",
            *[f"{name} double" for name in output_cols],
        ]
    )
    return _encode_inputs(model, df, key_cols).mapInArrow(explain_partition, schema)


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Return the mean absolute Shapley value of each feature."""
    columns = [
        name for name in attributions.columns if name.startswith(_ATTRIBUTION_PREFIX)
    ]
    means = attributions.agg(
        *[
            F.avg(F.abs(name)).alias(name.removeprefix(_ATTRIBUTION_PREFIX))
            for name in columns
        ]
    )
    return means.unpivot([], None, "feature", "mean_absolute_value")
