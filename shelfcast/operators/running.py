"""Distributed running sums and forward fills over groups of any size.

A standard window sends an entire group to one task. This module first range-partitions the rows into evenly sized
blocks by sort order, regardless of group size. Windows then run within each block, and groups that span block
boundaries get their carry-over values from a small table of block aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.folders import materialize

_BLOCK = "ordered_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    single_block: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        blocks: int | None = None,
    ) -> OrderedGroups:
        """Range-partition ``df`` into blocks. Spark chooses the partition count unless ``blocks`` is given."""
        partitioned_df = df.repartitionByRange(
            *([blocks] if blocks else []), *keys, *order
        )
        # Range boundaries are sampled, so materialize the block IDs to keep them stable across reads.
        materialized_df = materialize(
            partitioned_df.withColumn(_BLOCK, F.spark_partition_id())
        )
        num_blocks = len(materialized_df.inputFiles())
        # Use one task per block. Hash partitioning on block ID would give some tasks several blocks and others none.
        blocked_df = (
            materialized_df.repartitionById(num_blocks, _BLOCK)
            if num_blocks > 1
            else materialized_df
        )
        return cls(blocked_df, tuple(keys), tuple(order), single_block=num_blocks <= 1)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal block ID."""
        return self.blocked.drop(_BLOCK)

    def scan(
        self,
        sums: Mapping[str, Column] | None = None,
        lasts: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add named window aggregates computed within each group.

        ``sums`` are running sums over the preceding rows (0 if there are none), ``lasts`` are the last non-null values
        in the preceding rows, and ``totals`` are sums over the entire group.
        """
        sums, lasts, totals = sums or {}, lasts or {}, totals or {}
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self.blocked.withColumns(
            {
                name: F.zeroifnull(F.sum(value).over(preceding_window))
                for name, value in sums.items()
            }
            | {
                name: F.last(value, ignorenulls=True).over(preceding_window)
                for name, value in lasts.items()
            }
            | {
                name: F.zeroifnull(F.sum(value).over(full_window))
                for name, value in totals.items()
            }
        )
        if self.single_block:
            return replace(self, blocked=df)

        carry = F.col("carry")
        join_condition = [
            F.col(name).eqNullSafe(carry[name]) for name in (*self.keys, _BLOCK)
        ]
        joined_df = df.join(
            F.broadcast(self._carries(sums, lasts, totals)), join_condition, "left"
        ).withColumns(
            {name: F.col(name) + F.zeroifnull(carry[name]) for name in (*sums, *totals)}
            | {name: F.coalesce(name, carry[name]) for name in lasts}
        )
        return replace(self, blocked=joined_df.drop("carry"))

    def _carries(
        self,
        sums: Mapping[str, Column],
        lasts: Mapping[str, Column],
        totals: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the carry-over values for each group and block from the group's other blocks.

        Only the first and last group of a block can cross its boundaries, so there are at most two rows per block.
        """
        sort_key = F.struct(*self.order)
        summary_df = self.blocked.groupBy(*self.keys, _BLOCK).agg(
            *[
                F.zeroifnull(F.sum(value)).alias(name)
                for name, value in {**sums, **totals}.items()
            ],
            *[
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in lasts.items()
            ],
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry = F.struct(
            *self.keys,
            _BLOCK,
            *[F.sum(name).over(preceding_window).alias(name) for name in sums],
            *[
                F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in lasts
            ],
            *[
                (F.sum(name).over(full_window) - F.col(name)).alias(name)
                for name in totals
            ],
        )
        carry_df = summary_df.select(
            carry.alias("carry"), F.count("*").over(full_window).alias("blocks")
        )
        return carry_df.filter("blocks > 1").select("carry")
