"""Mix sources to target weights by capped water-filling (Chung et al., 2023), using only DataFrame operations.

A word budget is allocated across the sources by weight. Each source is capped at ``max_epochs`` epochs, and any excess
allocation is redistributed to the others. Planning reads each text once and shuffles only aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.operators.running import OrderedGroups
from shelfcast.sources.folders import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
WeightFn = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 53


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings. ``budget`` is the output size as a multiple of the corpus size."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that assigns weights by source name."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedGroups.of(
            sources.withColumn("unnamed", F.isnull("source")), [], ["unnamed", "source"]
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("place") % len(weights)).cast("int")
        ]
        return ordered.scan(sums={"place": F.lit(1)}).rows.select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` in words. Null texts have size 0."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    return materialize(
        docs.select("doc_id", "source", word_count.cast("long").alias("size"))
    )


def water_fill(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source``, ``source_size`` and ``weight``.

    Each iteration clamps the sources that would exceed their cap at the current level (words per unit of weight) and
    allocates the remaining budget to the others. If every source is capped, the mix falls short of the budget. Null
    weights are treated as 0.
    """
    weight = F.zeroifnull("weight")
    cap = F.col("source_size") * float(settings.max_epochs)
    total_size, min_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.min(weight))
    ).first()
    if min(min_weight, settings.budget, settings.max_epochs) < 0:
        raise InputError("weights, budget and max_epochs must not be negative")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (settings.budget * total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _sample_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _SAMPLE_HASH_BITS)


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return df.join(
        per_source.withColumnRenamed("source", "same_source"), join_condition, how
    ).drop("same_source")


def _compute_sampling_thresholds(
    sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find each source's hash threshold whose sample size is closest to ``rest``, the quota left after whole epochs.

    A source's n documents are aggregated into about sqrt(n) hash range buckets, and only the bucket where the running
    total reaches ``rest`` is sorted. This limits every window partition to about sqrt(n) rows.
    """

    def assign_buckets(per_source: DataFrame) -> DataFrame:
        df = _join_on_source(sizes, per_source).withColumn(
            "draw", _sample_hash(F.col("doc_id"), seed)
        )
        return df.withColumn(
            "range_no",
            F.floor(F.col("draw") / 2**_SAMPLE_HASH_BITS * F.ceil(F.sqrt("documents"))),
        )

    def compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("source", "documents", "rest", order_col).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return totals.withColumn(
            "rest", F.col("rest") - (running_total - F.col("size"))
        )

    boundary_buckets = compute_remaining_quota(
        assign_buckets(quotas.filter("rest > 0")), "range_no"
    ).filter("rest > 0 AND rest <= size")
    boundary_buckets = materialize(
        boundary_buckets.select(
            "source", "documents", "rest", F.col("range_no").alias("edge")
        )
    )
    boundary_rows = compute_remaining_quota(
        assign_buckets(boundary_buckets).filter("range_no = edge"), "draw"
    )
    max_sampled_hash = F.max(F.when(2 * F.col("rest") >= F.col("size"), F.col("draw")))
    return boundary_rows.groupBy("source").agg(
        F.coalesce(max_sampled_hash, F.min("draw") - 1).alias("last_draw")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each source's size, weight, target, ``whole_epochs`` and hash threshold (``last_draw``)."""

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weight_fn: WeightFn,
        settings: MixSettings = MixSettings(),
    ) -> MixPlan:
        """Build a plan from ``compute_document_sizes``. Null is a valid source; sources with no words get target 0.

        Every document is sampled once per whole epoch of its source, and once more if its seeded hash falls within the
        fractional epoch. Each source therefore misses its target by at most half a document.
        """
        totals = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        targets = water_fill(materialize(weight_fn(materialize(totals))), settings)
        whole_epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
        remainder = F.round(F.col("target") - whole_epochs * F.col("source_size")).cast(
            "long"
        )
        quotas = targets.withColumns({"whole_epochs": whole_epochs, "rest": remainder})
        sources = _join_on_source(
            quotas, _compute_sampling_thresholds(sizes, quotas, settings.seed), "left"
        )
        return cls(materialize(sources.drop("rest")), settings.seed)

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct with its ``repeats``, ``source_size`` and ``target``.

        Requires ``doc_id`` and ``source`` columns. Rows with the same id, including null, share a sampling hash. Rows
        whose source is not in the plan are dropped.
        """
        joined = _join_on_source(
            docs.select(F.struct("*").alias("row"), "source"), self.sources
        )
        in_fractional_epoch = F.coalesce(
            _sample_hash(F.col("row.doc_id"), self.seed) <= F.col("last_draw"),
            F.lit(False),
        )
        repeats = F.col("whole_epochs") + in_fractional_epoch.cast("long")
        return joined.select("row", repeats.alias("repeats"), "source_size", "target")

    def sample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row as planned. ``epoch`` numbers the copies from 1, replacing any column of that name."""
        sampled = self.repeats(docs.drop("epoch")).filter("repeats > 0")
        return sampled.select(
            "row.*", F.explode(F.sequence(F.lit(1), "repeats")).alias("epoch")
        )
