"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained on a full corpus.

Orders are counted from highest to lowest, with one pass over the texts per order. Kneser-Ney needs counts of distinct
adjacent tokens, which each pass derives from the next higher order's table: each of the c occurrences of a longer
n-gram contributes 1/c, for a total of 1. Every statistic is therefore a sum keyed by n-gram hash, which avoids skew:
no context, however frequent, has to be collected in a single task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.arrays import (
    counts_to_offsets,
    apply_text_kernel,
    iter_chunks,
    sanitize_text,
    to_struct_array,
)
from shelfcast.llm.hash_tables import PACKET_SCHEMA, HashTable, distinct_hashes
from shelfcast.llm.lookups import LookupFn, TextPass, run_mapped, run_routed
from shelfcast.llm.storage import mounted_path
from shelfcast.llm.words import TokenizedTexts, combine_hashes
from shelfcast.sources.files import read_document, write_document
from shelfcast.sources.folders import exists, make_folder, make_scratch_folder

_START, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_TOKEN = 6

# Counts for a lower-order n-gram seen once: its raw count; its adjusted count (the number of distinct preceding
# tokens); the sum of its continuations' adjusted counts; and how many of those are 1, 2 and 3+.
# The highest order stores only the raw count, which also serves as its adjusted count.
_SINGLETON_COUNTS = (1, 1, 1, 1, 0, 0)

# Fallback for corpora that are too small or repetitive to estimate the discounts.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORE_SCHEMA = "n_tokens long, n_known long, log10_probability double, perplexity double, unigram_log10_probability double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings for an unpruned model. Size limits bound what a task loads or memory-maps and do not affect scores."""

    order: int = 3
    shard_tokens: int = 1_500_000
    piece_bytes: int = 4 << 20
    max_mapped_bytes: int = 16 << 30


@dataclass(frozen=True)
class NgramOrder:
    """The n-grams of a single order. ``tally`` is the histogram of adjusted counts 1, 2, 3, 4 and 5+."""

    table: HashTable
    stored_bytes: int
    occurrences: int
    adjusted_total: int
    tally: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        histogram = np.array(self.tally[:4], float)
        counts = np.arange(1, 4)
        if histogram.all():
            estimates = (
                counts
                - (counts + 1)
                * histogram[0]
                / (histogram[0] + 2 * histogram[1])
                * histogram[1:]
                / histogram[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.array(_DEFAULT_DISCOUNTS)


def _get_adjusted_counts(counts: np.ndarray) -> np.ndarray:
    return counts[min(1, len(counts) - 1)]


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashes of the n-grams ending at each position, for n up to ``order``, and each text's start offset.

    Each text is laid out as a start token, which represents all preceding context, then its words and an end token.
    """
    chunk_hashes, sequence_lengths = [], []
    for words in map(TokenizedTexts.between_spaces, iter_chunks(texts)):
        sequence_lengths.append(words.counts + 2)
        offsets = counts_to_offsets(sequence_lengths[-1])
        is_word = np.ones(offsets[-1], bool)
        tokens = np.full(offsets[-1], _END)
        is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
        tokens[is_word] = words.hashes()
        ngrams = []
        for _ in range(order):
            ngrams.append(
                combine_hashes(np.roll(ngrams[-1], 1), tokens) if ngrams else tokens
            )
            ngrams[-1][offsets[:-1]] = _START
        chunk_hashes.append(ngrams)
    return (
        list(map(np.concatenate, zip(*chunk_hashes))),
        counts_to_offsets(np.concatenate(sequence_lengths))[:-1],
    )


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model, with ``orders`` ascending from unigrams."""

    orders: tuple[NgramOrder, ...]
    settings: NgramSettings

    @property
    def fits_a_machine(self) -> bool:
        """Whether the model is small enough for every task to memory-map all tables."""
        return (
            sum(order.stored_bytes for order in self.orders)
            <= self.settings.max_mapped_bytes
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.orders[0].occurrences

    def score(self, texts: pa.Array, lookups: Sequence[LookupFn]) -> pa.Array:
        """Compute the fields documented in ``perplexity``, using one n-gram lookup function per order."""
        ngrams, starts = _hash_ngrams(texts, len(self.orders))
        unigrams = self.orders[0]
        vocab_size = sum(unigrams.tally) + 1

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[starts] = 0
            return np.add.reduceat(values, starts)

        probability = np.full(len(ngrams[0]), 1 / vocab_size)
        context = np.array(
            [[unigrams.adjusted_total, *unigrams.tally[:2], sum(unigrams.tally[2:])]]
        ).T
        for order, lookup, keys in zip(self.orders, lookups, ngrams):
            counts, discounts = lookup(keys), order.discounts
            if order is unigrams:
                unigram_counts = counts[0].copy()
            discounted = (
                _get_adjusted_counts(counts)
                - discounts[np.minimum(_get_adjusted_counts(counts), 3).astype(int)]
            )
            interpolated = (
                discounted + discounts[1:] @ context[1:] * probability
            ) / np.maximum(context[0], 1)
            probability = np.where(context[0] > 0, interpolated, probability)
            context = np.roll(counts[2:], 1, axis=1)

        num_tokens = sum_per_text(np.ones(len(probability), np.int64))
        log10_probability = sum_per_text(np.log10(probability))
        return to_struct_array(
            n_tokens=num_tokens,
            n_known=sum_per_text((unigram_counts > 0).astype(np.int64)),
            log10_probability=log10_probability,
            perplexity=10 ** (-log10_probability / num_tokens),
            unigram_log10_probability=sum_per_text(
                np.log10((unigram_counts + 1) / (unigrams.occurrences + vocab_size))
            ),
        )


def _compute_partial_counts(
    texts: pa.Array, length: int, higher_lookup: LookupFn | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes in a batch of texts, and their partial counts."""
    ngrams, starts = _hash_ngrams(texts, length + (higher_lookup is not None))
    if higher_lookup is None:
        keys, occurrences = np.unique(ngrams[-1], return_counts=True)
        return keys, occurrences.astype(np.float32)[:, None]

    higher_counts = higher_lookup(ngrams[-1])
    inverse_count = 1 / np.maximum(higher_counts[0], 1)
    adjusted = np.roll(_get_adjusted_counts(higher_counts), -1)
    inverse_count[starts] = 0
    next_inverse_count = np.roll(inverse_count, -1)
    count_bucket = np.minimum(adjusted, 3)
    keys, key_indices = distinct_hashes(ngrams[-2])
    counts = np.zeros((len(keys), len(_SINGLETON_COUNTS)), np.float32)
    for column, weights in enumerate(
        (None, inverse_count, next_inverse_count * adjusted)
    ):
        counts[:, column] = np.bincount(key_indices, weights)
        counts[:, 3 + column] = np.bincount(
            key_indices, next_inverse_count * (count_bucket == column + 1)
        )
    return keys, counts


def _count_next_order(
    texts: DataFrame, partial_model: NgramModel, table: HashTable
) -> NgramOrder:
    """Count the highest order still missing from ``partial_model`` and write it to ``table``."""
    length = partial_model.settings.order - len(partial_model.orders)
    higher_model = replace(partial_model, orders=partial_model.orders[:1])

    def write_shard(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, stored_bytes = table.store(
            TaskContext.get().partitionId(), packets
        )
        counts = counts[keys != _START].T
        histogram = np.bincount(
            np.minimum(_get_adjusted_counts(counts), 5).astype(int), minlength=6
        )[1:].tolist()
        yield pa.record_batch(
            {
                "totals": [
                    [
                        stored_bytes,
                        int(counts[0].sum()),
                        int(_get_adjusted_counts(counts).sum()),
                        *histogram,
                    ]
                ]
            }
        )

    count_pass = TextPass(
        [replace(order.table, all_known=True) for order in higher_model.orders],
        lambda chunk: _hash_ngrams(chunk, length + 1)[0][-1:],
        lambda batch, lookups: table.pack(
            *_compute_partial_counts(batch["text"], length, *lookups)
        ),
        PACKET_SCHEMA,
        partial_model.settings.piece_bytes,
    )
    packets = (run_mapped if higher_model.fits_a_machine else run_routed)(
        texts, count_pass
    )
    shard_totals = packets.repartitionById(table.shards, "shard").mapInArrow(
        write_shard, "totals array<long>"
    )
    totals_rdd = (
        shard_totals.select(F.posexplode("totals")).groupBy("pos").sum("col").rdd
    )
    stored_bytes, occurrences, adjusted_total, *histogram = (
        total for _, total in sorted(totals_rdd.collect())
    )
    # The shuffle files are as large as the table and would otherwise stay on disk until the next garbage collection.
    totals_rdd.cleanShuffleDependencies(blocking=True)
    return NgramOrder(
        table, stored_bytes, occurrences, adjusted_total, tuple(histogram)
    )


def _distribute_table(
    spark: SparkSession, order: NgramOrder, settings: NgramSettings
) -> NgramOrder:
    """Copy a table to the executors if it is small enough to memory-map in full and is not on a shared mount."""
    if (
        mounted_path(order.table.folder)
        or order.stored_bytes > settings.max_mapped_bytes
    ):
        return order
    spark.sparkContext.addFile(order.table.folder, recursive=True)
    return replace(order, table=replace(order.table, copied=True))


def fit_ngrams(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    folder: str | None = None,
) -> NgramModel:
    """Fit an n-gram model on the ``text`` of all rows, including duplicates. Null texts are treated as empty.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each. The model is saved to
    ``folder``, a new path on shared storage, or by default under ``spark.checkpoint.dir`` until the application ends.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text("text").alias("text"))
    if settings.order < 1 or folder and exists(spark, folder):
        raise InputError("the order must be at least 1, and the folder must be new")
    folder = folder or make_scratch_folder(spark)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_TOKEN)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / _BYTES_PER_TOKEN / settings.shard_tokens)

    model = NgramModel((), settings)
    order_metadata = []
    while len(model.orders) < settings.order:
        table_args = [
            make_folder(spark, f"{folder}/{uuid.uuid4().hex}"),
            num_shards,
            _SINGLETON_COUNTS if model.orders else _SINGLETON_COUNTS[:1],
        ]
        order = _count_next_order(texts, model, HashTable(*table_args))
        order_metadata.insert(0, vars(order) | {"table": table_args})
        model = NgramModel(
            (_distribute_table(spark, order, settings), *model.orders), settings
        )
    write_document(
        spark,
        {"settings": asdict(settings), "orders": order_metadata},
        f"{folder}/model",
    )
    return model


def load_ngrams(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model that ``fit_ngrams`` saved to ``folder``."""
    metadata = read_document(spark, f"{folder}/model")
    settings = NgramSettings(**metadata["settings"])
    orders = (
        NgramOrder(**order | {"table": HashTable(*order["table"])})
        for order in metadata["orders"]
    )
    return NgramModel(
        tuple(_distribute_table(spark, order, settings) for order in orders), settings
    )


def perplexity(model: NgramModel, text: Column | str) -> Column:
    """Score each full text as a struct of ``n_tokens``, ``n_known``, ``log10_probability`` and ``perplexity``.

    Perplexity is per token, and ``unigram_log10_probability`` is the add-one smoothed baseline. All out-of-vocabulary
    words share one extra vocabulary entry. A null or empty text consists of only its end token. A model fitted on an
    empty DataFrame assigns probability 1 to every text.
    """
    if not model.fits_a_machine:
        raise InputError(
            "the model is larger than max_mapped_bytes; use score_documents"
        )
    lookups = [order.table.look_up for order in model.orders]
    return apply_text_kernel(
        lambda texts: model.score(texts, lookups),
        _SCORE_SCHEMA,
        text,
        model.settings.piece_bytes // 2,
    )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``perplexity`` fields for its ``text``. Supports models of any size."""
    if model.fits_a_machine:
        return docs.select("doc_id", perplexity(model, "text").alias("scores")).select(
            "doc_id", "scores.*"
        )

    def score_batch(
        batch: pa.RecordBatch, lookups: Sequence[LookupFn]
    ) -> pa.RecordBatch:
        scores = pa.RecordBatch.from_struct_array(model.score(batch["text"], lookups))
        return scores.add_column(0, "doc_id", batch["doc_id"])

    tables = [order.table for order in model.orders]
    output_schema = f"doc_id long, {_SCORE_SCHEMA}"
    score_pass = TextPass(
        tables,
        lambda chunk: _hash_ngrams(chunk, len(tables))[0],
        score_batch,
        output_schema,
        model.settings.piece_bytes,
    )
    return run_routed(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text")),
        score_pass,
    )
