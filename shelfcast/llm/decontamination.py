"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Document passages are joined to items on shared word n-grams (seeds). A passage with one rare seed, or several nearby
common seeds, is a candidate for Smith-Waterman alignment with the item. Seed frequency is counted over distinct texts
and only for isolated occurrences, so many verbatim copies of an item do not mask an edited one.

The item index is broadcast, so documents are never shuffled. Benchmarks too large to broadcast are searched in blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    counts_to_offsets,
    find_sorted,
    apply_text_kernel,
    concat_ranges,
    sanitize_text,
)
from shelfcast.llm.words import TokenizedTexts
from shelfcast.operators.keyed import union_all
from shelfcast.sources.folders import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
_MATCH, _MISMATCH, _GAP = 2, -1, -1

_FILTER_BITS = 22
# Approximate number of document-item seed pairs held in memory at a time.
_BATCH_PAIRS = 1 << 19
_MATCH_FIELDS = {
    "item_id": pa.int64(),
    "aligned_words": pa.float64(),
    "score": pa.float64(),
    "first_word": pa.int64(),
    "end_word": pa.int64(),
}
_MATCHES = "array<struct<item_id: long, aligned_words: double, score: double, first_word: long, end_word: long>>"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Seeding and match thresholds. An alignment's word score is 1 per matching word minus 0.5 per edit.

    A match must reach both ``min_score`` times the item length and ``min_words``, or else reach ``enough_words``.
    Candidates that rely on template seeds must reach ``min_score``, since a template alone does not leak the item.
    """

    min_score: float = 0.5
    min_words: int = 6
    enough_words: int = 13
    seed_words: int = 3
    # A seed is rare if it occurs in isolation in at most this fraction, or at most this number, of distinct texts.
    rare_share: float = 1e-4
    rare_documents: int = 20
    common_seeds: int = 4
    # N-grams in more items than this are shared. They are an item's template if they cover less than min_score of it.
    template_items: int = 8
    # Maximum number of words an alignment may extend on either side of its seeds.
    reach: int = 32
    block_bytes: int = 8 << 20


def _find_best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in the item and the passage."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = _GAP * np.arange(len(passage) + 1)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, _MATCH, _MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + _GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := int(row.argmax())] > best[0]:
            best = (int(row[end]), item_end, end)
    return best


def align(
    item: np.ndarray, passage: np.ndarray, threshold: float = 0.0
) -> tuple[float, int, int] | None:
    """Return the best local alignment's word score and passage span, or None if it scores below ``threshold``."""
    score, item_end, end = _find_best_alignment(item, passage)
    if score < threshold * _MATCH:
        return None
    return (
        score / _MATCH,
        end - _find_best_alignment(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def _align_sections(
    sections: list[np.ndarray], passage: np.ndarray, thresholds: list[float]
) -> Iterator[tuple[int, tuple[float, int, int]]]:
    """Yield the index and alignment of each section whose word score meets its threshold.

    Sections that differ only in words absent from the passage have the same alignment, so it is cached.
    """
    words = np.concatenate(sections)
    lengths = [len(section) for section in sections]
    offsets = counts_to_offsets(lengths)
    in_passage = np.zeros(len(words), bool)
    in_passage[find_sorted(np.sort(passage), words)[0]] = True
    # Upper bound: the section's maximum subarray score, treating every word present in the passage as a match.
    gains = np.where(in_passage, _MATCH, max(_MISMATCH, _GAP))
    prefix_sums = np.cumsum(gains) - np.repeat(
        np.arange(len(sections)) * _MATCH * len(words), lengths
    )
    upper_bounds = (
        np.maximum.reduceat(
            prefix_sums - np.minimum.accumulate(prefix_sums - gains), offsets[:-1]
        )
        / _MATCH
    )
    masked_words = words * in_passage
    min_threshold = min(thresholds)
    cache = {}
    for i in np.flatnonzero(upper_bounds >= thresholds).tolist():
        key = np.trim_zeros(masked_words[offsets[i] : offsets[i + 1]]).tobytes()
        if key not in cache:
            cache[key] = align(sections[i], passage, min_threshold)
        if cache[key] and cache[key][0] >= thresholds[i]:
            yield i, cache[key]


@dataclass(frozen=True)
class _SeedPairs:
    """Seed matches with their document and item positions. ``firsts`` has the start of each group of nearby pairs."""

    seeds: np.ndarray
    docs: np.ndarray
    in_doc: np.ndarray
    items: np.ndarray
    in_item: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class _ItemIndex:
    """Inverted index over a block of items: their words, distinct seeds sorted by hash, and each seed's positions."""

    settings: DecontaminationSettings
    item_ids: list[int | None]
    item_bounds: np.ndarray
    item_words: np.ndarray
    # Whether a non-template seed starts at each word position.
    is_own: np.ndarray
    seeds: np.ndarray
    seed_bounds: np.ndarray
    seed_starts: np.ndarray
    seed_filter: np.ndarray

    @classmethod
    def of(
        cls,
        items: pa.Table,
        shared_ngrams: np.ndarray,
        settings: DecontaminationSettings,
    ) -> _ItemIndex:
        words = TokenizedTexts.alphanumeric(items["text"].combine_chunks())
        hashes = words.hashes()
        starts, ngrams = words.grams(hashes, settings.seed_words)
        is_shared = np.isin(ngrams, shared_ngrams)
        is_specific = np.zeros(len(hashes), bool)
        covered = np.unique(starts[is_shared, None] + np.arange(settings.seed_words))
        is_mostly_shared = (
            np.bincount(words.owners(covered), minlength=len(items))
            >= settings.min_score * words.counts
        )
        is_specific[starts] = ~is_shared | is_mostly_shared[words.owners(starts)]
        order = np.argsort(ngrams, kind="stable")
        seeds, first_indices = np.unique(ngrams[order], return_index=True)
        seed_filter = np.zeros(1 << _FILTER_BITS, bool)
        seed_filter[seeds >> 64 - _FILTER_BITS] = True
        item_ids = items["item_id"].to_pylist()
        seed_bounds = np.append(first_indices, len(order))
        return cls(
            settings,
            item_ids,
            words.bounds,
            hashes,
            is_specific,
            seeds,
            seed_bounds,
            starts[order],
            seed_filter,
        )

    def hits(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and seed index of each seed occurrence in the documents."""
        starts, ngrams = words.grams(hashes, self.settings.seed_words)
        candidates = np.flatnonzero(
            self.seed_filter[(ngrams >> 64 - _FILTER_BITS).view(np.int64)]
        )
        found, seeds = find_sorted(self.seeds, ngrams[candidates])
        return starts[candidates[found]], seeds

    def _seed_pairs(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[_SeedPairs]:
        """Join each hit to all item positions of its seed, in batches of whole items to bound memory."""
        starts, seeds = self.hits(words, hashes)
        seed_order = np.argsort(seeds)
        unique_seeds, first_hits, hit_counts = np.unique(
            seeds[seed_order], return_index=True, return_counts=True
        )
        posting_counts = (
            self.seed_bounds[unique_seeds + 1] - self.seed_bounds[unique_seeds]
        )
        positions = self.seed_starts[
            concat_ranges(self.seed_bounds[unique_seeds], posting_counts)
        ]
        pos_order = np.argsort(positions)
        first_hits, hit_counts = (
            np.repeat(column, posting_counts)[pos_order]
            for column in (first_hits, hit_counts)
        )
        positions = positions[pos_order]
        posting_items = np.searchsorted(self.item_bounds, positions, side="right") - 1
        pair_offsets = counts_to_offsets(hit_counts)[
            np.searchsorted(posting_items, posting_items)
        ]
        for begin, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(pair_offsets // _BATCH_PAIRS)) + 1,
                len(positions),
            ]
        ):
            hit_idx = seed_order[
                concat_ranges(first_hits[begin:end], hit_counts[begin:end])
            ]
            posting_idx = np.repeat(np.arange(begin, end), hit_counts[begin:end])
            order = np.lexsort((hit_idx, posting_items[posting_idx]))
            hit_idx = hit_idx[order]
            posting_idx = posting_idx[order]
            docs = words.owners(starts[hit_idx])
            doc_positions = starts[hit_idx]
            items = posting_items[posting_idx]
            exceeds_reach = np.diff(doc_positions, prepend=0) > self.settings.reach
            group_starts = np.flatnonzero(
                np.diff(items, prepend=-1) | np.diff(docs, prepend=-1) | exceeds_reach
            )
            yield _SeedPairs(
                seeds[hit_idx],
                docs,
                doc_positions,
                items,
                positions[posting_idx],
                group_starts,
            )

    def stray_seeds(self, texts: pa.Array) -> pa.Array:
        """Return each text's isolated seeds: those in groups too small to trigger an alignment without a rare seed."""
        words = TokenizedTexts.alphanumeric(texts)
        isolated_keys = []
        for pairs in self._seed_pairs(words, words.hashes()):
            is_specific = self.is_own[pairs.in_item]
            sizes = np.diff(pairs.firsts, append=len(pairs.seeds))
            specific_counts = np.add.reduceat(is_specific, pairs.firsts, dtype=np.int64)
            effective_sizes = np.where(
                is_specific, np.repeat(specific_counts, sizes), np.repeat(sizes, sizes)
            )
            is_isolated = effective_sizes < self.settings.common_seeds
            isolated_keys.append(
                np.unique(
                    pairs.docs[is_isolated] * len(self.seeds) + pairs.seeds[is_isolated]
                )
            )
        docs, seeds = np.divmod(
            np.unique(np.concatenate(isolated_keys)), len(self.seeds)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(docs, np.arange(len(texts) + 1)), seeds
        )

    def _seeded_passages(
        self, pairs: _SeedPairs, is_rare: np.ndarray
    ) -> dict[tuple[int, ...], list[list]]:
        """Return the candidate seed groups, keyed by document and the first and last seed position in it.

        Each group holds its item, its word score threshold, and the first and last seed position in the item.
        """
        settings = self.settings
        starts = pairs.firsts
        items = pairs.items[pairs.firsts]
        weights = np.where(is_rare[pairs.seeds], settings.common_seeds, 1)
        is_candidate = np.add.reduceat(weights, starts) >= settings.common_seeds
        is_specific = (
            np.add.reduceat(weights * self.is_own[pairs.in_item], starts)
            >= settings.common_seeds
        )
        lengths = self.item_bounds[items + 1] - self.item_bounds[items]
        thresholds = np.maximum(settings.min_score * lengths, settings.min_words)
        thresholds = np.where(
            is_specific, np.minimum(thresholds, settings.enough_words), thresholds
        )
        doc_spans = [
            ufunc.reduceat(pairs.in_doc, starts) for ufunc in (np.minimum, np.maximum)
        ]
        item_spans = [
            ufunc.reduceat(pairs.in_item, starts) for ufunc in (np.minimum, np.maximum)
        ]
        columns = (
            col[is_candidate].tolist()
            for col in (pairs.docs[starts], *doc_spans, items, thresholds, *item_spans)
        )
        passages = defaultdict(list)
        for doc, first, last, *group in zip(*columns):
            passages[doc, first, last].append(group)
        return passages

    def matches(self, texts: pa.Array, is_rare: np.ndarray) -> pa.Array:
        """Return each text's best alignment with every item it matches."""
        settings = self.settings
        words = TokenizedTexts.alphanumeric(texts)
        hashes = words.hashes()

        def extend_span(first: int, last: int, bounds: np.ndarray) -> slice:
            end = last + settings.seed_words + settings.reach
            return slice(max(first - settings.reach, bounds[0]), min(end, bounds[1]))

        found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for pairs in self._seed_pairs(words, hashes):
            for (doc, doc_first, doc_last), groups in self._seeded_passages(
                pairs, is_rare
            ).items():
                passage = extend_span(doc_first, doc_last, words.bounds[doc:])
                offset = passage.start - words.bounds[doc]
                sections = [
                    self.item_words[extend_span(*span, self.item_bounds[item:])]
                    for item, _, *span in groups
                ]
                thresholds = [group[1] for group in groups]
                for i, (score, start, end) in _align_sections(
                    sections, hashes[passage], thresholds
                ):
                    item = groups[i][0]
                    length = self.item_bounds[item + 1] - self.item_bounds[item]
                    if item not in found[doc] or score > found[doc][item][1]:
                        found[doc][item] = (
                            self.item_ids[item],
                            score,
                            score / length,
                            offset + start,
                            offset + end,
                        )
        return pa.array(
            [list(best.values()) for best in found], pa.list_(pa.struct(_MATCH_FIELDS))
        )


def _explode_item_ngrams(
    items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return one row per item and distinct n-gram, with the n-gram hash in ``gram``."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.alphanumeric(texts)
        starts, ngrams = words.grams(words.hashes(), settings.seed_words)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), ngrams.view(np.int64)
        )

    item_ngrams = items.select(
        apply_text_kernel(hash_ngrams, "array<long>", "text").alias("grams")
    )
    return item_ngrams.select(F.explode(F.array_distinct("grams")).alias("gram"))


def _flag_rare_seeds(docs: DataFrame, index: _ItemIndex) -> np.ndarray:
    """Return a boolean mask of the rare seeds. Only each text's hash and isolated seeds are shuffled."""
    isolated_seeds = apply_text_kernel(index.stray_seeds, "array<long>", "text")
    texts = docs.select(
        F.xxhash64(sanitize_text("text")).alias("digest"), isolated_seeds.alias("seeds")
    ).distinct()
    # Append a sentinel index after the last seed to count the distinct texts.
    occurrences = texts.select(
        F.explode(F.array_append("seeds", len(index.seeds))).alias("seed")
    )
    seeds, doc_freqs = occurrences.groupBy("seed").count().toArrow().columns
    counts = np.zeros(len(index.seeds) + 1, np.int64)
    counts[seeds.to_numpy()] = doc_freqs.to_numpy()
    return counts[:-1] <= max(
        index.settings.rare_share * counts[-1], index.settings.rare_documents
    )


def _find_block_matches(
    docs: DataFrame,
    items: DataFrame,
    shared: DataFrame,
    settings: DecontaminationSettings,
) -> DataFrame:
    shared_ngrams = shared.join(
        _explode_item_ngrams(items, settings), "gram", "left_semi"
    ).toArrow()["gram"]
    index = _ItemIndex.of(
        items.toArrow(), shared_ngrams.to_numpy().view(np.uint64), settings
    )
    is_rare = _flag_rare_seeds(docs, index)
    matches = apply_text_kernel(
        lambda texts: index.matches(texts, is_rare), _MATCHES, "text"
    )
    return materialize(
        docs.select("doc_id", matches.alias("matches")).select(
            "doc_id", F.inline("matches")
        )
    )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per match between a row of ``docs`` (``doc_id``, ``text``) and an item (``item_id``, ``text``).

    ``aligned_words`` is the alignment's word score, ``score`` is that divided by the item length, and ``first_word`` to
    ``end_word`` is its span in the document. Matching ignores case and punctuation. Items are deduplicated by text,
    keeping the smallest ID. Null or empty texts and items shorter than ``min_words`` words never match.
    """
    deduped = items.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    deduped = materialize(deduped)
    total_bytes = deduped.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("text"), F.lit(num_blocks))
    ngram_counts = _explode_item_ngrams(deduped, settings).groupBy("gram").count()
    shared = materialize(
        ngram_counts.filter(F.col("count") > settings.template_items).select("gram")
    )
    return union_all(
        _find_block_matches(docs, deduped.filter(block_id == i), shared, settings)
        for i in range(num_blocks)
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the ``item_id`` and ``score`` of its best match.

    Ties go to the smallest item ID. Clean documents have a null ``item_id`` and a score of 0. Rows with the same
    ``doc_id``, including null, are treated as one document.
    """
    best_item = F.min_by("item_id", F.struct(-F.col("score"), "item_id")).alias(
        "item_id"
    )
    matches = find_benchmark_matches(docs, items, settings).groupBy(
        F.col("doc_id").alias("leaked_id")
    )
    matches = materialize(matches.agg(best_item, F.max("score").alias("score")))
    scored_docs = docs.select("doc_id").join(
        matches, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left"
    )
    return scored_docs.select(
        "doc_id",
        F.isnotnull("score").alias("contaminated"),
        "item_id",
        F.zeroifnull("score").alias("score"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``contamination`` would flag, preserving all columns."""
    contaminated_ids = materialize(
        find_benchmark_matches(docs, items, settings).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
