"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys.

Only fingerprints are shuffled, and they are deduplicated before the search, so a text repeated across a third of the
corpus costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.arrays import counts_to_offsets, apply_text_kernel, concat_ranges
from shelfcast.llm.components import connected_components
from shelfcast.llm.golay import MAX_DISTANCE, fuzzy_keys
from shelfcast.llm.words import TokenizedTexts
from shelfcast.sources.folders import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_TEXTS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``max_bucket`` only selects a bucket's search strategy and does not affect the groups."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 32


def _hash_shingles(
    words: TokenizedTexts, shingle_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each shingle (words joined by single spaces) and the shingle count per text."""
    widths = words.ends - words.starts + 1
    offsets = counts_to_offsets(widths)
    joined_bytes = np.frombuffer(words.data, np.uint8)[
        concat_ranges(words.starts, widths)
    ]
    joined_bytes[offsets[1:] - 1] = ord(" ")

    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    first_word_indices = concat_ranges(words.bounds[:-1], counts)
    ends = (
        offsets[
            np.minimum(
                first_word_indices + shingle_size, np.repeat(words.bounds[1:], counts)
            )
        ]
        - 1
    )
    data = joined_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(data[start:end], seed)
        for start, end in zip(offsets[first_word_indices].tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each run of ``counts`` hashes, counting byte values rather than bits."""
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(counts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view("<i8")


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the 64-bit SimHash of each full text's word shingles, including repeats, with ASCII letters lowercased.

    A text shorter than the shingle size is treated as one shingle. Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = slice(start, start + _TEXTS_PER_BATCH)
            words = TokenizedTexts.between_spaces(texts[batch])
            fingerprints[batch] = _majority_bits(
                *_hash_shingles(words, settings.shingle_words, settings.seed)
            )
        return pa.array(fingerprints)

    return apply_text_kernel(compute_fingerprints, "long", text)


def _with_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def compute_distinct_keys(values: pa.Array) -> pa.Array:
        keys = np.sort(fuzzy_keys(values.to_numpy(), max_distance))
        is_first = np.diff(keys, prepend=~keys[:, :1]) != 0
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_first.sum(axis=1)), keys[is_first]
        )

    keys = F.arrow_udf(compute_distinct_keys, "array<long>").asNondeterministic()(
        "fingerprint"
    )
    return fingerprints.select("fingerprint", keys.alias("keys")).select(
        "fingerprint", F.explode("keys").alias("key")
    )


def _find_verified_pairs(bucket_members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        bucket_members.select("key", F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    within_distance = (
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    )
    return (
        left.join(right, "key")
        .filter((F.col("one") < F.col("other")) & within_distance)
        .select("one", "other")
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same connected components as an all-pairs comparison, at a fixed cost per fingerprint.

    Two fingerprints are within Hamming distance ``max_distance`` if and only if some midpoint is within half that
    distance of both, rounded down for one (the inner radius) and up for the other (the outer radius). All fingerprints
    sharing a midpoint are linked to the smallest one within the inner radius. Regardless of density, at most 65
    fingerprints share a midpoint (2,081 at a distance of 3).
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    masks_col = F.from_json(
        F.lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<long>"
    )
    exploded = fingerprints.select("fingerprint", F.explode(masks_col).alias("flips"))
    midpoint_window = Window.partitionBy(
        F.col("fingerprint").bitwiseXOR(F.col("flips"))
    )
    representative = F.min(
        F.when(F.bit_count("flips") <= inner_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    return exploded.select(
        representative.alias("one"), F.col("fingerprint").alias("other")
    ).filter("one != other")


def build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return enough edges (``one``, ``other``) between similar fingerprints to connect every similar pair.

    Fingerprints that share a Golay key are self-joined and verified by Hamming distance. Buckets too large for pairwise
    comparison, such as those of a large near-duplicate group, are linked through midpoints with no loss of recall.
    """
    if not 0 <= settings.max_distance <= MAX_DISTANCE:
        raise InputError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    keyed = _with_bucket_keys(
        materialize(fingerprints.select("fingerprint").dropna().distinct()),
        settings.max_distance,
    )
    shared_keys = materialize(keyed.groupBy("key").count().filter("count > 1"))
    bucket_members = materialize(keyed.join(shared_keys, "key"))
    is_hot_key = F.col("count") > settings.max_bucket
    hot_key_fingerprints = (
        bucket_members.filter(is_hot_key).select("fingerprint").distinct()
    )
    pairs = _find_verified_pairs(
        bucket_members.filter(~is_hot_key), settings.max_distance
    )
    return pairs.unionByName(
        _build_midpoint_edges(hot_key_fingerprints, settings.max_distance)
    ).distinct()


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and its ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints at most ``max_distance`` bits apart. Null
    and empty texts count as duplicates of each other. Duplicate rows are preserved, and the minimum ignores null ids.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", settings).alias("fingerprint"))
    )
    deduplicated = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    deduplicated = materialize(deduplicated)
    roots = connected_components(build_similarity_edges(deduplicated, settings)).toDF(
        "fingerprint", "root"
    )
    with_roots = deduplicated.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    # Most documents are in singleton groups. Filtering those out keeps the final joins small.
    groups = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("rows")
    )
    groups = materialize(groups.filter("rows > 1").drop("rows"))
    component_lookup = materialize(
        with_roots.join(groups, "root").select("fingerprint", "component_id")
    )
    return hashed.join(component_lookup, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share an id count as one document and are deduplicated to a single row. Rows with a null id are dropped.
    """
    canonical_ids = materialize(
        find_near_duplicates(docs, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
