"""Compression-based language identification (Benedetto et al., 2002).

Each language has a Zstandard raw-content dictionary built from sample passages. A text is assigned the language whose
dictionary gives the smallest compressed size, unless the margin over the second best is too small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm.arrays import apply_text_kernel, to_struct_array

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageSettings:
    """Language identification settings. Training data is capped at ``max_languages`` times ``dictionary_bytes``."""

    dictionary_bytes: int = 1 << 18
    passage_chars: int = 256
    max_languages: int = 256
    # Shorter matches are just as likely in a related language and would only add noise to the margins.
    min_match_bytes: int = 5
    min_margin: float = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]
    settings: LanguageSettings

    def packed_sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return a matrix of compressed sizes, with one row per dictionary and one column per text."""
        # These settings leave literals (unmatched bytes) uncompressed. If they were entropy-coded, a short match could
        # cost more than the bytes it replaces, penalising the correct dictionary.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=self.settings.min_match_bytes,
            hash_log=17,
            window_log=27,
        )
        sizes = np.zeros((len(self.dictionaries), len(texts)), np.int64)
        for row, content in zip(sizes, self.dictionaries.values()):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
            row[:] = [len(compressor.compress(text)) for text in texts]
        return sizes


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Build the dictionaries from the ``text`` and ``lang`` columns, using one passage per sampled text.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Sampling uses a hash of the text,
    so it is independent of ids, row order and partitioning. An empty DataFrame produces a model with no languages.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        "lang",
        "text",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)).alias("draw"),
    )
    counts_df = labelled.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    text_counts = dict(
        counts_df.orderBy(F.desc("texts"), "lang").take(settings.max_languages + 1)
    )
    if len(text_counts) > settings.max_languages:
        raise InputError(f"more than {settings.max_languages} languages")
    if not text_counts:
        return LanguageModel({}, settings)

    # Scale the uniform hash by the language's text count to estimate its rank within the language without a sort.
    rank = (
        F.col("draw")
        / _SAMPLING_HASH_RANGE
        * F.create_map(
            *[F.lit(value) for item in text_counts.items() for value in item]
        )[F.col("lang")]
    )
    sample_size = 4 * (settings.dictionary_bytes // settings.passage_chars + 1)
    start = (
        F.col("draw")
        % F.greatest(F.length("text") - settings.passage_chars + 1, F.lit(1))
        + 1
    )
    passage = F.lower(F.substring("text", start.cast("int"), settings.passage_chars))
    sample_df = (
        labelled.filter(rank < sample_size)
        .select(rank.alias("rank"), "lang", passage.alias("passage"))
        .distinct()
    )
    passages: dict[str, list[str]] = {language: [] for language in text_counts}
    for row in sample_df.orderBy("rank", "lang", "passage").take(
        2 * sample_size * len(text_counts)
    ):
        passages[row.lang].append(row.passage)
    dictionaries = {
        language: " ".join(dict.fromkeys(sample))
        .encode()[: settings.dictionary_bytes]
        .ljust(8)
        for language, sample in passages.items()
    }
    return LanguageModel(dictionaries, settings)


def identify_language(model: LanguageModel, text: Column | str) -> Column:
    """Return a struct of ``language``, ``closest``, ``margin`` and ``score`` for each full text, ignoring case.

    ``closest`` is the language with the smallest compressed size, with ties going to the more frequent language.
    ``margin`` is its size reduction relative to the second best. ``score`` maps the margin to [0, 1], with 0.5 at
    ``min_margin``; below that threshold, ``language`` is "und". If the text is null or has no letters, or the model
    has no languages, both language fields are "und" and both numeric fields are 0.
    """
    labels = np.array([*model.dictionaries, UNDETERMINED], object)
    min_margin = model.settings.min_margin

    def identify_batch(texts: pa.Array) -> pa.Array:
        closest = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if model.dictionaries:
            sizes = model.packed_sizes(
                pc.utf8_lower(texts.filter(has_letter))
                .cast(pa.large_binary())
                .to_pylist()
            )
            sorted_sizes = np.sort(sizes, axis=0)
            closest[has_letter] = sizes.argmin(axis=0)
            margin[has_letter] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sizes) > 1 else 1.0
            )
        return to_struct_array(
            language=pa.array(
                labels[np.where(margin >= min_margin, closest, -1)], pa.string()
            ),
            closest=pa.array(labels[closest], pa.string()),
            margin=margin,
            score=margin / np.maximum(margin + min_margin, 1e-12),
        )

    return apply_text_kernel(
        identify_batch,
        "language string, closest string, margin double, score double",
        text,
        8 << 20,
    )
