"""Fuzzy hash keys from the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's
fuzzy indices identify the codewords that it and its one-bit neighbours decode to, either one or six in total. Two words
within Hamming distance 2 share a neighbour, and therefore an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from shelfcast.llm.words import combine_hashes

_WORD_BITS, _CHECK_BITS = 23, 11
_MAX_INDICES = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

# Bit offset and width of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 3


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR masks that map a word's 12 message bits to its fuzzy indices."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    error_by_syndrome = np.array(errors)[
        np.argsort(_compute_syndromes(np.array(errors)))
    ]
    bit_flips = np.array(errors[: _WORD_BITS + 1])
    corrections = (
        bit_flips
        ^ error_by_syndrome[
            np.arange(len(errors))[:, None] ^ _compute_syndromes(bit_flips)
        ]
    )
    return np.array(
        [np.resize(np.unique(row), _MAX_INDICES) for row in corrections >> _CHECK_BITS],
        np.int16,
    )


_CORRECTIONS = _build_correction_table()


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of six codeword indices for each 23-bit word. If a word has only one index, it is repeated."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return blocking keys per 64-bit fingerprint, such that fingerprints within ``max_distance`` bits share a key.

    With two or three differing bits, some segment is identical and the next differs by at most two bits, so each key
    combines one exact segment with a fuzzy index of the next (at least 33 bits). The exception, one differing bit in
    each of the three segments, is covered by keys built from three fuzzy indices.
    """
    exact = [
        (fingerprints >> offset & (1 << width) - 1)[:, None]
        for offset, width in _SEGMENTS
    ]
    fuzzy = [fuzzy_indices(segment[:, 0]) for segment in exact]
    layouts = [[exact[i - 1], fuzzy[i]] for i in range(len(_SEGMENTS))] + [fuzzy] * (
        max_distance > 2
    )
    all_keys = []
    for layout_id, parts in enumerate(layouts):
        keys = np.full((len(fingerprints), 1), layout_id, np.uint64)
        for part in parts:
            keys = combine_hashes(
                np.repeat(keys, part.shape[1], axis=1),
                np.tile(part.astype(np.uint64), keys.shape[1]),
            )
        all_keys.append(keys)
    return np.hstack(all_keys).view(np.int64)
