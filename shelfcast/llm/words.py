"""Vectorized tokenization and hashing of text batches, without allocating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import counts_to_offsets, concat_ranges

# Translation tables that map token bytes to 1 and delimiters to 0.
_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Matches a Chinese or Japanese character (scripts written without spaces), or non-ASCII punctuation.
_UNICODE_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN + second
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens of a text batch, stored as byte ranges of ``data``. Text i spans tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        return cls._cut(pc.ascii_lower(texts), _NOT_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric runs. Each Chinese or Japanese character is a separate token."""
        return cls._cut(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
            ),
            _ALPHANUMERIC,
        )

    @classmethod
    def _cut(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        # Pad the buffer so that an 8-byte read from any offset within a token stays in bounds.
        data = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.translate(translation_table), bool), prepend=False
            )
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelling(self, position: int) -> str:
        """Return the token at ``position`` as a string."""
        return self.data[self.starts[position] : self.ends[position]].decode()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per token by summing position-dependent hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine_hashes(
                remaining.view(np.uint64),
                uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_tokens] - 1) >> 3
        tail_offsets = concat_ranges(
            self.starts[long_tokens] + 8, n_tail_chunks, step=8
        )
        tail_hashes = hash_chunks(
            tail_offsets,
            np.repeat(self.ends[long_tokens], n_tail_chunks) - tail_offsets,
        )
        hashes[long_tokens] += np.add.reduceat(
            tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start position of every n-gram that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def grams(self, token_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each n-gram, computed from ``token_hashes``."""
        starts = self.run_starts(n)
        ngram_hashes = token_hashes[starts]
        for offset in range(1, n):
            ngram_hashes = combine_hashes(ngram_hashes, token_hashes[starts + offset])
        return starts, ngram_hashes
