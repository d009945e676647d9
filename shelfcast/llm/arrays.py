"""Executor-side NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has ``counts[i]`` values spaced ``step`` apart from ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` and return the indices of the matches in ``queries`` and in ``keys``."""
    if not len(keys):
        return np.zeros((2, 0), np.int64)
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = np.flatnonzero(keys[positions] == queries)
    return found, positions[found]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes`` to bound task memory. Individual texts are never split."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // chunk_bytes)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. The kernel receives chunks of complete, non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Kernels are deterministic. The flag only stops Spark from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
