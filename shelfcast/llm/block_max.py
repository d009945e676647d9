"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import counts_to_offsets, concat_ranges, to_struct_array

# Blocks scanned in the first round. The total grows 4x per round to keep the number of NumPy calls small.
_INITIAL_BLOCKS = 8


@dataclass(frozen=True)
class SparseRows:
    """CSR-format vectors with positive weights. Row i has the terms and weights at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        """Deserialize a struct array produced by ``to_arrow``."""
        terms, weights = vectors.flatten()
        bounds = counts_to_offsets(terms.value_lengths().to_numpy())
        return cls(bounds, terms.flatten().to_numpy(), weights.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Serialize each row as a struct of ``terms`` and ``weights``."""
        terms, weights = (
            pa.ListArray.from_arrays(self.bounds, values)
            for values in (self.terms, self.weights)
        )
        return to_struct_array(terms=terms, weights=weights)


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index whose posting lists are split into runs, one per term and block of consecutive rows.

    Each run's maximum weight gives an upper bound on its block's scores, so a search can prune whole blocks.
    """

    block_size: int
    term_bounds: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, term_count: int, block_size: int) -> BlockMaxIndex:
        """Build the index from vectors whose term IDs are less than ``term_count``."""
        order = np.argsort(vectors.terms, kind="stable")
        rows = np.repeat(np.arange(len(vectors.bounds) - 1), np.diff(vectors.bounds))[
            order
        ]
        terms = vectors.terms[order]
        weights = vectors.weights[order]
        blocks = rows // block_size
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        term_bounds = np.searchsorted(terms[starts], np.arange(term_count + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            block_size,
            term_bounds,
            blocks[starts],
            maxima,
            np.append(starts, len(rows)),
            rows,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product and their scores. Ties go to the lower row index."""
        run_counts = self.term_bounds[terms + 1] - self.term_bounds[terms]
        runs = concat_ranges(self.term_bounds[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        # Bounds and scores sum their terms in the same order, so rounding cannot push a score above its bound.
        upper_bounds = np.bincount(
            self.run_blocks[runs], query_weights * self.run_maxima[runs]
        )
        order = np.argsort(-upper_bounds)
        ranks = np.argsort(order)[self.run_blocks[runs]]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        start = 0
        while start < np.count_nonzero(upper_bounds) and (
            len(rows) < k or upper_bounds[order[start]] >= scores[-1]
        ):
            end = 4 * start or _INITIAL_BLOCKS
            mask = (ranks >= start) & (ranks < end)
            new_rows, new_scores = self._score(
                runs[mask],
                query_weights[mask],
                ranks[mask] - start,
                order[start:end],
                k,
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            start = end
        return rows, scores

    def _score(
        self,
        runs: np.ndarray,
        query_weights: np.ndarray,
        slots: np.ndarray,
        blocks: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores, including ties. ``slots`` maps each run to an index in ``blocks``."""
        lengths = self.run_bounds[runs + 1] - self.run_bounds[runs]
        postings = concat_ranges(self.run_bounds[runs], lengths)
        positions = (
            np.repeat(slots * self.block_size, lengths)
            + self.rows[postings] % self.block_size
        )
        scores = np.bincount(
            positions,
            np.repeat(query_weights, lengths) * self.weights[postings],
            minlength=k,
        )
        top_k = np.flatnonzero((scores > 0) & (scores >= np.partition(scores, -k)[-k]))
        return (
            blocks[top_k // self.block_size] * self.block_size
            + top_k % self.block_size,
            scores[top_k],
        )
