"""Document frequencies for a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import iter_chunks, sanitize_text
from shelfcast.llm.words import TokenizedTexts

# Maps tokenized texts to the word positions and term IDs of all term occurrences.
TermFinder = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray]]


def compute_document_frequencies(
    docs: DataFrame, find_terms: TermFinder, term_count: int
) -> tuple[np.ndarray, int]:
    """Return the number of rows whose ``text`` contains each term, and the total row count.

    Counts are pre-aggregated per partition, so frequent terms do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last term holds the document count.
        counts = np.zeros(term_count + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for words in map(TokenizedTexts.alphanumeric, iter_chunks(batch.column(0))):
                positions, terms = find_terms(words)
                np.add.at(
                    counts,
                    np.unique(words.owners(positions) * len(counts) + terms)
                    % len(counts),
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text("text")).mapInArrow(
        count_partition, "term long, documents long"
    )
    terms, doc_freqs = partial_counts.groupBy("term").sum("documents").toArrow().columns
    totals = np.zeros(term_count + 1, np.int64)
    totals[terms.to_numpy()] = doc_freqs.to_numpy()
    return totals[:-1], int(totals[-1])
