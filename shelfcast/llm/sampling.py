"""Size-bounded sampling for model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return at most ``limit`` rows sorted by a hash of ``key_cols``, independent of input order and partitioning.

    A plain top-k would fetch ``limit`` rows from every partition. To avoid that, rows are prefiltered by a hash
    threshold chosen to retain slightly more than ``limit`` distinct keys in total.
    """
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(df.count(), 1)
    key_hash = F.xxhash64(*key_cols)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )
