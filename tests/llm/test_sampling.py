from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sampling import bounded_sample


@pytest.mark.parametrize("rows", [0, 30, 20_000])
def test_bounded_sample_returns_rows_with_smallest_hashes(spark, rows):
    expected = spark.range(rows).orderBy(F.xxhash64("id")).take(100)
    assert (
        bounded_sample(spark.range(rows, numPartitions=7), 100, "id").collect()
        == expected
    )
