"""Test drift metrics on known distributions, approximation error bounds, and the monitoring loop."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pytest import approx
from shelfcast.operators.splits import build_complete_features
from shelfcast.plans import monitoring
from shelfcast.settings import DriftSettings
from tests.support import data_dir

DRIFT_SETTINGS = DriftSettings(
    numeric_columns=("same", "shifted", "spiking", "constant", "offset"),
    categorical_columns=(),
)


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 15000, 'reference', 'current') as period",
        "id % 100 as same",
        "if(id % 10 = 0, null, randn(1) + if(id < 15000, 0, 0.5)) as shifted",
        "case id when 19998 then -3e12 when 19999 then 1e12 else rand(2) end as spiking",
        "if(id < 15000, 7, 7.001) as constant",
        "1e9 + randn(3) as offset",
    )


@pytest.mark.parametrize(
    ("exact", "approximate", "key", "column", "tolerance"),
    [
        (monitoring.numeric_drift, monitoring.numeric_drift_approx, 1, "score", 0.02),
        (monitoring.numeric_profile, monitoring.numeric_profile_approx, 2, "p50", 1.0),
    ],
)
def test_approximate_queries_match_exact_within_tolerance(
    spark, exact, approximate, key, column, tolerance
):
    expected, actual = (
        {row[:key]: row[column] for row in query(spark, data_dir("sf0.01")).collect()}
        for query in (exact, approximate)
    )
    assert actual == approx(expected, abs=tolerance)
