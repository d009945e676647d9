from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.operators.splits import Holdout
from shelfcast.plans.inputs import load_holdout
from shelfcast.session import build_session
from tests.support import data_dir

# Query planning and task startup dominate the runtime on small inputs, so these options reduce both.
SMALL_DATA_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.driver.memory": "6g",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SMALL_DATA_OPTIONS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_holdout(spark: SparkSession) -> Holdout:
    return load_holdout(spark, data_dir("sf0.01"))
