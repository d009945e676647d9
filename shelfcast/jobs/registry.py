"""Persistent model registry that tracks each site's model versions and current champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import registry_log
from shelfcast.operators.keyed import keep_latest
from shelfcast.operators.registry_log import MODEL_KEY
from shelfcast.settings import Settings
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.tables import read_if_present, read_table

_RUN_KEY = [*MODEL_KEY, "run_id"]
