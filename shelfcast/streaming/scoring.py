"""Streaming inference on feature rows with a saved demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import DemandModel
from shelfcast.operators.features import FEATURES
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.streaming.runner import Pace, run_stream

_KEY_SCHEMA = "part_id string, demand_date date"


def score_stream(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    model_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a prediction for each new feature row in a Parquet directory, and return all predictions so far.

    The model is loaded once. The file sink logs committed batches, so output is exactly-once across restarts.
    """
    model = DemandModel.load(spark, model_dir)
    schema = ", ".join(
        [_KEY_SCHEMA, *[f"{name} {data_type}" for name, data_type in FEATURES.items()]]
    )
    features = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(features_dir)
    )
    predictions = model.predict(features).select(*PANEL_KEY, "prediction")
    path = f"{output_dir}/predictions"
    run_stream(
        predictions.writeStream.format("parquet").option("path", path), output_dir, pace
    )
    return spark.read.schema(predictions.schema).parquet(path)
