"""Queries that fit, save, apply, explain and tune the global models shared by all series.

Artifacts are written to ``output_dir``, or to a temporary directory that exists for the lifetime of the application.
"""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import attribution, tuning
from shelfcast.operators.backtest import repair_quantiles
from shelfcast.operators.boosting import DemandModel
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.operators.quantile_forest import QuantileModel
from shelfcast.operators.splits import Holdout
from shelfcast.plans.inputs import load_holdout
from shelfcast.settings import Settings
from shelfcast.sources.files import write_csv, write_document, write_table
from shelfcast.sources.folders import make_scratch_folder
from shelfcast.streaming.runner import Pace
from shelfcast.streaming.scoring import score_stream

_REPLAY_BATCHES = 3


def _fit_and_save(
    spark: SparkSession, data_dir: str, model_dir: str, settings: Settings
) -> tuple[Holdout, DemandModel]:
    holdout = load_holdout(spark, data_dir, settings)
    model = DemandModel.fit(holdout, settings.trees)
    model.save(spark, model_dir)
    return holdout, model


def global_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit and save the boosted-tree model, and predict the test rows."""
    holdout, model = _fit_and_save(
        spark, data_dir, f"{output_dir or make_scratch_folder(spark)}/model", settings
    )
    return model.predict_test(holdout).select(
        *PANEL_KEY, "quantity_demand", "prediction"
    )


def quantile_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit and save the quantile model, and predict the 10th, 50th and 90th demand percentiles for the test rows."""
    holdout = load_holdout(spark, data_dir, settings)
    model = QuantileModel.fit(holdout, settings.quantiles)
    model.save(spark, f"{output_dir or make_scratch_folder(spark)}/quantile_model")
    predictions = repair_quantiles(
        model.predict(model.inputs.attach(holdout).test_rows())
    )
    return predictions.select(
        *PANEL_KEY, "quantity_demand", "q10", "q50", "q90", "raw_lower", "raw_upper"
    )


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score all complete rows with both the reloaded model and the original in-memory model."""
    model_dir = f"{output_dir or make_scratch_folder(spark)}/model"
    holdout, fitted_model = _fit_and_save(spark, data_dir, model_dir, settings)
    loaded_model = DemandModel.load(spark, model_dir)
    seen_parts = loaded_model.inputs.levels["part_id"].select(
        "part_id", F.lit(True).alias("seen")
    )
    features_df = loaded_model.inputs.attach(fitted_model.inputs.attach(holdout)).rows()
    return (
        loaded_model.predict(fitted_model.predict(features_df, "fitted_prediction"))
        .join(seen_parts, "part_id", "left")
        .selectExpr(
            *PANEL_KEY,
            "side",
            "seen is null as unseen_part",
            "prediction",
            "fitted_prediction",
        )
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replay the test rows as a stream through a saved model, and return streaming and batch predictions."""
    output_dir = output_dir or make_scratch_folder(spark)
    holdout, model = _fit_and_save(spark, data_dir, f"{output_dir}/model", settings)
    replay_dir = make_scratch_folder(spark)
    test_df = holdout.test_rows()
    rows_per_batch = math.ceil(holdout.test.row_count / _REPLAY_BATCHES)
    test_df.write.option("maxRecordsPerFile", rows_per_batch).parquet(
        f"{replay_dir}/features"
    )
    staged_df = spark.read.schema(test_df.schema).parquet(f"{replay_dir}/features")
    trigger_settings = Pace(
        files_per_batch=math.ceil(len(staged_df.inputFiles()) / _REPLAY_BATCHES)
    )
    stream_predictions = score_stream(
        spark,
        f"{replay_dir}/features",
        replay_dir,
        f"{output_dir}/model",
        trigger_settings,
    )
    batch_predictions = model.predict(staged_df, "batch_prediction").select(
        *PANEL_KEY, "batch_prediction"
    )
    return stream_predictions.join(batch_predictions, list(PANEL_KEY), "left")


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute Shapley values for the tree model's test predictions, and write the mean absolute value per feature."""
    output_dir = output_dir or make_scratch_folder(spark)
    holdout = load_holdout(spark, data_dir, settings)
    model = DemandModel.fit(holdout, settings.trees)
    encoded_holdout = model.inputs.attach(holdout)
    shapley_df = attribution.compute_shapley_values(
        model, encoded_holdout.train_rows(), encoded_holdout.test_rows()
    )
    saved_df = write_table(shapley_df, f"{output_dir}/shapley_values")
    write_csv(
        attribution.feature_importance(saved_df), f"{output_dir}/feature_importance"
    )
    return saved_df


def tune_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune tree hyperparameters, validating on the end of the training period. Write the trials and best settings."""
    output_dir = output_dir or make_scratch_folder(spark)
    search = tuning.tune_trees(
        load_holdout(spark, data_dir, settings), settings.trees, settings.tuning
    )
    write_document(spark, asdict(search.best.settings), f"{output_dir}/best_settings")
    write_document(spark, search.record(), f"{output_dir}/tuning_record")
    row_counts = {
        name: F.lit(getattr(search, name)).cast("bigint")
        for name in ("fit_rows", "valid_rows")
    }
    trials = search.table(spark).filter("completed").drop("completed")
    return write_table(trials.withColumns(row_counts), f"{output_dir}/trials")
