"""Batch inference with deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from openbell.models import serving
from openbell.plans.inputs import daily_series
from openbell.sources.files import (
    new_load_folder,
    resolve_output_folder,
    report_rows,
    write_artifact,
)
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS


def batch_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score pending requests with the deployed LSTMs and write responses and rejected requests."""
    load_dir = new_load_folder(resolve_output_folder(spark, out_dir, "inference"))
    requests = read_table(spark, data_dir, "scoring_requests")
    scored = serving.predict_with_lstm(
        requests, read_table(spark, data_dir, "model_weights")
    )
    responses = write_artifact(scored, f"{load_dir}/answers")
    rejected = responses.filter(col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    report_rows(rejected.drop("prediction"), f"{load_dir}/refused", "refused requests")
    return responses


def score_next_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's next opening price with every deployed linear model."""
    weights = read_table(spark, data_dir, "model_weights")
    scored = serving.score_latest(daily_series(spark, data_dir), DAILY_OPENS, weights)
    return scored.withColumnsRenamed(
        {"last_time": "last_date", "last_value": "last_open"}
    )
