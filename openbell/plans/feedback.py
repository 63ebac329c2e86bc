"""Deployment, forecasting and retraining driven by the registry and monitoring results.

Each invocation writes its reports, models and results to its own directory under `loads/`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from openbell.jobs import refit
from openbell.jobs.deploy import Deployment
from openbell.operators.predictions import MODELS
from openbell.operators.registry import get_best_per_symbol
from openbell.plans.inputs import daily_series, open_registry
from openbell.plans.monitoring import retraining_candidates
from openbell.sources.files import (
    new_load_folder,
    resolve_output_folder,
    write_artifact,
)
from openbell.sources.readers import read_table


def deploy_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deploy each symbol's best registered LSTM and use it to score pending requests."""
    folder = resolve_output_folder(spark, out_dir, "deployment")
    deployment = Deployment(spark, folder)
    load_dir = new_load_folder(folder)
    deployment.add_weights(read_table(spark, data_dir, "model_weights"))
    registry = read_table(spark, data_dir, "model_registry")
    deployment.deploy_best(
        registry, read_table(spark, data_dir, "saved_weights"), load_dir
    )
    responses = deployment.answer(read_table(spark, data_dir, "scoring_requests"))
    return write_artifact(responses, f"{load_dir}/answers")


def forecast_with_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each symbol's best registered model on its full history and forecast the next price."""
    registry = read_table(spark, data_dir, "model_registry")
    supported_models = registry.filter(col("model_name").isin(*MODELS))
    best_models = get_best_per_symbol(supported_models).select(
        "symbol", "model_name", "run_id"
    )
    load_dir = new_load_folder(resolve_output_folder(spark, out_dir, "next_prices"))
    return refit.forecast_next(daily_series(spark, data_dir), best_models, load_dir)


def retrain_flagged_symbols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Retrain and register the models whose live error exceeds their registered error."""
    folder = resolve_output_folder(spark, out_dir, "retraining")
    registry = open_registry(spark, folder, target)
    registry.start_from(read_table(spark, data_dir, "model_registry"))
    candidates = retraining_candidates(spark, data_dir)
    flagged = candidates.filter(col("retrain") & col("model_name").isin(*MODELS)).drop(
        "retrain"
    )
    prices = read_table(spark, data_dir, "daily_prices")
    return refit.retrain(prices, flagged, registry, new_load_folder(folder))
