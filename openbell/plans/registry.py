"""Model registry queries."""

from pyspark.sql import DataFrame, SparkSession

from openbell.operators import registry
from openbell.plans.inputs import MODEL_ROOT
from openbell.sources.readers import read_table


def model_manifest(
    spark: SparkSession, data_dir: str, model_root: str = MODEL_ROOT
) -> DataFrame:
    """Return the run display name, model file name and path for each run and configured model."""
    runs = read_table(spark, data_dir, "training_runs")
    settings = read_table(spark, data_dir, "model_settings")
    return registry.build_manifest(runs, settings, model_root).select(
        "run_id",
        "model_name",
        "run_name",
        "model_version",
        "model_type",
        "file_name",
        "gcs_path",
    )


def registry_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the registry's parallel string arrays into a typed table with one row per metric."""
    return registry.explode_metrics(read_table(spark, data_dir, "model_registry"))


def registry_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and its change in error for each symbol and model."""
    return registry.get_latest_per_model(read_table(spark, data_dir, "model_registry"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's model version with the lowest registered error for deployment."""
    return registry.get_best_per_symbol(read_table(spark, data_dir, "model_registry"))
