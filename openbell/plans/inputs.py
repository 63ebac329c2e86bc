"""Shared helpers for reading the standard input tables and opening target tables."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.publish import FinishedRuns, prediction_table, registry_table
from openbell.operators.preparation import current_rows, prepare_series
from openbell.sources.catalog import CatalogTable
from openbell.sources.files import qualify_path
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS, TICK_PRICES

# Base URI for model paths in the standard registry.
MODEL_ROOT = "gs://models.example"


def read_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest price record for each symbol and date, without the venue column."""
    return current_rows(
        read_table(spark, data_dir, "daily_prices").drop("venue"), DAILY_OPENS
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each symbol's opening prices as a prepared series."""
    return prepare_series(read_table(spark, data_dir, "daily_prices"), DAILY_OPENS)


def read_tick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each symbol's tick prices as a prepared series."""
    return prepare_series(read_table(spark, data_dir, "price_ticks"), TICK_PRICES)


def read_finished_runs(spark: SparkSession, data_dir: str) -> FinishedRuns:
    """Read the finished runs pending comparison, registration and storage."""
    tables = ("training_runs", "run_actuals", "run_forecasts")
    return FinishedRuns(*(read_table(spark, data_dir, table) for table in tables))


def default_table_name(spark: SparkSession, folder: str, table: str) -> str:
    """Derive a default target table name from the folder path, stable across invocations."""
    digest = sha256(qualify_path(spark, folder).encode()).hexdigest()
    return f"spark_catalog.openbell_{digest[:12]}.{table}"


def open_registry(spark: SparkSession, folder: str, name: str | None) -> CatalogTable:
    """Open a plan's target registry table."""
    return registry_table(
        spark, name or default_table_name(spark, folder, "model_registry"), folder
    )


def open_predictions(
    spark: SparkSession, folder: str, name: str | None
) -> CatalogTable:
    """Open a plan's target prediction table."""
    return prediction_table(
        spark, name or default_table_name(spark, folder, "predictions"), folder
    )
