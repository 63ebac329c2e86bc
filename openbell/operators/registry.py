"""Build model registry records from run metrics files and query the registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    get,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)
from openbell.functions.arrays import collect_sorted
from openbell.functions.dates import compact_timestamp, interval_since_epoch
from openbell.functions.numeric import to_logged_metric, parse_decimal
from openbell.operators.joins import broadcast_if_small

# Model types saved as files, the placeholder path for all other types, and the default version.
FILE_TYPES = ("joblib", "pkl", "keras", "h5")
NO_MODEL_PATH = "none"
DEFAULT_VERSION = "v1"

RECORD_COLUMNS = (
    "run_id",
    "model_name",
    "symbol",
    "model_version",
    "time_stamp",
    "model_type",
    "metric_names",
    "metric_values",
    "gcs_path",
)

_RUN_COLUMNS = ("run_id", "symbol", "config_name", "finished_at")


def add_model_paths(settings: DataFrame, model_root: str) -> DataFrame:
    """Add `file_name` and `gcs_path` to model settings and fill null versions with the default."""
    version = coalesce("model_version", lit(DEFAULT_VERSION))
    has_file = col("model_type").isin(*FILE_TYPES)
    model_path = format_string(
        "%s/%s/models/%s_%s", lit(model_root), "config_name", "model_name", version
    )
    file_name = format_string("%s%s.%s", "model_name", version, "model_type")
    return settings.withColumns(
        {
            "model_version": version,
            "file_name": when(has_file, file_name),
            "gcs_path": when(has_file, model_path).otherwise(NO_MODEL_PATH),
        }
    )


def build_manifest(runs: DataFrame, settings: DataFrame, model_root: str) -> DataFrame:
    """Return the run display name, model file name and path for each run and configured model."""
    run_name = concat_ws("-", "config_name", compact_timestamp("finished_at"))
    named_runs = runs.select("run_id", "config_name", run_name.alias("run_name"))
    return named_runs.join(
        broadcast_if_small(add_model_paths(settings, model_root)), "config_name"
    )


def explode_metrics(registry: DataFrame) -> DataFrame:
    """Explode the metric arrays into one typed row per registry record and metric."""
    keys = ["run_id", "model_name", "time_stamp"]
    detail_columns = ["symbol", "model_version"]
    exploded = (
        registry.select(*keys, *detail_columns, "metric_names", "metric_values")
        .distinct()
        .select("*", posexplode("metric_names").alias("index", "metric_name"))
    )
    value_text = get("metric_values", col("index"))
    return exploded.select(
        *keys,
        (col("index") + 1).alias("metric_no"),
        *detail_columns,
        "metric_name",
        value_text.alias("value_text"),
        parse_decimal(value_text).alias("metric_value"),
    )


def registered_rms() -> Column:
    """Parse the value of a record's first 'rms' metric."""
    index = (array_position("metric_names", "rms") - 1).cast("int")
    return parse_decimal(get("metric_values", index)).alias("rms")


def get_latest_per_version(registry: DataFrame) -> DataFrame:
    """Return the latest record and its rms for each symbol, model and version."""
    keys = ["symbol", "model_name", "model_version"]
    record = struct("time_stamp", "run_id", "gcs_path", registered_rms())
    return (
        registry.groupBy(*keys)
        .agg(F.max(record).alias("latest"))
        .select(*keys, "latest.*")
    )


def get_latest_per_model(registry: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and model, with `rms_change` and `n_records`."""
    keys = ["symbol", "model_name"]
    detail_columns = (
        "run_id",
        "model_version",
        "time_stamp",
        "gcs_path",
        registered_rms(),
    )
    records = registry.select(*keys, *detail_columns).distinct()
    newest_first = Window.partitionBy(*keys).orderBy(desc("time_stamp"), desc("run_id"))
    # Spark also applies this rank filter before the shuffle, so no task gets a model's full history.
    latest_two = records.withColumn("age", row_number().over(newest_first)).filter(
        "age <= 2"
    )
    rms_change = col("rms") - lead("rms").over(newest_first)
    latest = (
        latest_two.withColumn("rms_change", rms_change).filter("age = 1").drop("age")
    )
    return latest.join(records.groupBy(*keys).agg(count("*").alias("n_records")), keys)


def get_best_per_symbol(registry: DataFrame) -> DataFrame:
    """Return the model version with the lowest rms per symbol, breaking ties by latest record."""
    candidates = get_latest_per_version(registry).filter(col("rms") >= 0)
    sort_key = struct(
        "rms", -interval_since_epoch("time_stamp"), bitwise_not("run_id"), "model_name"
    )
    record = struct("model_name", "model_version", "run_id", "gcs_path", "rms")
    return (
        candidates.groupBy("symbol")
        .agg(min_by(record, sort_key).alias("best"), count("*").alias("n_candidates"))
        .select("symbol", "best.*", "n_candidates")
    )
