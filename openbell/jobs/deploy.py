"""Deploy the saved weights of registered runs as model versions for serving."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from openbell.functions.arrays import finite_elements
from openbell.kernels.lstm import tensor_shapes
from openbell.models import serving
from openbell.models.lstm import UNITS
from openbell.models.weights import per_tensor, within
from openbell.operators.joins import broadcast_if_small
from openbell.operators.registry import registered_rms
from openbell.session import cached
from openbell.sources.files import (
    list_committed_folders,
    make_folder,
    materialize,
    report_rows,
    time_stamp,
    write_once,
)
from openbell.sources.schemas import MODEL_WEIGHTS

log = logging.getLogger(__name__)

_SHAPES = tensor_shapes(UNITS)
_WEIGHT_KEY_COLUMNS = [name for name in MODEL_WEIGHTS.names if name != "weight"]


class Deployment:
    """A directory of deployed weights and a routing table that maps symbols to model versions.

    Weights are append-only, and routes are updated only after their weights are written, so an
    interrupted deployment is safe to retry. Previous routes are retained for rollback.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._weights = f"{root}/weights"
        self._routes = f"{root}/routes"
        make_folder(spark, self._weights)

    def weights(self) -> DataFrame:
        """Return all deployed weights."""
        return self.spark.read.schema(MODEL_WEIGHTS).parquet(self._weights)

    def routes(self) -> DataFrame | None:
        """Return model_version, run_id and rms per symbol, or None before the first deployment."""
        snapshots = list_committed_folders(self.spark, self._routes)
        return self.spark.read.parquet(snapshots[-1]) if snapshots else None

    def add_weights(self, weights: DataFrame) -> None:
        """Append the weights whose keys are not already deployed."""
        with cached(
            weights.join(self.weights(), _WEIGHT_KEY_COLUMNS, "left_anti")
        ) as new_weights:
            if n_new := new_weights.count():
                new_weights.write.mode("append").parquet(self._weights)
            log.info("deployed %d weights", n_new)

    def deploy_best(
        self, registry: DataFrame, saved_weights: DataFrame, report_dir: str
    ) -> None:
        """Deploy each symbol's LSTM with the lowest registered RMSE among runs with valid weights."""
        validation = materialize(validate_saved_weights(saved_weights))
        is_valid = col("n_missing") + col("n_not_finite") == 0
        report_rows(
            validation.filter(~is_valid),
            f"{report_dir}/unsound_runs",
            "unsound networks",
        )
        routes = materialize(
            select_best_lstm_runs(registry, validation.filter(is_valid))
        )
        self.add_weights(
            _to_deployable_weights(saved_weights.join(routes, "run_id", "left_semi"))
        )
        current = self.routes()
        if (
            current is None
            or current.exceptAll(routes).union(routes.exceptAll(current)).count()
        ):
            write_once(
                self.spark, f"{self._routes}/{time_stamp()}", routes.write.parquet
            )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score each request once with its symbol's routed version, ignoring the requested one."""
        routes = broadcast_if_small(self.routes().select("symbol", "model_version"))
        routed = requests.drop("model_version").join(routes, "symbol", "left")
        predictions = serving.predict_with_lstm(
            routed, self.weights(), default_version=None
        )
        status = when(isnull("model_version"), "no_model").otherwise(col("status"))
        return predictions.withColumn("status", status)


def validate_saved_weights(saved_weights: DataFrame) -> DataFrame:
    """Count each run's missing or truncated matrix rows, and its rows with non-finite weights."""
    height = per_tensor({name: height for name, (height, _) in _SHAPES.items()})
    is_present = col("row_no").between(0, height - 1) & (
        size("weights") >= _expected_tensor_width()
    )
    has_non_finite = is_present & (
        size(finite_elements(F.slice("weights", 1, _expected_tensor_width())))
        < _expected_tensor_width()
    )
    flags = is_present.alias("present"), has_non_finite.alias("spoilt")
    n_expected_rows = sum(height for height, _ in _SHAPES.values())
    return (
        saved_weights.select("run_id", "tensor", "row_no", *flags)
        .distinct()
        .groupBy("run_id")
        .agg(
            (n_expected_rows - count_if("present")).alias("n_missing"),
            count_if("spoilt").alias("n_not_finite"),
        )
    )


def select_best_lstm_runs(registry: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """Select each symbol's lowest-RMSE LSTM from `valid_runs`, breaking ties by highest run_id."""
    records = registry.filter(col("model_name") == "lstm").join(
        valid_runs, "run_id", "left_semi"
    )
    candidates = records.select("symbol", "run_id", registered_rms()).filter(
        col("rms") >= 0
    )
    best_run = max_by("run_id", struct(-col("rms"), "run_id")).alias("run_id")
    best = candidates.groupBy("symbol").agg(best_run, F.min("rms").alias("rms"))
    return best.select("symbol", _model_version(), "run_id", "rms")


def _expected_tensor_width() -> Column:
    return per_tensor({name: width for name, (_, width) in _SHAPES.items()})


def _model_version() -> Column:
    return format_string("run-%d", "run_id").alias("model_version")


def _to_deployable_weights(saved_weights: DataFrame) -> DataFrame:
    """Explode saved matrix rows to one row per weight, dropping duplicates and out-of-range cells."""
    deduped = saved_weights.dropDuplicates(["run_id", "tensor", "row_no"])
    cells = posexplode("weights").alias("col_no", "weight")
    exploded = deduped.select(
        lit("lstm").alias("model_name"), _model_version(), "tensor", "row_no", cells
    )
    return exploded.filter(within(_SHAPES))
