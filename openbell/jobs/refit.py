"""Refit selected (symbol, model) pairs for retraining or forecasting."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from openbell.functions.numeric import root_mean_square, integer_divide
from openbell.models import arima, lstm, moving_average
from openbell.models.windows import LAGS, select_model_input, get_scaling_params
from openbell.operators.preparation import prepare_series
from openbell.operators.registry import NO_MODEL_PATH
from openbell.session import cached, run_concurrently
from openbell.sources.catalog import CatalogTable
from openbell.sources.files import report_rows, write_artifact
from openbell.sources.schemas import DAILY_OPENS

_MODEL_KEYS = ["symbol", "model_name"]


def retrain(
    prices: DataFrame, flagged: DataFrame, registry: CatalogTable, out_dir: str
) -> DataFrame:
    """Retrain flagged models, register them as a new run, and return their validation forecasts.

    Args:
        prices: Raw daily prices. Only rows for flagged symbols are prepared.
        flagged: The `symbol` and `model_name` of each version whose live error is too high.
    """
    flagged = report_rows(flagged, f"{out_dir}/flagged", "flagged model versions")
    selected_models = flagged.select(*_MODEL_KEYS).distinct()
    series = prepare_series(prices, DAILY_OPENS, among=selected_models)
    with cached(select_model_input(series, DAILY_OPENS)) as model_input:
        ma_forecasts = moving_average.forecast(model_input, DAILY_OPENS).drop("step")
        baselines = ma_forecasts.withColumnRenamed("prediction", "baseline").join(
            selected_models, "symbol"
        )
        predictions = _fit_and_forecast(model_input, selected_models, out_dir)
        joined = baselines.join(predictions, [*_MODEL_KEYS, "trade_date"], "left")
        forecasts = write_artifact(
            _apply_moving_average(joined), f"{out_dir}/forecasts"
        )

    rmse = root_mean_square(col("prediction") - col("actual"))
    metrics = forecasts.groupBy(*_MODEL_KEYS).agg(rmse.alias("rms"))
    skipped_models = selected_models.join(metrics, _MODEL_KEYS, "left_anti")
    report_rows(
        skipped_models, f"{out_dir}/too_short", "flagged models with too few prices"
    )
    run_id = (registry.read().agg(F.max("run_id")).first()[0] or 0) + 1
    registry.append(_to_registry_records(metrics, run_id, out_dir))
    return forecasts


def forecast_next(
    series: DataFrame, selected_models: DataFrame, out_dir: str
) -> DataFrame:
    """Fit each symbol's selected model on its full series and write a one-step-ahead forecast.

    Returns `selected_models` plus `last_date` and `prediction`, for series longer than LAGS.
    """
    eligible = select_model_input(series, DAILY_OPENS).filter(col("n") > LAGS)
    with cached(selected_models), cached(
        eligible.join(selected_models, "symbol", "left_semi")
    ) as model_input:
        ma_window = model_input.filter(
            col("pos") > col("n") - integer_divide(col("n"), 10)
        )
        baselines = ma_window.groupBy("symbol").agg(
            F.max("trade_date").alias("last_date"), avg("open_price").alias("baseline")
        )
        predictions = _fit_and_forecast(
            add_forecast_placeholder(model_input), selected_models, out_dir
        ).drop("trade_date")
        joined = selected_models.join(baselines, "symbol").join(
            predictions, _MODEL_KEYS, "left"
        )
        return write_artifact(
            _apply_moving_average(joined).drop("baseline"), f"{out_dir}/forecasts"
        )


def add_forecast_placeholder(series: DataFrame) -> DataFrame:
    """Mark all rows as training data and append a placeholder validation row for the next step."""
    steps = sequence(lit(0), (col("pos") == col("n")).cast("int"))
    extended = series.withColumn("_ahead", explode(steps)).withColumns(
        {
            "trade_date": date_add("trade_date", "_ahead"),
            "pos": col("pos") + col("_ahead"),
            "n_train": col("n"),
            "n": col("n") + 1,
        }
    )
    return extended.drop("_ahead")


def _fit_and_forecast(
    series: DataFrame, selected_models: DataFrame, out_dir: str
) -> DataFrame:
    """Fit and save ARIMA and LSTM models for their selected symbols, and return the predictions."""
    spark, spec = series.sparkSession, DAILY_OPENS

    def get_model_series(model_name: str) -> DataFrame:
        return series.join(
            selected_models.filter(col("model_name") == model_name),
            "symbol",
            "left_semi",
        )

    def run_arima() -> DataFrame:
        model_series = get_model_series("arima")
        models = write_artifact(
            arima.fit(model_series, spec), f"{out_dir}/models/arima"
        )
        return arima.forecast(models, model_series, spec).withColumn(
            "model_name", lit("arima")
        )

    def run_lstm() -> DataFrame:
        model_series = get_model_series("lstm")
        model = lstm.fit(model_series, spec)
        model.save(spark, f"{out_dir}/models/lstm")
        get_scaling_params(model_series, spec).write.parquet(
            f"{out_dir}/models/lstm/scaling"
        )
        return model.forecast(model_series, spec).withColumn("model_name", lit("lstm"))

    forecasts = run_concurrently(spark, run_arima, run_lstm)
    return DataFrame.union(
        *(df.select(*_MODEL_KEYS, "trade_date", "prediction") for df in forecasts)
    )


def _apply_moving_average(df: DataFrame) -> DataFrame:
    """Use `baseline` for moving-average models (no fit needed); drop rows with no prediction."""
    prediction = coalesce(
        when(col("model_name") == "ma", col("baseline")), "prediction"
    )
    return df.withColumn("prediction", prediction).filter(isnotnull("prediction"))


def _to_registry_records(metrics: DataFrame, run_id: int, out_dir: str) -> DataFrame:
    has_artifact = col("model_name") != "ma"
    model_path = concat(lit(f"{out_dir}/models/"), "model_name")
    return metrics.withColumns(
        {
            "run_id": lit(run_id),
            "model_version": lit(f"run-{run_id}"),
            "time_stamp": lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast(
                "timestamp_ntz"
            ),
            "metric_names": lit(["rms"]),
            "metric_values": array(col("rms").cast("string")),
            "model_type": when(has_artifact, "parquet"),
            "gcs_path": when(has_artifact, model_path).otherwise(NO_MODEL_PATH),
        }
    )
