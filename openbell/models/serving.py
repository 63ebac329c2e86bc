"""Score prediction requests with deployed models loaded from their stored weights."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from openbell.functions.arrays import (
    collect_sorted,
    dot_product,
    imputed_tail,
    finite_elements,
)
from openbell.functions.numeric import is_finite, min_max_scale, inverse_min_max_scale
from openbell.kernels.lstm import tensor_shapes
from openbell.models import lstm
from openbell.models.weights import place_in_vector, within
from openbell.models.windows import LAGS
from openbell.operators.features import scaled_value
from openbell.operators.joins import broadcast_if_small
from openbell.operators.preparation import tail_rows
from openbell.operators.registry import DEFAULT_VERSION
from openbell.operators.series import SeriesSpec

REQUEST_COLUMNS = ("request_id", "model_version", "recent_opens")
REQUESTS_PER_GROUP = 2000

_VERSIONS_PER_BUNDLE = 100
_OUTPUT_SCHEMA = (
    "request_id long, model_version string, lo double, hi double, "
    "deployed boolean, usable boolean, output double"
)


def assemble_linear_models(weights: DataFrame) -> DataFrame:
    """Return one row per deployed linear model version, with its `kernel` array and `bias`."""
    in_bounds = within({"kernel": (LAGS, 1), "bias": (1, 1)})
    weight_index = when(col("tensor") == "bias", LAGS).otherwise(col("row_no"))
    weight_map = map_from_entries(
        collect_set(when(in_bounds, struct(weight_index, "weight")))
    )
    models = (
        _filter_by_model_name(weights, "linear")
        .groupBy("model_version")
        .agg(weight_map.alias("weights"))
    )

    def get_weight(index: Column) -> Column:
        return coalesce(try_element_at("weights", index), lit(0.0))

    kernel = transform(sequence(lit(0), lit(LAGS - 1)), get_weight)
    bias = get_weight(lit(LAGS))
    return models.select("model_version", kernel.alias("kernel"), bias.alias("bias"))


def score_latest(series: DataFrame, spec: SeriesSpec, weights: DataFrame) -> DataFrame:
    """Forecast each prepared series' next value with every deployed linear model version."""
    models = assemble_linear_models(weights)
    latest_windows = (
        tail_rows(series.where(col("n") >= LAGS), LAGS)
        .groupBy(*spec.keys, "lo", "hi")
        .agg(
            F.max(spec.time).alias("last_time"),
            max_by(spec.value, "pos").alias("last_value"),
            collect_sorted(scaled_value(spec), "pos").alias("features"),
        )
    )
    n_buckets = 1 + models.count() // _VERSIONS_PER_BUNDLE
    bucketed_models = models.withColumn(
        "bundle", pmod(F.hash("model_version"), n_buckets)
    )
    replicated_windows = latest_windows.withColumn(
        "bundle", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    joined = replicated_windows.join(broadcast_if_small(bucketed_models), "bundle")
    prediction = inverse_min_max_scale(_linear_output(), col("lo"), col("hi")).alias(
        "prediction"
    )
    return joined.select(
        *spec.keys, "model_version", "last_time", "last_value", prediction
    )


def predict_with_linear(requests: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each request row, replacing `recent_opens` with `status` and `prediction`."""
    models = broadcast_if_small(assemble_linear_models(weights))
    joined = _preprocess_requests(requests, DEFAULT_VERSION).join(
        models, "model_version", "left"
    )
    responses = _build_responses(
        joined, isnotnull("bias"), isnotnull("features"), _linear_output()
    )
    return responses.drop("features", "kernel", "bias")


def predict_with_lstm(
    requests: DataFrame,
    weights: DataFrame,
    default_version: str | None = DEFAULT_VERSION,
    requests_per_group: int = REQUESTS_PER_GROUP,
) -> DataFrame:
    """Deduplicate requests and score each with its requested LSTM version.

    Each version's requests are hashed into groups of about `requests_per_group`, and each group is
    cogrouped with one copy of that version's weights. Weights are neither collected nor broadcast,
    and only requested versions are loaded, so the plan is the same for two versions as for one
    per symbol.
    """
    inputs = requests.select(*REQUEST_COLUMNS)
    # Join on a hash of the version, so requests with a null version are also split into groups.
    version_hash = xxhash64(coalesce("model_version", lit(default_version))).alias(
        "lane"
    )
    group_counts = inputs.groupBy(version_hash).agg(
        ceil(count("*") / requests_per_group).alias("n_groups")
    )
    group_counts = broadcast_if_small(group_counts)
    group_id = pmod(xxhash64("request_id"), col("n_groups")).alias("group")
    salted_requests = (
        _preprocess_requests(inputs.dropDuplicates(["request_id"]), default_version)
        .select("*", version_hash)
        .join(group_counts, "lane")
        .select("request_id", "model_version", "lo", "hi", "features", group_id)
    )

    shapes = tensor_shapes(lstm.UNITS)
    n_weights = sum(height * width for height, width in shapes.values())
    weight_entry = when(
        within(shapes), struct(place_in_vector(shapes).alias("place"), "weight")
    )
    all_group_ids = explode(sequence(lit(0), col("n_groups") - 1))
    replicated_weights = (
        _filter_by_model_name(weights, "lstm")
        .select("*", version_hash)
        .join(group_counts, "lane")
        .groupBy("model_version", "n_groups")
        .agg(collect_list(weight_entry).alias("cells"))
        .select(
            "model_version", all_group_ids.alias("group"), "cells.place", "cells.weight"
        )
    )

    def score_group(
        requests_pdf: pd.DataFrame, weights_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        is_valid = requests_pdf["features"].notna()
        output = np.zeros(len(requests_pdf))
        for indices, values in zip(weights_pdf["place"], weights_pdf["weight"]):
            weight_vector = np.zeros(n_weights)
            weight_vector[indices] = values
            output[is_valid] = lstm.predict(
                weight_vector, lstm.UNITS, requests_pdf["features"][is_valid]
            )
        scored_pdf = requests_pdf.assign(
            deployed=not weights_pdf.empty, usable=is_valid, output=output
        )
        return scored_pdf.drop(columns=["features", "group"])

    keys = ("model_version", "group")
    outputs = salted_requests.groupBy(*keys).cogroup(replicated_weights.groupBy(*keys))
    outputs = outputs.applyInPandas(score_group, _OUTPUT_SCHEMA)
    responses = _build_responses(outputs, col("deployed"), col("usable"), col("output"))
    return responses.drop("deployed", "usable", "output")


def _filter_by_model_name(weights: DataFrame, model_name: str) -> DataFrame:
    return weights.where(col("model_name") == model_name)


def _preprocess_requests(requests: DataFrame, default_version: str | None) -> DataFrame:
    """Add min-max scaled `features` (null for invalid input) and the bounds `lo` and `hi`."""
    opens = col("recent_opens")
    is_valid = (size(opens) >= LAGS) & exists(opens, is_finite)
    with_bounds = requests.select(
        *requests.drop("model_version", "recent_opens").columns,
        coalesce("model_version", lit(default_version)).alias("model_version"),
        array_min(finite_elements(opens)).alias("lo"),
        array_max(finite_elements(opens)).alias("hi"),
        when(is_valid, imputed_tail(opens, LAGS)).alias("features"),
    )
    scaled = transform("features", lambda x: min_max_scale(x, col("lo"), col("hi")))
    return with_bounds.withColumn("features", scaled)


def _build_responses(
    requests: DataFrame, is_deployed: Column, is_valid: Column, output: Column
) -> DataFrame:
    status = (
        when(~is_deployed, "unknown_model").when(~is_valid, "bad_input").otherwise("ok")
    )
    prediction = when(
        status == "ok", inverse_min_max_scale(output, col("lo"), col("hi"))
    )
    responses = requests.withColumns({"status": status, "prediction": prediction})
    return responses.drop("lo", "hi")


def _linear_output() -> Column:
    return col("bias") + dot_product(col("kernel"), col("features"))
