"""Unpivot feature values to long format and count their occurrences."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit

from openbell.functions.numeric import finite_or_null
from openbell.operators.ordering import ChunkBoundaries, sample_chunk_boundaries
from openbell.operators.quality import unpivot_columns
from openbell.operators.series import SeriesSpec

# Treat each feature's distinct values, in ascending order, as a series so series operators apply.
VALUE_ORDER = SeriesSpec(keys=("feature",), time="value", value="count")


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, setting a non-finite `value` to null."""
    return unpivot_columns(df, id_cols, features, "feature").withColumn(
        "value", finite_or_null("value")
    )


def unpivot_finite_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot the features and keep only rows with a finite value."""
    return unpivot_features(df, features, id_cols).filter(isnotnull("value"))


def compute_value_boundaries(
    features: Sequence[str], *dfs: DataFrame
) -> ChunkBoundaries:
    """Sample chunk boundaries that split feature values evenly. Inputs may be raw or cleaned."""
    value_dfs = (unpivot_features(df, features) for df in dfs)
    return sample_chunk_boundaries(
        reduce(DataFrame.unionByName, value_dfs), VALUE_ORDER
    )


def count_expected_and_observed(
    training_df: DataFrame, inference_df: DataFrame
) -> DataFrame:
    """Count each distinct row in the training (`expected`) and inference (`observed`) data."""
    combined_df = training_df.withColumn("trains", lit(True)).unionByName(
        inference_df.withColumn("trains", lit(False))
    )
    return combined_df.groupBy(*training_df.columns).agg(
        count_if("trains").alias("expected"), count_if(~col("trains")).alias("observed")
    )
