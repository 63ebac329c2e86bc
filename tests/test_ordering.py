"""Tests that splitting series into chunks and blocks preserves results and mitigates data skew."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from openbell import SeriesSpec
from openbell.models import autoregression
from openbell.models.windows import build_lag_windows
from openbell.operators.features import label_next_direction
from openbell.operators.joins import salted_join
from openbell.operators.ordering import (
    CHUNK,
    sample_chunk_boundaries,
    add_series_aggregates,
    overall,
    pack_segments,
    so_far,
    assign_chunks,
)
from openbell.operators.preparation import prepare_series, tail_rows
from openbell.sources.readers import read_table
from tests.helpers import assert_same_rows, plan_text


def add_all_aggregates(series_df, spec):
    sparse_price = when(col("pos") % 37 == 5, col("price"))
    agg_names = ("sum", "min", "max", "first", "last")
    aggregates = {
        f"{f.__name__}_{name}": f(name, sparse_price)
        for name in agg_names
        for f in (so_far, overall)
    }
    return add_series_aggregates(series_df, spec, **aggregates)


def fit_and_forecast_autoregression(series_df, spec):
    return autoregression.forecast(autoregression.fit(series_df, spec), series_df, spec)


def test_prepare_series_rejects_reserved_column_names(spark):
    with pytest.raises(ValueError, match="rename the columns"):
        prepare_series(
            spark.range(3).withColumn("Hi", lit(1)), SeriesSpec((), "id", "Hi")
        )


def test_chunks_are_balanced_under_key_and_time_skew(spark):
    is_hot_key = col("id") % 3 > 0
    df = spark.range(90_000).select(
        when(is_hot_key, 0).otherwise(col("id") % 1000).alias("key"),
        when(is_hot_key, 5).otherwise(col("id")).alias("time"),
        "id",
    )
    chunked_df = assign_chunks(df, SeriesSpec(("key",), "time", "id", tiebreak=("id",)))
    assert chunked_df.groupBy(CHUNK).count().agg(F.max("count")).first()[0] < 9000


def test_chunk_boundary_search_can_be_planned_at_max_depth(spark):
    df = spark.range(1000)
    spec = SeriesSpec((), "id", "id")
    boundaries = replace(sample_chunk_boundaries(df, spec), count=2**20 - 1)
    totals_df = add_series_aggregates(
        assign_chunks(df, spec, boundaries), spec, total=so_far("sum", col("id"))
    )
    assert_same_rows(
        totals_df.drop(CHUNK).collect(), ((i, i * (i + 1) // 2) for i in range(1000))
    )


def test_each_sliding_window_is_in_exactly_one_segment(spark):
    spec = SeriesSpec((), "id", "x", block_rows=5)
    series_df = prepare_series(spark.range(1, 101).withColumn("x", col("id")), spec)
    segments = pack_segments(series_df, spec, col("x"), overlap=13).collect()
    assert all(
        row["values"][0] == row.start and len(row["values"]) <= 23 for row in segments
    )
    assert sorted(x for row in segments for x in row["values"][13:]) == list(
        range(14, 101)
    )
    assert sorted(row.x for row in tail_rows(series_df, 3).collect()) == [98, 99, 100]


@pytest.mark.parametrize("by_id", [False, True])
def test_salted_join_matches_plain_join_and_salts_hot_key(spark, by_id):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    facts_df = spark.range(0, 2000, 1, 8).withColumn("key", join_key)
    lookup_df = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("value")
    )
    salt_source = col("id") if by_id else None
    joined_df = salted_join(
        facts_df, lookup_df, ["key"], spread_by=salt_source, rows_per_task=100
    )
    assert_same_rows(joined_df.collect(), facts_df.join(lookup_df, "key").collect())
    assert "_salt" in plan_text(joined_df)
