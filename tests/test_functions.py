import json
import math

import pytest
from pyspark.sql.functions import col
from openbell.functions.numeric import ceil_fraction, parse_decimal, two_decimals
from tests.helpers import INF, NAN


def apply(spark, column_fn, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"i int, value {data_type}")
    return [row[1] for row in sorted(df.select("i", column_fn(col("value"))).collect())]


def test_split_point_is_exact(spark):
    counts = [0, 1, 9, 10, 11, 20, 10**15 + 1]
    expected = [-(-9 * n // 10) for n in counts]
    assert apply(spark, lambda n: ceil_fraction(n, 0.9), counts, "bigint") == expected


def test_two_decimals_matches_python_formatting(spark):
    numbers = [n / 1000 for n in range(-1005, 30_000, 5)]
    numbers += [-0.0, -0.001, 1e-9, 123456789.125, 1e15]
    assert apply(spark, two_decimals, numbers, "double") == [
        f"{x:.2f}" for x in numbers
    ]
    assert set(apply(spark, two_decimals, [None, NAN, INF, -INF], "double")) == {"nan"}


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid_inputs = ["1", "-1.5", "+2e3", "1E-2", ".5", "5."]
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "nan",
        "Infinity",
        "1e999",
        "١",
        "1_0",
        "e5",
        None,
    ]
    assert apply(spark, parse_decimal, valid_inputs, "string") == [
        float(text) for text in valid_inputs
    ]
    assert set(apply(spark, parse_decimal, invalid_inputs, "string")) == {None}
