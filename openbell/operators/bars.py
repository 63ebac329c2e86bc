"""Aggregate ticks into daily open, high, low, close and volume (OHLCV) bars.

Each tick is treated as a partial bar and merging is associative, so batch and streaming jobs share
this code, and map-side aggregation reduces a hot symbol to one row per day and task before any
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from openbell.functions.numeric import finite_or_null

TICK_COLUMNS = ("tick_id", "symbol", "tick_time", "price", "quantity")

# Turnover is reported in thousands of currency units.
TURNOVER_UNIT = 1000


def build_partial_bars(ticks: DataFrame) -> DataFrame:
    """Build mergeable bars from deduplicated ticks, dropping those with a null symbol or time."""
    price = finite_or_null("price")
    quantity = coalesce(col("quantity").cast("long"), lit(0))
    trade = when(price.isNotNull(), struct("tick_time", "tick_id", "price"))
    single_tick_bars = ticks.dropna(subset=["symbol", "tick_time"]).select(
        "symbol",
        to_date("tick_time").alias("trade_date"),
        trade.alias("first_trade"),
        trade.alias("last_trade"),
        price.alias("high_price"),
        price.alias("low_price"),
        quantity.alias("volume"),
        coalesce(price * quantity / TURNOVER_UNIT, lit(0.0)).alias("turnover"),
        lit(1).alias("n_ticks"),
    )
    return merge_bars(single_tick_bars)


def merge_bars(bars: DataFrame) -> DataFrame:
    """Combine partial bars into one mergeable bar per symbol and date."""
    return bars.groupBy("symbol", "trade_date").agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "n_ticks")),
    )


def finalize_bars(bars: DataFrame) -> DataFrame:
    """Convert merged bars to rows of the daily price table."""
    return bars.select(
        "symbol",
        "trade_date",
        col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last_trade.price").alias("close_price"),
        "volume",
        "turnover",
        "n_ticks",
    )
