"""Point-in-time audit of request features against the price table.

Each price record has a validity interval: from when it becomes visible to requests until it is
corrected, or until uncorrected records for later dates supersede all of its values. Most intervals
last one day, so requests use an equi-join on symbol and day instead of joining to the symbol's
full history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    to_date,
    when,
)

from openbell.functions.numeric import finite_or_null, total
from openbell.operators.preparation import has_keys_and_time, get_latest_rows
from openbell.sources.schemas import DAILY_OPENS

# Maps each audited feature to the column holding its as-of value from the price table.
AS_OF_COLUMNS = {
    "open_price": "known_open",
    "close_price": "known_close",
    "volume": "known_volume",
}

_KEY_COLUMNS = list(DAILY_OPENS.place)
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def audit_features(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the as-of feature values and mismatch count for each distinct request.

    A record is visible if it was loaded by the request time and its trade date precedes the
    request date. For each date, the visible record with the highest `row_id` is used. Each feature
    takes its latest finite value among those records.
    """
    request_date = to_date("request_time")
    min_date, max_date = requests.agg(F.min(request_date), F.max(request_date)).first()
    cutoff = lit(max_date and max_date + timedelta(days=1)).cast("timestamp_ntz")
    start_date = greatest(to_date("since"), lit(min_date))
    end_date = to_date("until")
    intervals = _build_validity_intervals(prices, cutoff).filter(
        (col("since") < col("until")) & (start_date <= end_date)
    )
    daily_intervals = intervals.withColumn(
        "day", explode(sequence(start_date, end_date))
    )

    in_interval = (col("request_time") >= col("since")) & (
        col("request_time") < col("until")
    )
    keys_match = (requests["symbol"] == daily_intervals["symbol"]) & (
        request_date == col("day")
    )
    latest_values = (
        max_by(as_of_col, when(isnotnull(as_of_col), col("trade_date"))).alias(
            as_of_col
        )
        for as_of_col in AS_OF_COLUMNS.values()
    )
    as_of_features = (
        requests.join(daily_intervals, keys_match & in_interval, "left")
        .groupBy("request_id", *AS_OF_COLUMNS)
        .agg(F.max("trade_date").alias("feature_date"), *latest_values)
    )
    mismatch_flags = [
        finite_or_null(feature) != col(as_of_col)
        for feature, as_of_col in AS_OF_COLUMNS.items()
    ]
    return as_of_features.withColumns(
        {
            "n_compared": total(
                flag.isNotNull().cast("int") for flag in mismatch_flags
            ),
            "n_differing": total(
                flag.eqNullSafe(True).cast("int") for flag in mismatch_flags
            ),
        }
    ).drop(*AS_OF_COLUMNS)


def _build_validity_intervals(prices: DataFrame, cutoff: Column) -> DataFrame:
    """Return each price record's finite values and its validity interval [`since`, `until`)."""
    valid_from = greatest("loaded_at", date_add("trade_date", 1).cast("timestamp_ntz"))
    values = (
        finite_or_null(feature).alias(as_of_col)
        for feature, as_of_col in AS_OF_COLUMNS.items()
    )
    keyed_prices = prices.filter(has_keys_and_time(DAILY_OPENS))
    records = keyed_prices.select(
        *_KEY_COLUMNS, "row_id", valid_from.alias("since"), *values
    )
    later_versions = (
        Window.partitionBy(*_KEY_COLUMNS)
        .orderBy(desc("row_id"))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    versions = get_latest_rows(records, [*_KEY_COLUMNS, "since"], "row_id").withColumn(
        "corrected", F.min("since").over(later_versions)
    )

    # There is one uncorrected record per date, so the number of dates bounds this window's size.
    later_dates = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    value_cols = ["trade_date", *AS_OF_COLUMNS.values()]
    superseded_at = (
        least(F.min(when(isnotnull(name), col("since"))).over(later_dates), cutoff)
        for name in value_cols
    )
    expiries = versions.filter(isnull("corrected")).select(
        *_KEY_COLUMNS, array(*superseded_at).alias("ends")
    )
    value_expiries = (
        when(isnotnull(name), col("ends")[i]) for i, name in enumerate(value_cols)
    )
    valid_to = least("corrected", greatest(*value_expiries)).alias("until")
    return versions.join(expiries, _KEY_COLUMNS).select(
        "symbol", *value_cols, "since", valid_to
    )
