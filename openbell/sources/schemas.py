"""Table schema definitions and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, isnull, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from openbell.functions.dates import to_utc_ntz
from openbell.operators.series import SeriesSpec, require_columns

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()

# (actual, expected) type pairs that can be cast losslessly.
_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


def build_schema(
    required: dict[str, DataType], optional: dict[str, DataType]
) -> StructType:
    """Build a schema of non-nullable `required` columns followed by nullable `optional` ones."""
    fields = {**required, **optional}
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in fields.items()]
    )


DAILY_PRICES = build_schema(
    dict(row_id=BIGINT, loaded_at=TIMESTAMP),
    dict(
        symbol=TEXT,
        trade_date=DATE,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        volume=BIGINT,
        turnover=DOUBLE,
        venue=TEXT,
    ),
)
PRICE_TICKS = build_schema(
    dict(tick_id=BIGINT, received_at=TIMESTAMP),
    dict(symbol=TEXT, tick_time=TIMESTAMP, price=DOUBLE, quantity=INT, venue=TEXT),
)
INFERENCE_LOG = build_schema(
    dict(
        request_id=BIGINT,
        request_time=TIMESTAMP,
        logged_at=TIMESTAMP,
        model_name=TEXT,
        model_version=TEXT,
    ),
    dict(
        symbol=TEXT,
        open_price=DOUBLE,
        close_price=DOUBLE,
        volume=BIGINT,
        venue=TEXT,
        target_date=DATE,
        prediction=DOUBLE,
        error_text=TEXT,
    ),
)
SCORING_REQUESTS = build_schema(
    dict(request_id=BIGINT, request_time=TIMESTAMP),
    dict(symbol=TEXT, model_version=TEXT, recent_opens=ArrayType(DOUBLE)),
)
TRAINING_RUNS = build_schema(
    dict(run_id=BIGINT, symbol=TEXT, config_name=TEXT, finished_at=TIMESTAMP),
    dict(metrics_json=TEXT),
)
RUN_ACTUALS = build_schema(
    dict(run_id=BIGINT, pos=INT), dict(trade_date=DATE, open_price=DOUBLE)
)
RUN_FORECASTS = build_schema(
    dict(run_id=BIGINT, model_name=TEXT, pos=INT), dict(prediction=DOUBLE)
)
STORED_PREDICTIONS = build_schema(
    dict(run_id=BIGINT, symbol=TEXT, trade_date=DATE),
    dict(
        open_price=DOUBLE,
        ma_prediction=DOUBLE,
        arima_prediction=DOUBLE,
        lstm_prediction=DOUBLE,
    ),
)
MODEL_REGISTRY = build_schema(
    dict(
        run_id=BIGINT,
        symbol=TEXT,
        model_name=TEXT,
        model_version=TEXT,
        time_stamp=TIMESTAMP,
        metric_names=ArrayType(TEXT, containsNull=False),
        metric_values=ArrayType(TEXT, containsNull=False),
    ),
    dict(model_type=TEXT, gcs_path=TEXT),
)
MODEL_SETTINGS = build_schema(
    dict(config_name=TEXT, model_name=TEXT), dict(model_version=TEXT, model_type=TEXT)
)
MODEL_WEIGHTS = build_schema(
    dict(
        model_name=TEXT,
        model_version=TEXT,
        tensor=TEXT,
        row_no=INT,
        col_no=INT,
        weight=DOUBLE,
    ),
    {},
)
SAVED_WEIGHTS = build_schema(
    dict(run_id=BIGINT, tensor=TEXT, row_no=INT, weights=ArrayType(DOUBLE)), {}
)
ALERT_RULES = build_schema(
    dict(rule_id=BIGINT, metric=TEXT, severity=TEXT),
    dict(feature=TEXT, threshold=DOUBLE),
)

TABLES = {
    "daily_prices": DAILY_PRICES,
    "price_ticks": PRICE_TICKS,
    "inference_log": INFERENCE_LOG,
    "scoring_requests": SCORING_REQUESTS,
    "training_runs": TRAINING_RUNS,
    "run_actuals": RUN_ACTUALS,
    "run_forecasts": RUN_FORECASTS,
    "stored_predictions": STORED_PREDICTIONS,
    "model_registry": MODEL_REGISTRY,
    "model_settings": MODEL_SETTINGS,
    "model_weights": MODEL_WEIGHTS,
    "saved_weights": SAVED_WEIGHTS,
    "alert_rules": ALERT_RULES,
}

NUMERIC_PRICE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
)

# Bounded because a symbol has one value per date, regardless of how many row versions arrive.
DAILY_OPENS = SeriesSpec(
    ("symbol",), "trade_date", "open_price", version="row_id", bounded=True
)
TICK_PRICES = SeriesSpec(("symbol",), "tick_time", "price", tiebreak=("tick_id",))


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the schema's columns; fail on missing or incompatible ones. Reads no data."""
    require_columns(df, schema.names, table)
    actual_types = dict(df.dtypes)
    columns = []
    for field in schema:
        type_pair = (actual_types[field.name], field.dataType.simpleString())
        if type_pair in _WIDENINGS:
            columns.append(col(field.name).cast(field.dataType))
        elif type_pair == ("timestamp", "timestamp_ntz"):
            columns.append(to_utc_ntz(field.name).alias(field.name))
        elif type_pair[0] == type_pair[1]:
            columns.append(field.name)
        else:
            raise TypeError(
                f"{table}.{field.name} is {type_pair[0]} but must be {type_pair[1]}"
            )
    return df.select(*columns)


def enforce_required(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Add checks that fail any job reading rows that violate the schema's NOT NULL constraints.

    The checks run as part of a write, so they need no extra pass and a violation commits nothing.
    """

    def with_null_check(field: StructField) -> Column:
        value = col(field.name)
        has_null = value.isNull()
        if isinstance(field.dataType, ArrayType) and not field.dataType.containsNull:
            has_null |= exists(value, isnull)
        null_error = raise_error(
            f"{table}.{field.name} is required and must not hold a null"
        )
        return when(has_null, null_error).otherwise(value)

    return df.withColumns(
        {f.name: with_null_check(f) for f in schema if not f.nullable}
    )
