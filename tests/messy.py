"""Small synthetic test tables containing dirty data and edge cases."""

import random
from datetime import datetime, timedelta

from tests.helpers import INF, NAN, day, timestamp_at

SYMBOLS = ("AAA", "aaa", " AAA", "", "ÄÖ", "FLAT", "SHORT", "LATE", "BLANK", "GAPPY")
VENUES = ("X", "x", "", "Y", None)
MODELS = ("ma", "arima", "lstm", "gru", "MA")

# Deliberately unusual or malformed metrics JSON.
METRICS_JSON_SAMPLES = (
    '{"ma_rms": 2.675, "arima_rms": 0.125, "lstm_rms": 1e2}',
    '{"ma_rms": NaN, "arima_rms": Infinity, "lstm_rms": -Infinity}',
    '{"ma_rms": "1.5", "arima_rms": null, "lstm_rms": -1, "epochs": 3}',
    '\n{ "ma_rms" : 1,\t"ma_mae":2 ,"ma_rms":3.0000005e0 }\r\n',
    '{"_rms": 1, "ma_": 2, "gr\\u00fc_a_b": "say \\"hi\\", {x: 1}", "m\\u0061_rms": 4}',
    '{"ma_rms": 1, "lstm_rms": {"nested": 2}}',
    '{"ma_rms": true}',
    '{"ma_rms": 1.',
    "[1, 2]",
    "{}",
    "",
    None,
)


def make_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all standard tables with missing values, duplicates, corrections, ties and hot keys."""
    rng = random.Random(seed)
    tables_with_duplicates = {
        "daily_prices": _daily_prices(rng),
        "price_ticks": _price_ticks(rng),
        "inference_log": _inference_log(rng),
        "scoring_requests": _scoring_requests(rng),
        "run_actuals": _run_actuals(rng),
        "run_forecasts": _run_forecasts(rng),
        "stored_predictions": _stored_predictions(rng),
        "model_registry": _model_registry(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
    return tables_with_duplicates | {
        "training_runs": _training_runs(rng),
        "model_settings": _model_settings(),
        "model_weights": _model_weights(rng),
        "saved_weights": [],
        "alert_rules": _alert_rules(),
    }


def _maybe_corrupt(
    rng: random.Random, value: float, rate: float = 0.15
) -> float | None:
    return (
        rng.choice([None, None, NAN, INF, -INF])
        if rng.random() < rate
        else round(value, 2)
    )


def _maybe_null(rng: random.Random, value, rate: float = 0.05):
    return None if rng.random() < rate else value


def _daily_prices(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, length in zip(SYMBOLS, (130, 61, 10, 45, 70, 64, 9, 50, 20, 60)):
        base_price = rng.uniform(20, 90)
        for i in range(length):
            base_price += rng.gauss(0, 1)
            for _ in range(1 + (rng.random() < 0.1)):
                columns = (
                    "open_price",
                    "high_price",
                    "low_price",
                    "close_price",
                    "turnover",
                )
                row = {
                    column: _maybe_corrupt(rng, base_price + rng.random())
                    for column in columns
                } | {
                    "symbol": symbol,
                    "trade_date": day(3 * i if symbol == "GAPPY" else i),
                    "volume": _maybe_null(rng, rng.choice([0, 0, 0, 100, 250, 900])),
                    "venue": rng.choice(VENUES),
                    "loaded_at": datetime(2024, 6, 1)
                    + timedelta(days=rng.randint(-9, 2)),
                }
                rows.append(row | _symbol_overrides(symbol, i, row))
    rows += [rows[i] | {"symbol": None} for i in range(4)]
    rows += [rows[-i] | {"trade_date": None} for i in range(3, 8)]
    row_ids = rng.sample(range(10 * len(rows)), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)]


def _symbol_overrides(symbol: str, day_index: int, row: dict) -> dict:
    if symbol == "FLAT":
        return {"open_price": 0.1, "close_price": 0.1}
    if symbol == "BLANK":
        return {"open_price": NAN}
    if symbol == "LATE" and (day_index < 30 or row["loaded_at"] < datetime(2024, 6, 1)):
        return {"open_price": None}
    if symbol == "ÄÖ" and day_index in (7, 8, 40):
        return {"open_price": 7.0 - day_index}
    return {"turnover": None} if symbol == "aaa" else {}


def _price_ticks(rng: random.Random) -> list[dict]:
    rows = []
    # Span the start of daylight saving time in the test time zone, when clocks skip an hour.
    start = datetime(2024, 3, 9, 22)
    for tick_id in rng.sample(range(9000), 900):
        symbol = rng.choice(["AAA"] * 6 + ["aaa", "aaa", "", "BLANK", "FLAT", None])
        tick_time = start + timedelta(
            minutes=200 if rng.random() < 0.35 else rng.randint(0, 1800)
        )
        price = _maybe_corrupt(rng, 50 + rng.gauss(0, 30 if symbol == "" else 1))
        if symbol == "BLANK" or (
            symbol == "AAA" and tick_time.hour in (22, 23, 9, 10, 11, 12)
        ):
            price = None
        rows.append(
            {
                "tick_id": tick_id,
                "symbol": symbol,
                "tick_time": _maybe_null(rng, tick_time, 0.02),
                "price": 0.3 if symbol == "FLAT" else price,
                "quantity": _maybe_null(rng, rng.choice([1, 20, 2_000_000_000])),
                "received_at": tick_time
                + timedelta(hours=rng.choice([0, 0, 0, 24, 25])),
            }
        )
    short_series = [
        rows[i] | {"tick_id": -i, "symbol": "SHORT", "price": 1.0 * i}
        for i in (1, 2, 3)
    ]
    return rows + short_series


def _inference_log(rng: random.Random) -> list[dict]:
    rows = []
    for request_id in range(400):
        day_offset = rng.choice([0, 1, 2, 6, 7, 15, 16, 29, 30, 41])
        request_time = timestamp_at(
            86_400 * day_offset + rng.choice([0, 40_000, 86_399])
        )
        rows.append(
            {
                "request_id": request_id,
                "request_time": request_time,
                "logged_at": request_time
                + timedelta(hours=rng.choice([0, 0, 0, 24, 25])),
                "symbol": rng.choice(["AAA"] * 5 + [*SYMBOLS, "UNKNOWN", None]),
                "model_name": rng.choice(MODELS[:3]),
                "model_version": rng.choice(["v1", "v2"]),
                "open_price": _maybe_corrupt(rng, rng.uniform(0, 60 + day_offset)),
                "close_price": (
                    None
                    if day_offset in (15, 16)
                    else _maybe_corrupt(rng, rng.uniform(0, 99))
                ),
                "volume": _maybe_null(rng, rng.choice([0, 100, 101, 5000])),
                "venue": rng.choice([*VENUES, f"new {day_offset}"]),
                "target_date": _maybe_null(
                    rng, day(day_offset + rng.choice([1, 1, 300]))
                ),
                "prediction": _maybe_corrupt(rng, rng.uniform(20, 90)),
            }
        )
    return rows


def _scoring_requests(rng: random.Random) -> list[dict]:
    price_histories = [
        None,
        [],
        [1.0] * 39,
        [2.5] * 40,
        [None] * 45,
        [NAN] * 44 + [3.0],
        [4.0] + [INF] * 50,
    ]
    for length in [40] * 20 + [41, 90, 90]:
        price_histories.append(
            [_maybe_corrupt(rng, rng.uniform(10, 20), 0.3) for _ in range(length)]
        )
    versions = ("v1", "v2", "bare", "V1", None)
    pairs = [(opens, version) for opens in price_histories for version in versions]
    return [
        dict(
            request_id=i,
            request_time=timestamp_at(9000 * i),
            model_version=version,
            recent_opens=opens,
        )
        for i, (opens, version) in enumerate(pairs)
    ]


def _training_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "symbol": rng.choice(["AAA", "AAA", "LATE", "BLANK", "UNKNOWN", ""]),
            "config_name": rng.choice(["nightly", "100% trial", "unlisted"]),
            "finished_at": datetime(2024, 3, 10, 2, 30, 59, 999_999)
            + timedelta(hours=7 * run_id),
            "metrics_json": METRICS_JSON_SAMPLES[run_id % len(METRICS_JSON_SAMPLES)],
        }
        for run_id in range(26)
    ]


def _run_actuals(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "pos": pos,
            "trade_date": _maybe_null(rng, day(2 * run_id + min(pos, 4)), 0.03),
            "open_price": _maybe_corrupt(rng, rng.uniform(1, 3)),
        }
        for run_id in [*range(24), 99]
        for pos in range(6)
    ]


def _run_forecasts(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "model_name": model,
            "pos": pos,
            "prediction": (
                2.0 if run_id % 5 == 0 else _maybe_corrupt(rng, rng.uniform(1, 3))
            ),
        }
        for run_id in [*range(25), 99]
        for model in MODELS
        for pos in range(rng.choice([6] * 12 + [0, 1, 3, 7]))
    ]


def _stored_predictions(rng: random.Random) -> list[dict]:
    columns = ("open_price", "ma_prediction", "arima_prediction", "lstm_prediction")
    return [
        {
            column: _maybe_corrupt(rng, rng.choice([1.0, 2.0, 2.5]), 0.3)
            for column in columns
        }
        | {
            "run_id": run_id,
            "symbol": symbol,
            "trade_date": day(2 * run_id + rng.randint(0, 5)),
        }
        for run_id in (1, 2, 3, 14, 15, 16)
        for symbol in ("AAA", "", "OLD")
        for _ in range(8)
    ]


def _model_registry(rng: random.Random) -> list[dict]:
    metric_values = [
        "1.5",
        "1.5",
        "30",
        "+2e1",
        "-1",
        "None",
        "inf",
        "nan",
        " 1",
        "1e999",
        "0x1p3",
        "1d",
    ]
    metric_name_lists = [["rms"]] * 4 + [[], ["RMS"], ["mae", "rms"], ["rms", "rms"]]
    return [
        {
            "run_id": run_id,
            "symbol": SYMBOLS[run_id % 4],
            "model_name": model,
            "model_version": rng.choice(["v1", "v2", "v10"]),
            "time_stamp": timestamp_at(86_400 * day_offset),
            "model_type": rng.choice(["keras", None]),
            "metric_names": rng.choice(metric_name_lists),
            "metric_values": rng.choices(metric_values, k=rng.choice([0, 1, 2, 2, 3])),
            "gcs_path": rng.choice(["none", None, f"somewhere/{run_id}"]),
        }
        for run_id in range(20)
        for model in MODELS
        for day_offset in rng.sample(range(3), rng.randint(0, 2))
    ]


def _model_settings() -> list[dict]:
    rows = [
        ("nightly", "ma", "v1", "None"),
        ("nightly", "arima", None, "joblib"),
        ("nightly", "lstm", "v2", "keras"),
        ("100% trial", "ma", "v3", None),
        ("100% trial", "lstm", "v10", "Keras"),
        ("100% trial", "", "", "h5"),
    ]
    columns = ("config_name", "model_name", "model_version", "model_type")
    return [dict(zip(columns, row)) for row in rows]


def _model_weights(rng: random.Random) -> list[dict]:
    weight_keys = [("v1", "kernel", i, 0) for i in range(-1, 42)] + [
        ("v1", "kernel", 3, 1)
    ]
    weight_keys += [("v1", "bias", 0, 0), ("v1", "bias", 1, 0), ("v2", "kernel", 39, 0)]
    weight_keys += [("bare", "other", 0, 0)]
    columns = ("model_version", "tensor", "row_no", "col_no")
    return [
        dict(zip(columns, key), model_name="linear", weight=rng.random())
        for key in weight_keys
    ]


def _alert_rules() -> list[dict]:
    rows = [
        (None, "psi", 0.1),
        (None, "psi", 2.0),
        (None, "js", 0.05),
        ("volume", "linf", 0.1),
        ("Volume", "psi", 0.0),
        (None, "missing_rate", 0.1),
        ("close_price", "missing_rate", 1.0),
        (None, "entropy", 0.0),
        (None, "psi", None),
        (None, "psi", -INF),
        (None, "js", NAN),
    ]
    return [
        dict(
            rule_id=i,
            feature=feature,
            metric=metric,
            threshold=threshold,
            severity="warning",
        )
        for i, (feature, metric, threshold) in enumerate(rows)
    ]
