"""Helpers for comparing results and building small test tables."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from openbell.plans import sql
from openbell.sources.files import unique_name
from openbell.sources.schemas import TABLES

NAN, INF = math.nan, math.inf


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def new_table_name(table: str) -> str:
    return f"spark_catalog.{unique_name('test')}.{table}"


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    schema = pa.schema(
        (field.name, to_arrow_type(field.dataType)) for field in TABLES[name]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def price_rows(open_prices: dict[str, Sequence[float | None]]) -> list[dict]:
    """Build one complete price record per symbol and day from the given opening prices."""
    defaults = dict.fromkeys(
        ("high_price", "low_price", "close_price", "turnover"), 1.0
    )
    defaults |= {"volume": 1, "venue": "X", "loaded_at": timestamp_at(0)}
    rows = [
        {"symbol": symbol, "trade_date": day(i), "open_price": value} | defaults
        for symbol, values in open_prices.items()
        for i, value in enumerate(values)
    ]
    return [row | {"row_id": i} for i, row in enumerate(rows)]


def record(run_id: int, symbol: str, model: str, rms: str, version: str = "v1") -> dict:
    """Build a registry record with one metric. Higher run IDs get later timestamps."""
    id_fields = dict(
        run_id=run_id, symbol=symbol, model_name=model, model_version=version
    )
    return id_fields | dict(
        time_stamp=timestamp_at(run_id), metric_names=["rms"], metric_values=[rms]
    )


def query(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(statement)
        return list(relation.columns), relation.fetchall()


def series_arrays(data_dir: str, part: str = "daily_series") -> dict[str, np.ndarray]:
    """Return each symbol's gap-filled values in order, computed independently of Spark."""
    subquery = sql.build_statement(f"parts/{part}")
    _, rows = query(
        data_dir, f"SELECT symbol, list(x ORDER BY pos) FROM ({subquery}) GROUP BY 1"
    )
    return {symbol: np.array(values) for symbol, values in rows}


def n_train(values: Sequence) -> int:
    return math.ceil(9 * len(values) / 10)


def rmse(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def collect_by_symbol(df: DataFrame, order_by: str = "trade_date") -> dict[str, list]:
    """Collect rows into a list per symbol, sorted by the given column."""
    rows_by_symbol = {}
    for row in sorted(df.collect(), key=lambda row: row[order_by]):
        rows_by_symbol.setdefault(row.symbol, []).append(row)
    return rows_by_symbol


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the rows written per exchange of a collected DataFrame. Reused ones count once."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    columns, expected = query(data_dir, sql.build_statement(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list | None)]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact, rounded


def _is_close(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10)
    return one == other
