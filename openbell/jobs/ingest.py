"""Load the daily price table from raw price records or trade ticks."""

from pyspark.sql import DataFrame

from openbell.operators.bars import TICK_COLUMNS, finalize_bars, build_partial_bars
from openbell.operators.preparation import current_rows
from openbell.operators.quality import find_rejected_records
from openbell.sources.files import report_counts, write_artifact
from openbell.sources.partitioned import DailyTable
from openbell.sources.schemas import DAILY_OPENS, DAILY_PRICES, conform_to_schema


def ingest_prices(prices: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each raw record to either the clean or the quarantine table, and return both."""
    raw = conform_to_schema(prices, DAILY_PRICES, "daily_prices")
    clean = write_artifact(current_rows(raw, DAILY_OPENS), f"{out_dir}/clean")
    rejected = find_rejected_records(raw, clean, DAILY_OPENS)
    quarantine = write_artifact(rejected, f"{out_dir}/quarantine")
    reasons = dict(quarantine.groupBy("reason").count().collect())
    report_counts(
        raw.sparkSession, f"{out_dir}/reasons.json", "quarantined deliveries", reasons
    )
    return clean, quarantine


def ingest_trades(ticks: DataFrame, path: str) -> DataFrame:
    """Aggregate ticks into daily bars, overwrite their date partitions, and return the table."""
    bars = finalize_bars(build_partial_bars(ticks.select(*TICK_COLUMNS).distinct()))
    table = DailyTable(ticks.sparkSession, path, bars.schema, "trade_date")
    table.replace(bars)
    return table.read()
