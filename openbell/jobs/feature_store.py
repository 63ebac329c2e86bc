"""Feature stores: named batch builds for downstream jobs, and an incrementally updated table."""

from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from openbell.operators.features import with_features
from openbell.operators.joins import broadcast_if_small
from openbell.operators.preparation import (
    current_rows,
    fill_and_number,
    prepare_series,
    fill_flag_name,
)
from openbell.session import cached, run_concurrently
from openbell.sources.files import list_committed_folders, time_stamp, write_once
from openbell.sources.partitioned import DailyTable
from openbell.sources.schemas import (
    BIGINT,
    DAILY_OPENS,
    DATE,
    DOUBLE,
    TEXT,
    build_schema,
)

BUILD_FEATURES = ("open_price", "log_return", "rolling_mean", "rolling_std", "scaled")
LIVE_FEATURES = ("open_price", "difference", "rolling_mean")

_KEY_COLUMNS = list(DAILY_OPENS.place)


class BatchFeatureStore:
    """Complete feature sets and their per-symbol scaling ranges, stored by build id.

    Each rebuild writes a new snapshot that becomes visible only once complete. It therefore
    replaces both tables atomically, even if the result is empty, and has no effect if it fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def build(self, prices: DataFrame, build_id: str) -> None:
        """Build features from raw prices, replacing only the build with the same `build_id`."""

        def write_snapshot(snapshot_dir: str) -> None:
            derived = with_features(series, DAILY_OPENS)
            features = derived.select(*_KEY_COLUMNS, *BUILD_FEATURES, "next_up")
            # Sort so each file covers a narrow date range, which lets date filters skip files.
            by_date = features.orderBy("trade_date", "symbol")
            ranges = series.filter(col("pos") == 1).select("symbol", "lo", "hi")
            run_concurrently(
                self.spark,
                lambda: by_date.write.parquet(f"{snapshot_dir}/features"),
                lambda: ranges.write.parquet(f"{snapshot_dir}/ranges"),
            )

        with cached(prepare_series(prices, DAILY_OPENS)) as series:
            write_once(
                self.spark, f"{self._folder(build_id)}/{time_stamp()}", write_snapshot
            )

    def features(
        self,
        build_id: str,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return a build's features, optionally filtered to an inclusive date range."""
        df = self._read("features", build_id)
        if start_date:
            df = df.filter(col("trade_date") >= start_date)
        if end_date:
            df = df.filter(col("trade_date") <= end_date)
        return df

    def ranges(self, build_id: str) -> DataFrame:
        """Return each symbol's `lo` and `hi`, used to convert scaled values back to prices."""
        return self._read("ranges", build_id)

    def _folder(self, build_id: str) -> str:
        return f"{self.root}/build_{quote(build_id, safe='')}"

    def _read(self, table: str, build_id: str) -> DataFrame:
        snapshots = list_committed_folders(self.spark, self._folder(build_id))
        if not snapshots:
            raise FileNotFoundError(f"{self.root} has no build {build_id!r}")
        return self.spark.read.parquet(f"{snapshots[-1]}/{table}")


class IncrementalFeatureStore:
    """A feature table that merges new, late and corrected prices without rereading raw history.

    Each row stores its source `row_id` and pre-imputation price, which is enough to recompute
    the symbol's features. Only date partitions with changed rows are rewritten.
    """

    _SCHEMA = build_schema(
        dict(symbol=TEXT, trade_date=DATE, row_id=BIGINT),
        dict.fromkeys(("delivered_price", "built_price", *LIVE_FEATURES), DOUBLE),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, self._SCHEMA, "trade_date")

    def build(self, prices: DataFrame) -> None:
        """Write the initial version of the table."""
        if self._table.days():
            raise FileExistsError(
                f"{self._table.path} is already built; merge into it instead"
            )
        features = _compute_features(_get_latest_prices(prices))
        self._table.replace(features.withColumn("built_price", col("open_price")))

    def merge(self, prices: DataFrame) -> set[date]:
        """Upsert incoming price records and return the dates that changed.

        Only stored rows for the symbols in `prices` are shuffled and recomputed.
        """
        self._table.finish_interrupted()
        symbols = broadcast_if_small(prices.select("symbol").distinct())
        affected_rows = self._table.read().join(symbols, "symbol", "left_semi")
        compare_cols = ("row_id", *LIVE_FEATURES)
        stored = affected_rows.select(
            *_KEY_COLUMNS,
            struct("row_id", col("delivered_price").alias("open_price")).alias(
                "delivery"
            ),
            struct(*compare_cols).alias("before"),
            "built_price",
        )
        record = struct("row_id", "open_price").alias("delivery")
        combined = stored.unionByName(
            _get_latest_prices(prices).select(*_KEY_COLUMNS, record), True
        )
        agg_exprs = (
            F.max(name).alias(name) for name in ("delivery", "before", "built_price")
        )
        merged = combined.groupBy(*_KEY_COLUMNS).agg(*agg_exprs)
        features = _compute_features(
            merged.select(*_KEY_COLUMNS, "built_price", "before", "delivery.*")
        )
        changed = features.filter(~struct(*compare_cols).eqNullSafe(col("before")))
        return self._table.upsert(changed, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the features with each row's `status` relative to the initial build."""
        status = (
            when(isnull("built_price"), "inserted")
            .when(col("built_price") != col("open_price"), "restated")
            .otherwise("kept")
        )
        priced_rows = self._table.read().filter(isnotnull("open_price"))
        return priced_rows.select(*_KEY_COLUMNS, *LIVE_FEATURES, status.alias("status"))


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return current_rows(
        prices.select(*_KEY_COLUMNS, "row_id", "open_price"), DAILY_OPENS
    )


def _compute_features(prices: DataFrame) -> DataFrame:
    """Compute features, keeping rows of symbols with no price so a later one can back-fill them."""
    filled = fill_and_number(prices, DAILY_OPENS, ["open_price"])
    raw_price = when(~col(fill_flag_name("open_price")), col("open_price"))
    return with_features(filled, DAILY_OPENS).withColumn("delivered_price", raw_price)
