"""Time series specification: key, ordering and value columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SeriesSpec:
    """Describes the time series in a table.

    Attributes:
        keys: Columns that identify a series. If empty, the table is a single series.
        time: The column that orders a series.
        value: The column that is analysed and forecast.
        tiebreak: Columns that order rows with the same time.
        version: The column used to deduplicate rows with the same key and ordering columns. The
            highest version is current. If None, such rows are assumed to be exact duplicates.
        bounded: Whether every series is guaranteed to fit in one task, such as a series with one
            value per calendar day. Defaults to False, so operators split series into blocks.
        block_rows: The minimum rows per block. The default keeps a block and its overlap
            within the 4096 rows that Spark's window operator holds without a spill buffer.
    """

    keys: tuple[str, ...]
    time: str
    value: str
    tiebreak: tuple[str, ...] = ()
    version: str | None = None
    bounded: bool = False
    block_rows: int = 4000

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a series."""
        return (self.time, *self.tiebreak)

    @property
    def place(self) -> tuple[str, ...]:
        """The composite row key: series keys followed by sort columns."""
        return (*self.keys, *self.order)

    def require_bounded(self, operation: str) -> None:
        """Raise ValueError unless each series is declared to fit in a single task."""
        if not self.bounded:
            raise ValueError(
                f"{operation} needs bounded series; aggregate them to days first"
            )


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the input"
) -> None:
    """Fail fast with ValueError if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {missing}; it has {df.columns}")
