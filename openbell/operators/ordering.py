"""Order-dependent computation over series of any length.

A window partitioned by the series key sends a whole series to one task. These functions use that
approach for bounded series, and partition longer series further:

* `add_series_aggregates` computes running and whole-series aggregates per *chunk*, then merges in
  the partial aggregates of the other chunks. Chunk boundaries are sampled, so chunks are evenly
  sized regardless of how rows are distributed over keys and time.
* `add_window_columns` and `pack_segments` operate on *blocks* of consecutive positions. Each block
  includes a copy of the few rows it needs from adjacent blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    flatten,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from openbell.functions.arrays import collect_sorted
from openbell.functions.numeric import integer_divide
from openbell.operators.series import SeriesSpec

CHUNK = "_chunk"
CHUNK_ROWS = 1_000_000
SAMPLES_PER_CHUNK = 20

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_AGGREGATES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "first": partial(first, ignorenulls=True),
    "last": partial(last, ignorenulls=True),
}
_MERGE_FUNCTIONS = {
    "sum": lambda carry, local: coalesce(carry + local, carry, local),
    "min": least,
    "max": greatest,
    "first": coalesce,
    "last": lambda carry, local: coalesce(local, carry),
}


@dataclass(frozen=True)
class ChunkBoundaries:
    """Chunk start boundaries, stored as one row with a sorted array of `count` row keys."""

    places: DataFrame
    count: int


def sample_chunk_boundaries(
    df: DataFrame, spec: SeriesSpec, chunk_rows: int = CHUNK_ROWS
) -> ChunkBoundaries:
    """Sample range boundaries for chunks of up to roughly `chunk_rows` rows.

    For very large tables, chunk size and chunk count both grow with the square root of the row
    count to keep both manageable: a trillion rows yield 125,000 chunks of 8 million rows.

    Boundaries affect only partitioning, never results, so prefer sampling raw data that can be
    read without a shuffle. They are materialized here so that retried tasks see the same chunks.
    """
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(16 * parallelism, n_rows // max(chunk_rows, 8 * math.isqrt(n_rows)))
    stride = max(1, min(SAMPLES_PER_CHUNK, n_rows // n_chunks))
    sample_df = df.select(*spec.place).sample(
        min(1.0, n_chunks * stride / max(n_rows, 1)), seed=0
    )
    sorted_df = sample_df.repartition(1).sortWithinPartitions(*spec.place)
    strided_df = sorted_df.filter(monotonically_increasing_id() % stride == stride - 1)
    boundaries_df = strided_df.agg(
        sort_array(collect_set(struct(*spec.place))).alias("places")
    )
    boundaries_arrow = boundaries_df.toArrow()
    return ChunkBoundaries(
        df.sparkSession.createDataFrame(boundaries_arrow, boundaries_df.schema),
        len(boundaries_arrow["places"][0]),
    )


def assign_chunks(
    df: DataFrame, spec: SeriesSpec, boundaries: ChunkBoundaries | None = None
) -> DataFrame:
    """Assign each row of an unbounded series to a chunk by binary search over the boundaries."""
    if spec.bounded:
        return df
    boundaries = boundaries or sample_chunk_boundaries(df, spec)
    boundary_keys = boundaries.places.scalar()
    chunk = col(CHUNK)
    df = df.withColumns({CHUNK: lit(0), "_place": struct(*spec.place)})
    for bit in reversed(range(boundaries.count.bit_length())):
        reached_boundary = get(boundary_keys, chunk + (2**bit - 1)) <= col("_place")
        df = df.withColumn(
            CHUNK, when(reached_boundary, chunk + 2**bit).otherwise(chunk)
        )
    # Catalyst traces join keys back through aliases, which would triple the expression size at each
    # search step. Passing the result through a generator (explode) stops that tracing.
    return df.drop("_place").withColumn(CHUNK, explode(array(chunk)))


def partition_columns(spec: SeriesSpec) -> list[str]:
    """Return the partition columns: the series keys, plus the chunk for unbounded series."""
    return [*spec.keys] if spec.bounded else [CHUNK, *spec.keys]


@dataclass(frozen=True)
class SeriesAggregate:
    """A sum, min, max, first or last over the non-null values of a series."""

    kind: str
    value: Column
    running: bool

    def over(self, window: WindowSpec) -> Column:
        """Compute the aggregate within one window partition."""
        frame = (
            (Window.unboundedPreceding, Window.currentRow)
            if self.running
            else _UNBOUNDED_FRAME
        )
        return _AGGREGATES[self.kind](self.value).over(window.rowsBetween(*frame))

    def of_chunk(self, order_cols: Sequence[str]) -> Column:
        """Compute the partial aggregate of a chunk, whose rows may be unsorted."""
        if self.kind in ("first", "last"):
            agg_func = min_by if self.kind == "first" else max_by
            return agg_func(
                self.value, when(self.value.isNotNull(), struct(*order_cols))
            )
        return _AGGREGATES[self.kind](self.value)

    def carried(self, partial_agg: Column, chunk_window: WindowSpec) -> Column:
        """Merge the partial aggregates of preceding chunks if running, otherwise of all chunks."""
        frame = (Window.unboundedPreceding, -1) if self.running else _UNBOUNDED_FRAME
        return _AGGREGATES[self.kind](partial_agg).over(
            chunk_window.rowsBetween(*frame)
        )


def so_far(kind: str, value: Column) -> SeriesAggregate:
    """Define a running aggregate over the current row and all preceding rows."""
    return SeriesAggregate(kind, value, running=True)


def overall(kind: str, value: Column) -> SeriesAggregate:
    """Define an aggregate over the whole series."""
    return SeriesAggregate(kind, value, running=False)


def add_series_aggregates(
    df: DataFrame, spec: SeriesSpec, /, **aggregates: SeriesAggregate
) -> DataFrame:
    """Add one column per aggregate. Unbounded series must already have chunks assigned."""
    partition_cols = partition_columns(spec)
    window = Window.partitionBy(*partition_cols).orderBy(*spec.order)
    if spec.bounded:
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    chunk_window = Window.partitionBy(*spec.keys).orderBy(CHUNK)
    partial_aggs = []
    carry_exprs = {}
    local_exprs = {}
    result_exprs = {}
    for name, agg in aggregates.items():
        carry_col = f"_carry_{name}"
        local_col = f"_own_{name}"
        partial_aggs.append(agg.of_chunk(spec.order).alias(carry_col))
        carry_exprs[carry_col] = agg.carried(col(carry_col), chunk_window)
        result_exprs[name] = col(carry_col)
        if agg.running:
            local_exprs[local_col] = agg.over(window)
            result_exprs[name] = _MERGE_FUNCTIONS[agg.kind](
                col(carry_col), col(local_col)
            )
    chunk_agg_df = (
        df.groupBy(*partition_cols).agg(*partial_aggs).withColumns(carry_exprs)
    )
    # The window already partitions and sorts the rows as a sort-merge join requires.
    joined_df = df.withColumns(local_exprs).join(
        chunk_agg_df.hint("merge"), partition_cols
    )
    return joined_df.withColumns(result_exprs).drop(*carry_exprs, *local_exprs)


def block_index(position: Column, spec: SeriesSpec) -> Column:
    """Return the index of the block containing a position. Column `n` must hold the series length.

    Block size grows with the square root of the series length to keep both block size and block
    count manageable: a trillion rows yield a million blocks of a million rows.
    """
    block_size = greatest(lit(spec.block_rows), ceil(sqrt("n")))
    return integer_divide(greatest(least(position, col("n")) - 1, lit(0)), block_size)


def replicate_to_blocks(
    df: DataFrame, spec: SeriesSpec, first_pos: Column, last_pos: Column
) -> DataFrame:
    """Replicate each row to every block that overlaps positions [first_pos, last_pos]."""
    if spec.bounded:
        return df
    block_indices = sequence(block_index(first_pos, spec), block_index(last_pos, spec))
    return df.withColumn(CHUNK, explode(block_indices))


def add_window_columns(
    series_df: DataFrame,
    spec: SeriesSpec,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window expressions that look at most `before` rows back and `after` rows ahead."""
    pos = col("pos")
    window = Window.partitionBy(*partition_columns(spec)).orderBy(*spec.order)
    windowed_df = replicate_to_blocks(
        series_df, spec, pos - after, pos + before
    ).withColumns(build_columns(window))
    return (
        windowed_df
        if spec.bounded
        else windowed_df.filter(col(CHUNK) == block_index(pos, spec))
    )


def pack_segments(
    series_df: DataFrame,
    spec: SeriesSpec,
    value: Column,
    overlap: Column | int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pack a numbered series into rows of keys, `keep`, a `start` position and a `values` array.

    Every window of overlap + 1 consecutive values is contained in exactly one array, so sums over
    these windows can be computed per array and combined. A bounded series yields a single array.
    Chunked rows are packed within their chunks first, so only the values are shuffled to blocks.
    """
    pos = col("pos")
    block_keys = [*partition_columns(spec), *keep]
    start = F.min(when(value.isNotNull(), pos)).alias("start")
    values = collect_sorted(value, pos).alias("values")
    replicated_df = replicate_to_blocks(
        series_df.withColumnRenamed(CHUNK, "_origin"), spec, pos, pos + overlap
    )
    if CHUNK not in series_df.columns:
        return replicated_df.groupBy(*block_keys).agg(start, values).drop(CHUNK)
    merged_values = flatten(collect_sorted("values", "start")).alias("values")
    partial_segments_df = replicated_df.groupBy("_origin", *block_keys).agg(
        start, values
    )
    return (
        partial_segments_df.groupBy(*block_keys)
        .agg(F.min("start").alias("start"), merged_values)
        .drop(CHUNK)
    )


def sum_vectors(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Sum equal-length arrays element-wise per key, using map-side partial aggregation."""
    elements_df = df.select(
        *keys, posexplode_outer(vector_col).alias("_index", "_entry")
    )
    sums_df = elements_df.groupBy(*keys, "_index").agg(F.sum("_entry").alias("_entry"))
    return sums_df.groupBy(*keys).agg(
        collect_sorted("_entry", "_index").alias(vector_col)
    )
