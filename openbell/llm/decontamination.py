"""Benchmark decontamination using word-level edit distance with pigeonhole filtering."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, struct, xxhash64

from openbell.llm.edit_search import EditBudget, PatternSegmentIndex
from openbell.llm.text import broadcast_with_code, split_batches, sanitize_text
from openbell.sources.files import materialize, scratch

BENCHMARK_BYTES_PER_PASS = 32 * 2**20

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "start_word", "end_word")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where the item occurs within the edit budget.

    Matching ignores case, punctuation and whitespace. `distance` is the minimum word-level edit
    distance to the item or, for a long item, to any of its passages. `start_word` and `end_word`
    give the span of the first match at that distance. Null and empty texts never match on either
    side, and long texts are not truncated. Matches from rows with the same ID, including a null ID,
    are grouped together. Other columns are ignored. If either input is empty, so is the result.

    Documents are not shuffled. The benchmark is hash-partitioned into shards of about
    `bytes_per_pass` bytes, and each pass broadcasts one shard and scans the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    with scratch(spark) as write_temp:
        items = write_temp(items.filter(col("text") != "").distinct())
        n_passes = (
            1
            + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // bytes_per_pass
        )
        shard_matches = []
        for shard in range(n_passes):
            shard_items = items.filter(
                pmod(xxhash64("item_id", "text"), n_passes) == shard
            ).toArrow()
            index = PatternSegmentIndex(shard_items["text"].combine_chunks(), budget)
            broadcast_index = broadcast_with_code(
                spark, (shard_items["item_id"].combine_chunks(), index)
            )
            shard_matches.append(write_temp(_scan_for_matches(texts, broadcast_index)))
            broadcast_index.unpersist()
        best_match = F.min(struct(*_MATCH_COLUMNS[2:])).alias("closest")
        matches = (
            reduce(DataFrame.union, shard_matches)
            .groupBy("doc_id", "item_id")
            .agg(best_match)
        )
        return materialize(matches.select("doc_id", "item_id", "closest.*"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Drop rows whose `doc_id` is matched by `find_contamination`, preserving all columns."""
    contaminated_ids = find_contamination(docs, benchmark, budget).select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _scan_for_matches(texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for batch in split_batches(batches):
            if matches := index.search(batch["text"]):
                text_indices, item_indices, *match_fields = np.array(
                    matches, np.int64
                ).T
                columns = [
                    batch["doc_id"].take(text_indices),
                    item_ids.take(item_indices),
                    *match_fields,
                ]
                yield pa.record_batch(columns, names=_MATCH_COLUMNS)

    return texts.mapInArrow(
        search_batches, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )
