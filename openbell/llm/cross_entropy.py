"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are fitted together: a target model on the target documents and a background model
on the whole corpus. They use the same vocabulary, order and relative smoothing, so the difference
in loss reflects the texts rather than the models. A lower score means closer to the target.

The vocabulary includes every word in the corpus and no n-gram is pruned, so both grow with the
data. Raw text is never shuffled: documents are encoded into blocks of word hashes, and n-gram
counts are pre-aggregated per block. The counts of a bounded number of frequent n-grams are
broadcast, which removes the hot keys from the shuffle. The remaining n-grams are shuffled one shard
at a time, because together they need several times the disk space of the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
)

from openbell.functions.arrays import collect_sorted
from openbell.llm.ngrams import (
    NgramBlock,
    Counts,
    Smoothing,
    compress_array,
    decompress_array,
    is_word,
    lookup_sorted_keys,
    encode_documents,
)
from openbell.llm.text import (
    broadcast_with_code,
    split_batches,
    split_words,
    sanitize_text,
)
from openbell.sources.files import materialize, scratch

MAX_BROADCAST_NGRAMS = 1_000_000

_NGRAM_SHARDS = 4
# Each block is a row of about 1 MB. By default, Parquet would buffer 100 rows at a time.
_BLOCK_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * 2**20),
}
_COUNTS_SCHEMA = "key long, target long, background long"
_LOSSES_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models.

    Every word gets `word_prior` pseudo-counts, and each higher order is smoothed towards the next
    lower order with `prior` pseudo-counts. The background model scales both by its relative size.
    """

    order: int = 2
    word_prior: float = 0.1
    prior: float = 1000.0

    def __post_init__(self) -> None:
        if self.order < 1 or min(self.word_prior, self.prior) <= 0:
            raise ValueError("the order and the priors must be positive")

    def priors(self, vocab_size: int) -> np.ndarray:
        """Return the target model's pseudo-counts for each n-gram order."""
        return np.array(
            [self.word_prior * vocab_size, *[self.prior] * (self.order - 1)]
        )


@dataclass(frozen=True)
class NgramModelPair:
    """The target and background models, with the corpus they were fitted on.

    Attributes:
        common: Broadcast `Counts` of the frequent n-grams. Counts of all other n-grams are
            aggregated from the corpus.
        corpus: The corpus, encoded as blocks of word hashes.
    """

    order: int
    target: Smoothing
    background: Smoothing
    common: Broadcast
    corpus: DataFrame


def fit_models(
    docs: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings = NgramSettings(),
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> NgramModelPair:
    """Fit the background model on all documents and the target model on those in `target_ids`.

    The full `text` is split on ASCII whitespace. Case and punctuation are preserved because they
    help identify low-quality text. An end-of-document token follows the last word, and one extra
    symbol represents out-of-vocabulary words. Null and duplicate `doc_id` values in `target_ids`
    are ignored, and `max_broadcast` does not affect the scores.
    """
    with scratch(docs.sparkSession) as write_temp:
        blocks = write_temp(_encode_blocks(docs), **_BLOCK_WRITE_OPTIONS)
        corpus = materialize(
            _with_target_flags(blocks, target_ids), **_BLOCK_WRITE_OPTIONS
        )
    doc_stats = corpus.select(inline(arrays_zip("is_target", "n_tokens")))
    n_tokens, n_docs, n_target_tokens, n_target_docs = doc_stats.selectExpr(
        "coalesce(sum(n_tokens), 0)",
        "count(*)",
        "coalesce(sum(n_tokens) FILTER (WHERE is_target), 0)",
        "count_if(is_target)",
    ).first()
    with scratch(docs.sparkSession) as write_temp:
        approx_counts = write_temp(_estimate_ngram_counts(corpus, settings.order))
        vocab_size = max(approx_counts.filter(is_word(col("key"))).count(), 1) + 1
        frequent_counts = _count_selected_ngrams(
            corpus, _select_frequent_keys(approx_counts, max_broadcast), settings.order
        )

    priors = settings.priors(vocab_size)
    size_ratio = max(n_tokens, 1) / max(n_target_tokens, 1)
    target = Smoothing(n_target_tokens, n_target_docs, vocab_size, priors)
    background = Smoothing(n_tokens, n_docs, vocab_size, priors * size_ratio)
    broadcast_counts = broadcast_with_code(docs.sparkSession, frequent_counts)
    return NgramModelPair(settings.order, target, background, broadcast_counts, corpus)


def score_corpus(models: NgramModelPair) -> DataFrame:
    """Score each document in the training corpus using leave-one-out counts.

    Returns `doc_id`, `is_target`, `n_tokens`, `target_loss` and `background_loss` (both in bits per
    token), and their difference, `score`. A null or empty text has only the end-of-document token,
    and long texts are not truncated. Each row is counted and scored separately regardless of its
    ID, and identical rows get identical scores. Other columns are ignored, and an empty corpus
    returns no rows. If there are no target documents, the target model is uniform.
    """

    def get_shard_totals(shard: int) -> DataFrame:
        key_window = Window.partitionBy("key")
        total_cols = (
            F.sum(name).over(key_window).alias(name)
            for name in ("target", "background")
        )
        rare_counts = _count_rare_ngrams(models.corpus, models, shard)
        totals = rare_counts.select(
            "block", "place", *total_cols, col("background").alias("own")
        )
        # Skip the many n-grams that occur in only one block: the local count is already the total.
        return totals.filter("background > own").drop("own")

    return _score_blocks(models.corpus, get_shard_totals, models, in_corpus=True)


def score_new_documents(docs: DataFrame, models: NgramModelPair) -> DataFrame:
    """Score documents outside the training corpus. See `score_corpus`; `is_target` is omitted."""
    with scratch(docs.sparkSession) as write_temp:
        blocks = write_temp(_encode_blocks(docs), **_BLOCK_WRITE_OPTIONS)
        new_blocks = blocks.withColumn(
            "is_target", array_repeat(lit(False), F.size("doc_id"))
        )

        def get_shard_totals(shard: int) -> DataFrame:
            lookup_keys = _count_rare_ngrams(new_blocks, models, shard).select(
                "key", "block", "place"
            )
            corpus_counts = _sum_counts(
                _count_rare_ngrams(models.corpus, models, shard)
            )
            return lookup_keys.join(corpus_counts.hint("merge"), "key").drop("key")

        return _score_blocks(
            new_blocks, get_shard_totals, models, in_corpus=False
        ).drop("is_target")


def _encode_blocks(docs: DataFrame) -> DataFrame:
    """Return one row per `block` of documents, with its `doc_id`s and `encode_documents` output."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            encoded = {
                name: [value]
                for name, value in encode_documents(split_words(batch["text"])).items()
            }
            yield pa.record_batch({"doc_id": doc_ids} | encoded)

    return (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .mapInArrow(
            encode_batches,
            "doc_id array<long>, n_tokens array<long>, hashes binary, codes binary",
        )
        .withColumn("block", monotonically_increasing_id())
    )


def _with_target_flags(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    targets = target_ids.select("doc_id").distinct().withColumn("listed", lit(True))
    block_docs = blocks.select("block", posexplode("doc_id").alias("place", "doc_id"))
    flags = collect_sorted(isnotnull("listed"), "place").alias("is_target")
    return blocks.join(
        block_docs.join(targets, "doc_id", "left").groupBy("block").agg(flags), "block"
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[dict, NgramBlock]]:
    """Yield each row with its decoded `NgramBlock`. List columns remain Arrow arrays."""
    for batch in batches:
        for record in batch.to_struct_array():
            row = {
                name: (
                    scalar.values
                    if isinstance(scalar, pa.ListScalar)
                    else scalar.as_py()
                )
                for name, scalar in record.items()
            }
            yield row, NgramBlock(row, order)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").sum("target", "background").toDF(*Counts._fields)


def _estimate_ngram_counts(corpus: DataFrame, order: int) -> DataFrame:
    """Return a count `n` per key: exact for unigrams, and a lower bound for longer n-grams.

    Longer n-grams are counted only in blocks where they occur more than once. This keeps the output
    small while still giving the vocabulary size and identifying the frequent n-grams.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _iter_blocks(batches, order):
            keys, counts = np.unique(block.ngrams, return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts}).filter(
                is_word(keys) | (counts > 1)
            )

    return (
        corpus.mapInArrow(count_ngrams, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _select_frequent_keys(approx_counts: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` of the most frequent keys, sorted by key.

    Whole buckets are taken from the top of a log-scale histogram with eight buckets per doubling.
    """
    bucket = floor(8 * log2("n"))
    histogram = sorted(approx_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return np.sort(
        approx_counts.filter(bucket.isin(top_buckets))
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )


def _count_selected_ngrams(corpus: DataFrame, keys: np.ndarray, order: int) -> Counts:
    """Return exact counts for the given sorted keys, pre-aggregating within each partition."""
    broadcast_keys = corpus.sparkSession.sparkContext.broadcast(keys)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counts(
            broadcast_keys.value, *np.zeros((2, len(broadcast_keys.value)), np.int64)
        )
        for _, block in _iter_blocks(batches, order):
            block_counts = block.counts()
            found, indices = lookup_sorted_keys(totals.key, block_counts.key)
            totals.target[indices] += block_counts.target[found]
            totals.background[indices] += block_counts.background[found]
        yield pa.record_batch(totals._asdict()).filter(totals.background > 0)

    return Counts.of_table(
        _sum_counts(corpus.mapInArrow(count_ngrams, _COUNTS_SCHEMA)).toArrow()
    )


def _count_rare_ngrams(
    blocks: DataFrame, models: NgramModelPair, shard: int
) -> DataFrame:
    """Return per-`block` counts for one shard of the n-grams that are not broadcast.

    `place` is the n-gram's index in the block's full array of sorted keys.
    """
    order = models.order
    broadcast_counts = models.common

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _iter_blocks(batches, order):
            block_counts = block.counts()
            indices = np.flatnonzero((block_counts.key >> 1) % _NGRAM_SHARDS == shard)
            indices = indices[
                ~lookup_sorted_keys(
                    broadcast_counts.value.key, block_counts.key[indices]
                )[0]
            ]
            rare_counts = {
                name: column[indices] for name, column in block_counts._asdict().items()
            }
            locations = {"block": np.full(len(indices), row["block"]), "place": indices}
            yield pa.record_batch(rare_counts | locations)

    return blocks.mapInArrow(count_ngrams, f"{_COUNTS_SCHEMA}, block long, place long")


def _encode_block_totals(totals: pa.Table) -> pa.Table:
    """Compress a block's totals into one row of delta-encoded indices and both models' counts."""
    indices, *counts = (
        totals[name].to_numpy() for name in ("place", "target", "background")
    )
    sort_order = np.argsort(indices)
    payload = np.concatenate(
        [
            np.diff(indices[sort_order], prepend=0),
            *(column[sort_order] for column in counts),
        ]
    )
    return pa.table({"block": totals["block"][:1], "reply": [compress_array(payload)]})


def _score_blocks(
    blocks: DataFrame,
    get_shard_totals: Callable[[int], DataFrame],
    models: NgramModelPair,
    in_corpus: bool,
) -> DataFrame:
    """Score the documents in each block.

    `get_shard_totals` returns one shard's corpus-wide counts, keyed by `block` and `place`.
    """
    order = models.order
    broadcast_counts = models.common
    target = models.target
    background = models.background

    def compute_losses(row: dict, block: NgramBlock) -> pa.RecordBatch:
        keys, key_indices = np.unique(block.ngrams, return_inverse=True)
        counts = broadcast_counts.value.look_up(keys)
        doc_counts = 0
        for payload in row["replies"] or ():
            deltas, *shard_counts = decompress_array(payload.as_py(), np.int64).reshape(
                3, -1
            )
            counts[:, np.cumsum(deltas)] = shard_counts
        if in_corpus:
            counts = np.maximum(counts, block.counts()[1:])
            doc_counts = block.own_counts(key_indices)
        result = {name: row[name] for name in ("doc_id", "is_target", "n_tokens")}
        for name, model, model_counts, is_held_out in (
            ("target_loss", target, counts[0], block.is_target),
            (
                "background_loss",
                background,
                counts[1],
                np.full(len(block.lengths), in_corpus),
            ),
        ):
            adjusted_counts = (
                model_counts[key_indices] - doc_counts * is_held_out[block.owner]
            )
            result[name] = model.mean_losses(block, adjusted_counts, is_held_out)
        return pa.record_batch(result)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(compute_losses, _iter_blocks(batches, order))

    with scratch(blocks.sparkSession) as write_temp:
        encoded_shards = (
            get_shard_totals(shard)
            .groupBy("block")
            .applyInArrow(_encode_block_totals, "block long, reply binary")
            for shard in range(_NGRAM_SHARDS)
        )
        encoded_totals = reduce(
            DataFrame.union,
            [write_temp(shard, **_BLOCK_WRITE_OPTIONS) for shard in encoded_shards],
        )
        totals_by_block = encoded_totals.groupBy("block").agg(
            collect_list("reply").alias("replies")
        )
        blocks_with_totals = blocks.join(totals_by_block.hint("merge"), "block", "left")
        scored = materialize(
            blocks_with_totals.mapInArrow(score_batches, _LOSSES_SCHEMA)
        )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))
