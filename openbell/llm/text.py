"""Shared helpers for corpus operators: text column expressions and executor-side tokenization."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from openbell.functions.numeric import as_column
from openbell.sources.files import unique_name

SLICE_BYTES = 2 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 64
_WIDE_SEPARATOR = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_ASCII_FOLDING = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
).lower()


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def map_texts(
    text: Column | str, func: Callable[[str], Any], return_type: str
) -> Column:
    """Apply `func` to the full text of each row using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return map_batch(sanitize_text(text))


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object and its class via cloudpickle, so executors need not install it."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def deduplicate_documents(
    docs: DataFrame, order_by: Column | str = "text"
) -> DataFrame:
    """Keep the row with the highest `order_by` value per `doc_id`, dropping null IDs."""
    row_num_col = unique_name("place")
    window = Window.partitionBy("doc_id").orderBy(desc(order_by))
    ranked = docs.where(isnotnull("doc_id")).withColumn(
        row_num_col, row_number().over(window)
    )
    return ranked.where(col(row_num_col) == 1).drop(row_num_col)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `target_bytes` of `text` to bound memory use."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i consists of `spellings[codes[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word in every text as a flat array."""
        return self.spelling_hashes()[self.codes]

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across machines."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def normalize_ascii(text: str) -> bytes:
    """Encode as UTF-8, lowercase A-Z and replace non-alphanumeric ASCII characters with spaces."""
    return text.encode().translate(_ASCII_FOLDING)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-folded runs of Unicode letters and digits."""
    normalized = [
        normalize_ascii(
            text if text.isascii() else _WIDE_SEPARATOR.sub(" ", text.casefold())
        )
        for text in texts.to_pylist()
    ]
    return split_words(pa.array(normalized, pa.large_binary()).view(pa.large_string()))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive word hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows *= HASH_MULTIPLIER
        windows += hashes[shift : shift + len(windows)]
    return windows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_matching_indices(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all i and j with `sorted_keys[i] == queries[j]`. The sorted keys may repeat."""
    starts = np.searchsorted(sorted_keys, queries, "left")
    counts = np.searchsorted(sorted_keys, queries, "right") - starts
    query_idx = np.repeat(np.arange(len(queries)), counts)
    return (starts - lengths_to_offsets(counts)[:-1])[query_idx] + np.arange(
        len(query_idx)
    ), query_idx
