"""Homomorphic multiset hashes of paragraphs (Bellare and Micciancio, 1997), as SQL expressions.

Each paragraph is hashed to a vector of LANES signed 16-bit integers, and a fingerprint is the sum
of these vectors modulo 2^32. Fingerprints are therefore order-independent but sensitive to
duplicates, and paragraphs can be added or removed without reading the rest of the text. The sum is
also a random projection of the paragraph counts, so it can be used to estimate text similarity.

Fingerprints detect accidental changes; they are too short to resist deliberate collision attacks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from openbell.functions.arrays import array_sum, collect_sorted
from openbell.functions.numeric import as_column
from openbell.llm.text import let, sanitize_text

LANES = 64
MODULUS = 2**32

_ENTRY_BITS = 16


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text, treating each non-empty line as a paragraph.

    A null or empty text has no paragraphs and returns all zeros. This is a row-level expression,
    so duplicate rows, empty DataFrames and other columns are unaffected.
    """
    return add_paragraphs(array_repeat(lit(0).cast("long"), LANES), text)


def add_paragraphs(lanes: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of `text` to a fingerprint."""
    return _update(as_column(lanes), text, 1)


def delete(lanes: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of `text` from a fingerprint, once per occurrence."""
    return _update(as_column(lanes), text, -1)


def _update(lanes: Column, text: Column | str, sign: int) -> Column:
    paragraphs = array_remove(split(sanitize_text(text), r"[\r\n]"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def apply_digest(acc: Column, digest: Column) -> Column:
        def update_lane(total: Column, lane_idx: Column) -> Column:
            lane_hash = shiftright(xxhash64(lane_idx, digest), 64 - _ENTRY_BITS)
            return (total + sign * lane_hash).bitwiseAND(MODULUS - 1)

        return transform(acc, update_lane)

    return aggregate(digests, lanes, apply_digest)


def estimate_cosine_similarity(
    left_lanes: Column | str, right_lanes: Column | str
) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts from fingerprints.

    Equal fingerprints return exactly 1, and an empty text against a non-empty one returns 0. The
    standard error is at most 1/8, provided no paragraph is repeated tens of thousands of times.
    """

    def to_signed(lanes: Column) -> Column:
        half = MODULUS // 2
        return transform(lanes, lambda x: ((x + half) % MODULUS - half).cast("double"))

    def dot(left: Column, right: Column) -> Column:
        return array_sum(zip_with(left, right, lambda x, y: x * y))

    def compute_cosine(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        similarity = try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))
        return when(a == b, 1.0).otherwise(
            least(greatest(similarity, lit(0.0)), lit(1.0))
        )

    return let(
        array(to_signed(as_column(left_lanes)), to_signed(as_column(right_lanes))),
        compute_cosine,
    )


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per lane."""
    return lower(array_join(transform(lanes, lambda x: lpad(F.hex(x), 8, "0")), ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint from a hex string produced by `to_hex`."""
    lanes = regexp_extract_all(hex_string, lit(".{8}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def aggregate_fingerprints(
    docs: DataFrame, group_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Compute one `fingerprint` per group, to compare datasets regardless of order or partitioning.

    Sums are pre-aggregated before the shuffle, so groups can be of any size. Null keys form their
    own group.
    """
    lane_values = docs.select(
        *group_cols, posexplode(fingerprint(text_col)).alias("_lane", "_entry")
    )
    modular_sum = (F.sum(col("_entry").cast("decimal(28, 0)")) % MODULUS).cast("long")
    lane_sums = lane_values.groupBy(*group_cols, "_lane").agg(
        modular_sum.alias("_entry")
    )
    return lane_sums.groupBy(*group_cols).agg(
        collect_sorted("_entry", "_lane").alias("fingerprint")
    )
