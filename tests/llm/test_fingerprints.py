import hashlib
import random
import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, lit

from openbell.llm import fingerprints
from openbell.llm.fingerprints import (
    LANES,
    MODULUS,
    fingerprint,
    estimate_cosine_similarity,
)
from tests.helpers import assert_same_rows, plan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    add_clashing_columns,
)


def expected_lanes(text: str | None) -> list[int]:
    """Compute the expected fingerprint without Spark.

    Spark's xxhash64 starts from the seed 42 and uses each value's hash as the next seed.
    """
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(LANES)
    ]
    lanes = np.zeros(LANES, np.int64)
    for paragraph in re.findall("[^\r\n]+", text or ""):
        digest = hashlib.sha256(paragraph.encode()).digest()
        hashes = np.array(
            [xxhash.xxh64_intdigest(digest, seed) for seed in seeds], np.uint64
        )
        lanes += hashes.view(np.int64) >> 48
    return (lanes % MODULUS).tolist()


def evaluate(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_fingerprint_is_sum_of_paragraph_vectors(spark):
    docs = add_clashing_columns(
        make_dataframe(spark, enumerate(EDGE_CASE_TEXTS))
    ).repartition(2)
    actual_df = docs.select(
        "doc_id", fingerprints.from_hex(fingerprints.to_hex(fingerprint("text")))
    )
    assert_same_rows(
        actual_df.collect(), enumerate(map(expected_lanes, EDGE_CASE_TEXTS))
    )
    assert not re.search("Python|Arrow|Pandas", plan_text(actual_df))
    assert docs.limit(0).select(fingerprint("text")).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ("a\nb\nb", "b\r\n\r\na\nb\n", "a\nb", "a b b")
    original, reordered, *others = evaluate(
        spark, *(fingerprint(lit(text)) for text in texts)
    )
    assert original == reordered and original not in others


def test_incremental_updates_match_full_recompute(spark):
    after_delete = fingerprints.delete(fingerprint(lit("a\nb\nb\nc")), lit("b\nc"))
    updated = fingerprints.add_paragraphs(after_delete, lit("d\na"))
    emptied = fingerprints.delete(updated, lit("a\na\nb\nd"))
    assert evaluate(spark, updated, emptied) == (
        expected_lanes("a\nb\nd\na"),
        [0] * LANES,
    )


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    rng, rows = random.Random(0), []
    for n_common in (0, 5, 9, 10) * 30:
        lines = [generate_text(rng, 6) for _ in range(20)]
        rows.append(
            (
                n_common / 10,
                "\n".join(lines[:10]),
                "\n".join(lines[10 - n_common :][:10]),
            )
        )
    pairs_df = spark.createDataFrame(rows, "share double, one string, other string")
    means_df = pairs_df.groupBy("share").agg(
        avg(estimate_cosine_similarity(fingerprint("one"), fingerprint("other")))
    )
    for overlap, mean in means_df.collect():
        assert mean == pytest.approx(overlap, abs=0.08)

    empty = fingerprint(lit(None))
    non_empty = fingerprint(lit("a"))
    assert evaluate(
        spark,
        estimate_cosine_similarity(empty, empty),
        estimate_cosine_similarity(empty, non_empty),
    ) == (1.0, 0.0)


def test_aggregated_fingerprint_matches_concatenated_texts(spark):
    docs = make_dataframe(
        spark, [(1, "a\nb", "en"), (1, "a\nb", "en"), (2, None, "en"), (3, "c", None)]
    )
    aggregated_df = fingerprints.aggregate_fingerprints(
        add_clashing_columns(docs), ["lang"]
    )
    expected = [("en", expected_lanes("a\na\nb\nb")), (None, expected_lanes("c"))]
    assert_same_rows(aggregated_df.collect(), expected)
