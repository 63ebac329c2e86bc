import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from openbell.llm import jaccard_join, plans, sql
from openbell.llm.components import find_connected_components
from openbell.llm.jaccard_join import (
    drop_near_duplicates,
    find_duplicate_clusters,
    find_similar_pairs,
)
from openbell.llm.shingles import SimilarityConfig
from openbell.llm.token_groups import TokenGroupMatrix
from openbell.sources.files import scratch
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    query,
    add_clashing_columns,
    apply_random_edits,
)


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = (
            roots
            if low == high
            else {n: low if r == high else r for n, r in roots.items()}
        )
    return roots


def all_pairs(texts: dict, similarity: SimilarityConfig) -> tuple[dict, list[tuple]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[i : i + similarity.words]) for i in starts}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(sorted(shingles.items()), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)
    ]
    return shingles, edges


def brute_force(texts: dict, similarity: SimilarityConfig) -> list[tuple]:
    shingles, edges = all_pairs(texts, similarity)
    return [
        (i, len(shingles[i]), root)
        for i, root in find_component_roots(shingles, edges).items()
    ]


def make_adversarial_corpus() -> dict[int, str | None]:
    """Build near-threshold duplicate clusters, an overlap chain and texts sharing boilerplate."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for n_words, n_copies in ((8, 10), (30, 30), (60, 80), (200, 60)):
        base, max_edits = generate_text(rng, n_words), 1 + n_words // 30
        texts += [
            apply_random_edits(rng, base, rng.randint(1, max_edits))
            for _ in range(n_copies)
        ]
    chain = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 60)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(4, 40))}" for _ in range(80)
    ]
    texts += [
        "a b c d e f g h",
        "A B C D E F G",
        *texts[20:30],
        *[texts[40].upper()] * 100,
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=90)]
)
def test_clusters_match_brute_force(spark, similarity):
    texts = make_adversarial_corpus()
    actual_df = find_duplicate_clusters(
        make_dataframe(spark, texts.items()), similarity, shard_shingles=3000
    )
    assert_same_rows(actual_df.collect(), brute_force(texts, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_adversarial_corpus()
    shingles, edges = all_pairs(texts, SimilarityConfig())
    exact_duplicates = {b: a for a, b in reversed(edges) if shingles[a] == shingles[b]}
    expected = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in edges
        if a not in exact_duplicates and b not in exact_duplicates
    ]
    actual = find_similar_pairs(
        make_dataframe(spark, texts.items()), shard_shingles=4000
    )
    assert_same_rows(actual.links.collect(), expected)
    assert dict(actual.copies.collect()) == exact_duplicates


def test_matrix_search_finds_all_clusters_without_leader_links(spark, monkeypatch):
    empty_edges_df = spark.range(0).selectExpr("id", "id")
    monkeypatch.setattr(jaccard_join, "_leader_links", lambda *_: empty_edges_df)
    texts = make_adversarial_corpus()
    actual_df = find_duplicate_clusters(
        make_dataframe(spark, texts.items()), shard_shingles=5000
    )
    assert_same_rows(actual_df.collect(), brute_force(texts, SimilarityConfig()))


def test_merges_large_cluster_without_searching_every_shard(spark, monkeypatch):
    original_in_parts = jaccard_join._in_parts
    row_counts = {}

    def record_row_count(df, key, load):
        row_counts[key] = df.count()
        return original_in_parts(df, key, load)

    monkeypatch.setattr(jaccard_join, "_in_parts", record_row_count)
    rng = random.Random(0)
    base = generate_text(rng, 200)
    docs = make_dataframe(
        spark,
        [(i, apply_random_edits(rng, base, rng.randint(1, 3))) for i in range(3000)],
    )
    clusters_df = find_duplicate_clusters(docs, shard_shingles=30_000)
    assert clusters_df.select("component_id").distinct().collect() == [(0,)]
    assert row_counts["shard"] < 100


def test_plan_matches_sql_and_cleans_up_scratch_tables(spark, data_dir):
    actual_df = plans.near_duplicate_classes(spark, data_dir)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch_*"))
    assert_same_rows(actual_df.collect(), query(data_dir, sql.NEAR_DUPLICATE_CLUSTERS))


def test_matrix_filters_by_group_union_then_verifies_members():
    members = {
        "doc_id": [0, 1, 2, 3],
        "group_id": [7, 7, 8, 9],
        "n_shingles": [4, 4, 4, 3],
        "shingles": [[1, 2, 5, 6], [3, 4, 5, 6], [1, 2, 7, 8], [1, 2, 3]],
    }
    matrix = TokenGroupMatrix(pa.table(members), SimilarityConfig())
    query_shingles = np.array([4, 3, 2, 1])
    assert matrix.qualifying(query_shingles, 4).tolist() == [0, 2]
    assert [matrix.open(group, query_shingles, 4)[0].tolist() for group in (0, 2)] == [
        [],
        [3],
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(random.Random(0), 50)
    other_text = generate_text(random.Random(1), 400)
    rows = [(5, text), (2, text), (2, text), (None, text), (7, None), (8, None)]
    rows += [(9, "z " + text), (9, other_text)]
    docs = add_clashing_columns(make_dataframe(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(), [(2, text), (7, None), (8, None)]
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 300))] * 2
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    with scratch(spark) as checkpoint:
        actual = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), checkpoint
        ).collect()
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])
