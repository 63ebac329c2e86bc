"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. *Prefilter.* Count the shingles unique to each document. Most documents have too many to reach
   the similarity threshold with any other, so their shingle sets are never stored.
2. *Group.* Deduplicate identical sets, then compare each set with one leader per min-hash and merge
   it into the leader's group if they match. Every group is therefore connected, and a million
   near-duplicates cost only a few million comparisons.
3. *Build the matrix.* Store each group's union as (shingle, group) entries and keep the shingles
   that occur in multiple groups. Partition similar documents into shards of bounded size.
4. *Search.* Within a shard, a document's overlap with a group's union gives an upper bound on its
   similarity to the members, so groups below the threshold are pruned. Each document first searches
   its own shard, which catches matches missed by a large cluster's leaders. It then probes the
   other shards where a larger group shares one of its rarest shingles.

Grouping is only an optimization: the search finds any pairs it misses. Shingles are compared by
64-bit hash, which is the only approximation.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from openbell.functions.numeric import integer_divide
from openbell.llm.components import find_connected_components
from openbell.llm.shingles import SimilarityConfig
from openbell.llm.text import deduplicate_documents, split_batches, sanitize_text
from openbell.llm.token_groups import link_documents, link_groups
from openbell.operators.joins import with_group_aggregate
from openbell.sources.files import materialize, scratch

SHARD_SHINGLES = 200_000

# Fixed load per document on top of its shingle count; bounds the number of documents per shard.
_DOCUMENT_OVERHEAD = 100
# Multiplying by an odd number permutes 64-bit hashes; each permutation gives one min-hash.
_PERMUTATIONS = np.array(
    [[0x2545F4914F6CDD1D], [0x5851F42D4C957F2D], [0x369DEA0F31A53F85]]
)
_HASH_LIST = pa.list_(pa.int64())
_GROUP_LINKS_SCHEMA = "group_id long, other_id long"
_LINKS_SCHEMA = "doc_id long, other_id long, n_common long, n_union long"

Materializer = Callable[[DataFrame], DataFrame]


class SimilarPairs(NamedTuple):
    """Self-join result. Documents with identical shingle sets are represented by their smallest id.

    Attributes:
        links: One row per similar pair of distinct sets: `doc_id` < `other_id`, and `jaccard`.
        copies: Maps each duplicate `doc_id` to its representative, `original`.
    """

    links: DataFrame
    copies: DataFrame


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the smallest id in its cluster) for each `doc_id`.

    Texts that are null or contain no words have no shingles and never match, even with each other.
    Long texts are not truncated. Rows with the same `doc_id` are deduplicated to their maximum
    text, and rows with a null `doc_id` are dropped. Other columns are ignored, and empty input
    gives empty output. `shard_shingles` sizes the search tasks and does not affect the result.
    """

    def search_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return link_groups(queries, candidates, similarity)

    with scratch(docs.sparkSession) as keep:
        sets, duplicates, distinct_sets = _deduplicate_shingle_sets(
            docs, similarity, keep
        )
        groups = find_connected_components(
            duplicates.union(_leader_links(distinct_sets, similarity, keep)), keep
        )
        members = _with_shared_shingles(
            _remap_groups(distinct_sets, groups), similarity, keep
        )
        shards = keep(_assign_shards(members, shard_shingles))
        local_edges = shards.groupBy("shard").applyInArrow(
            lambda shard: search_shard(shard, shard), _GROUP_LINKS_SCHEMA
        )
        local_components = find_connected_components(local_edges, keep)
        ranked = keep(_with_group_rank(_remap_groups(shards, local_components)))
        cogrouped = _cogroup_queries_with_shards(
            ranked, similarity, shard_shingles, keep
        )
        cross_shard_components = find_connected_components(
            cogrouped.applyInArrow(search_shard, _GROUP_LINKS_SCHEMA), keep
        )

        clusters = reduce(
            _remap_groups, (groups, local_components, cross_shard_components), sets
        )
        return materialize(
            clusters.selectExpr("doc_id", "n_shingles", "group_id AS component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate cluster, the one with the smallest id, with all its columns."""
    representative_ids = (
        find_duplicate_clusters(docs, similarity)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_documents(docs).join(
        representative_ids, docs["doc_id"] == representative_ids["doc_id"], "left_semi"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_shingles: int = SHARD_SHINGLES,
) -> SimilarPairs:
    """Return the similar pairs for inspection. Edge cases follow `find_duplicate_clusters`.

    Each query is also compared with its own group. A cluster of n distinct near-duplicates has up
    to n^2 / 2 pairs, so `find_duplicate_clusters` is far cheaper if only the clusters are needed.
    """

    def search_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return link_documents(queries, candidates, similarity)

    with scratch(docs.sparkSession) as keep:
        _, duplicates, distinct_sets = _deduplicate_shingle_sets(docs, similarity, keep)
        groups = find_connected_components(
            _leader_links(distinct_sets, similarity, keep), keep
        )
        singletons = _assign_shards(
            _with_shared_shingles(distinct_sets, similarity, keep), shard_shingles
        )
        shards = keep(_remap_groups(_with_group_rank(singletons), groups))
        local_edges = shards.groupBy("shard").applyInArrow(
            lambda shard: search_shard(shard, shard), _LINKS_SCHEMA
        )
        cross_shard_edges = _cogroup_queries_with_shards(
            shards, similarity, shard_shingles, keep
        ).applyInArrow(search_shard, _LINKS_SCHEMA)
        edges = local_edges.union(cross_shard_edges).distinct()
        links = edges.selectExpr("doc_id", "other_id", "n_common / n_union AS jaccard")
        return SimilarPairs(materialize(links), materialize(duplicates))


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the duplicate-to-original mapping, and the distinct sets.

    The last two cover only sets that pass the prefilter. Each set starts in its own group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.where(isnotnull("doc_id"))
    sets = keep(
        _prefilter_sets(
            texts, keep(_count_unique_shingles(texts, similarity)), similarity
        )
    )
    sets = sets.withColumn("group_id", F.col("doc_id"))
    candidates = sets.where(isnotnull("digest"))
    digests = candidates.select("doc_id", "digest")
    duplicates = with_group_aggregate(
        digests, "original", F.min, "doc_id", ["digest"], "doc_id"
    )
    duplicates = keep(
        duplicates.where("doc_id != original").select("doc_id", "original")
    )
    return sets, duplicates, candidates.join(duplicates, "doc_id", "left_anti")


def _remap_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace the `group_id` of each merged group with the root of its component."""
    merged = rows.join(roots.toDF("group_id", "root"), "group_id", "left")
    return merged.withColumn("group_id", coalesce("root", "group_id")).drop("root")


def _count_unique_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_unique`, a lower bound on the number of shingles unique to each document.

    The sample only needs to slightly exceed the share of unique shingles a matching document can
    have. Sampling by hash is consistent across documents; unsampled shingles are assumed shared.
    """
    sample_percent = np.uint64(10 + (100 - similarity.percent) * 11 // 10)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sampled = [
                shingles[shingles.view(np.uint64) % np.uint64(100) < sample_percent]
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            yield batch.select(["doc_id"]).append_column(
                "shingles", pa.array(sampled, _HASH_LIST)
            )

    return (
        texts.mapInArrow(sample_shingles, "doc_id long, shingles array<long>")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_unique"))
    )


def _prefilter_sets(
    texts: DataFrame, unique_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's set size and, if it could match, its set, digest and min-hashes."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            is_candidate = (sizes > 0) & similarity.may_link(
                sizes - batch["n_unique"].to_numpy(), sizes
            )

            def map_candidates(func: Callable, dtype: pa.DataType) -> pa.Array:
                return pa.array(
                    [func(s) if ok else None for s, ok in zip(sets, is_candidate)],
                    dtype,
                )

            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_unique": batch["n_unique"],
                    "n_shingles": sizes,
                    "shingles": map_candidates(np.asarray, _HASH_LIST),
                    "digest": map_candidates(xxhash.xxh3_128_digest, pa.binary()),
                    "min_hashes": map_candidates(
                        lambda s: (s * _PERMUTATIONS).min(axis=1), _HASH_LIST
                    ),
                }
            )

    # The count for a duplicated doc_id combines several texts, so it is not a valid lower bound.
    n_unique = coalesce(when(F.col("n_rows") == 1, F.col("n_unique")), lit(0))
    return (
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"), count("*").alias("n_rows"))
        .join(unique_counts, "doc_id", "left")
        .select("doc_id", "text", n_unique.alias("n_unique"))
        .mapInArrow(
            compute_signatures,
            "doc_id long, n_unique long, n_shingles long, "
            "shingles array<long>, digest binary, min_hashes array<long>",
        )
    )


def _leader_links(
    sets: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return edges from each set to the matching leaders of its min-hash buckets.

    The leader is the set with the fewest unique shingles (e.g. the source text of the others),
    since it matches the most members. To diversify leaders, ties are broken by largest set for the
    first min-hash, regardless of size for the second, and by smallest set for the third.
    """
    tiebreaker = (F.col("number") - 1) * F.col("n_shingles")
    sort_key = struct("n_unique", tiebreaker, "doc_id", "n_shingles").alias("standing")
    keyed = sets.select("*", posexplode("min_hashes").alias("number", "key"))
    keyed = keyed.select("doc_id", "key", sort_key)
    with_leader = with_group_aggregate(
        keyed, "leader", F.min, "standing", ["key"], "doc_id"
    )
    sizes = F.col("standing.n_shingles"), F.col("leader.n_shingles")
    candidate_pairs = keep(
        with_leader.where(similarity.links(least(*sizes), *sizes))
        .select("doc_id", F.col("leader.doc_id").alias("leader_id"))
        .where("doc_id != leader_id")
        .distinct()
    )
    shingles = sets.select("doc_id", "shingles")
    doc_set = F.col("shingles")
    leader_set = F.col("leader_shingles")
    counts = (
        size(col).cast("long")
        for col in (array_intersect(doc_set, leader_set), doc_set, leader_set)
    )
    return (
        candidate_pairs.join(shingles, "doc_id")
        .join(shingles.toDF("leader_id", "leader_shingles"), "leader_id")
        .where(similarity.links(*counts))
        .select("doc_id", "leader_id")
    )


def _with_shared_shingles(
    sets: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return sets that could match another group, keeping only shared shingles, rarest first."""
    exploded = sets.select(
        "doc_id", "group_id", "n_shingles", explode("shingles").alias("shingle")
    )
    matrix = exploded.select("shingle", "group_id").distinct()
    shared = keep(matrix.groupBy("shingle").agg(count("*").alias("n")).where("n > 1"))
    rarest_first = sort_array(collect_list(struct("n", "shingle")))["shingle"]
    return keep(
        exploded.join(shared, "shingle")
        .groupBy("doc_id", "group_id", "n_shingles")
        .agg(rarest_first.alias("shingles"))
        .where(similarity.may_link(size("shingles").cast("long"), F.col("n_shingles")))
    )


def _assign_shards(members: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign each set to a `shard` of bounded load, usually co-locating similar sets."""
    with_load = members.withColumn("load", size("shingles") + _DOCUMENT_OVERHEAD)
    n_bins = 1 + (with_load.agg(F.sum("load")).first()[0] or 0) // shard_shingles
    binned = with_load.select(
        "doc_id", "load", pmod(array_min("shingles"), n_bins).alias("bin")
    )
    salted = _in_parts(binned, "bin", shard_shingles)
    shards = salted.select(
        "doc_id", (F.col("part") * n_bins + F.col("bin")).alias("shard")
    )
    return with_load.join(shards, "doc_id")


def _with_group_rank(members: DataFrame) -> DataFrame:
    """Add a `rank` column that orders groups by total load, then by id."""
    with_group_load = with_group_aggregate(
        members, "group_load", F.sum, "load", ["group_id"], "doc_id"
    )
    return with_group_load.withColumn("rank", struct("group_load", "group_id")).drop(
        "group_load"
    )


def _in_parts(rows: DataFrame, key: str, target_load: int) -> DataFrame:
    """Salt each key with a `part` number so that each part has at most about `target_load`."""
    totals = with_group_aggregate(rows, "total", F.sum, "load", [key], "doc_id")
    salt = pmod(xxhash64("doc_id", key), ceil(F.col("total") / target_load))
    return totals.select("doc_id", key, salt.alias("part"))


def _cogroup_queries_with_shards(
    members: DataFrame,
    similarity: SimilarityConfig,
    shard_shingles: int,
    keep: Materializer,
) -> PandasCogroupedOps:
    """Cogroup queries with other shards. Members of lower-ranked groups query higher-ranked ones.

    Prefix filtering selects the shards to probe: similar sets must share a shingle in their
    prefixes. To handle skew, a hot shard is replicated and its queries are split across replicas.
    """
    min_overlap = integer_divide(similarity.percent * F.col("n_shingles") + 99, 100)
    prefix = F.slice("shingles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    probes = members.select(
        "doc_id", "load", "rank", "shard", explode(prefix).alias("shingle")
    )
    inverted_index = probes.groupBy("shingle", "shard").agg(
        F.max("rank").alias("top_rank")
    )
    prefix_matches = probes.withColumnRenamed("shard", "home").join(
        inverted_index, "shingle"
    )
    routes = prefix_matches.where("shard != home AND rank < top_rank")
    routes = keep(routes.select("doc_id", "load", "shard").distinct())
    routes = keep(_in_parts(routes, "shard", shard_shingles))

    columns = ["doc_id", "group_id", "n_shingles", "shingles"]
    queries = routes.join(members.select(*columns), "doc_id")
    tasks = routes.select("shard", "part").distinct().toDF("host", "copy")
    replicas = (
        members.select("shard", *columns).toDF("host", *columns).join(tasks, "host")
    )
    return queries.groupBy("shard", "part").cogroup(replicas.groupBy("host", "copy"))
