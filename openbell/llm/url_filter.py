"""URL filtering using explicit rules and reputation propagated over the host link graph.

Trust is personalised PageRank from trusted seeds (Gyongyi et al., 2004), assuming good hosts link
to good hosts. Distrust is the same from blocked seeds on the reversed graph (Krishnan and Raj,
2006), penalising hosts that link to bad hosts. Only DataFrame operations are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from openbell.functions.numeric import as_column
from openbell.llm.text import sanitize_text
from openbell.operators.joins import broadcast_if_small, with_group_aggregate
from openbell.sources.files import materialize, scratch

ALLOW, BLOCK = "allow", "block"
EDGES_PER_TASK = 200_000

_STEPS_PER_CHECKPOINT = 5
# HTML comments and scripts are matched only to skip them; they leave the capture group empty.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?=\s)(?![^<>]*\srel\s*=[^<>=]*nofollow)[^<>]*?\shref\s*=\s*[\"']?(?:https?:)?//"
    r"([^/?#\"'\s<>]+))"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation parameters and the threshold for blocking a host.

    Every seed contributes a weight of 1, so scores do not shrink as the graph grows. In each of
    `steps` iterations, a host distributes the fraction `damping` of its score to its neighbours in
    proportion to edge weight. A non-seed host is blocked if `distrust - trust >= threshold`.
    """

    damping: float = 0.85
    steps: int = 20
    threshold: float = 0.05


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _lower_ascii(regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no `://`."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_in_domain(host: Column | str, domain: str) -> Column:
    """Check whether `host` is `domain` or one of its subdomains."""
    return (as_column(host) == domain) | as_column(host).endswith(f".{domain}")


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Build a host edge list (`source`, `target`, `weight`) from each page's `url` and `html`.

    The weight is the number of rows that link the two hosts. Same-host links, nofollow links and
    links inside comments or scripts are excluded.
    """
    linked_hosts = regexp_extract_all(sanitize_text("html"), lit(_LINKED_HOST), 1)
    targets = array_distinct(transform(linked_hosts, _lower_ascii))
    return (
        pages.select(url_host("url").alias("source"), explode(targets).alias("target"))
        .filter("source != '' AND target != '' AND source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def select_seed_hosts(
    pages: DataFrame, trusted_domains: Sequence[str], blocked_words: Sequence[str]
) -> DataFrame:
    """Select seed hosts from `pages`: blocked by hostname keyword, otherwise trusted by domain."""
    hosts = pages.select(url_host("url").alias("host")).distinct()
    is_blocked = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(list(blocked_words))
    )
    domain_matches = array(
        lit(False), *(is_in_domain("host", domain) for domain in trusted_domains)
    )
    verdict = when(is_blocked, BLOCK).when(array_contains(domain_matches, True), ALLOW)
    return hosts.withColumn("verdict", verdict).dropna()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute `trust`, `distrust` and `verdict` for every `host` reached from a seed.

    Seeds keep their verdict, and a host seeded as both allowed and blocked is blocked. Duplicate
    links are summed; links with a null field or a non-positive weight are ignored. Scores that
    reach a dangling node are not redistributed.

    Args:
        links: Edge list with `source`, `target` and `weight` columns.
        seeds: Seed hosts with `host` and `verdict` columns.
        edges_per_task: Hosts with more edges are salted across tasks to reduce skew. Does not
            affect the result.
    """
    damping = config.damping
    with scratch(links.sparkSession) as checkpoint:
        valid_seeds = seeds.filter(
            col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
        )
        seeds = checkpoint(
            valid_seeds.groupBy("host").agg(F.max("verdict").alias("kind"))
        )
        edges = checkpoint(
            _build_propagation_edges(
                checkpoint(links.select("source", "target", "weight")), edges_per_task
            )
        )
        host_salts = checkpoint(edges.select("kind", "host", "part").distinct())

        restart_scores = seeds.select("kind", "host", lit(1 - damping).alias("score"))
        scores = restart_scores
        for step in range(1, config.steps + 1):
            scored_edges = scores.join(host_salts, ["kind", "host"]).join(
                edges, ["kind", "host", "part"]
            )
            contributions = scored_edges.select(
                "kind", "neighbour", damping * col("score") * col("share")
            )
            grouped = restart_scores.union(contributions).groupBy("kind", "host")
            scores = grouped.agg(F.sum("score").alias("score"))
            if step % _STEPS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)

        totals = scores.groupBy("host").pivot("kind", [ALLOW, BLOCK]).sum("score")
        totals = (
            totals.toDF("host", "trust", "distrust")
            .fillna(0.0)
            .join(seeds, "host", "left")
        )
        should_block = col("distrust") - col("trust") >= config.threshold
        verdict = coalesce("kind", when(should_block, BLOCK).otherwise(ALLOW))
        return materialize(
            totals.select("host", "trust", "distrust", verdict.alias("verdict"))
        )


def _build_propagation_edges(links: DataFrame, edges_per_task: int) -> DataFrame:
    """Build salted `host` to `neighbour` edges per `kind`, with normalised weights in `share`."""
    forward = (lit(ALLOW), "source", "target")
    backward = (lit(BLOCK), "target", "source")
    directions = stack(lit(2), *forward, *backward).alias("kind", "host", "neighbour")
    edges = links.dropna().filter("weight > 0").select(directions, "weight")
    for name, value in (("total", col("weight")), ("degree", lit(1))):
        edges = with_group_aggregate(
            edges, name, F.sum, value, ["kind", "host"], "neighbour"
        )
    salt = pmod(xxhash64("neighbour"), ceil(col("degree") / edges_per_task))
    share = col("weight") / col("total")
    return edges.select(
        "kind", "host", salt.alias("part"), "neighbour", share.alias("share")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], reputation: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each row's `url`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    the host's reputation is used, and unknown hosts are allowed. A null URL, or one without `://`,
    has an empty host and path. All rows are preserved, including duplicates, and existing columns
    with the added names are overwritten.
    """
    parsed = pages.select(
        struct("*").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    by_precedence = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    )
    rule_matches = (
        when(
            is_in_domain("host", rule.host) & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in by_precedence
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": best_match[0],
        "verdict": coalesce(best_match[1], "verdict", lit(ALLOW)),
        "trust": coalesce("trust", lit(0.0)),
        "distrust": coalesce("distrust", lit(0.0)),
    }
    passthrough_cols = (
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_cols
    )
    host_lookup = broadcast_if_small(
        reputation.select("host", "trust", "distrust", "verdict")
    )
    joined = parsed.join(host_lookup, "host", "left")
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )
