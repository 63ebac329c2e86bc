"""Ready-to-run corpus jobs that take a Spark session and a data directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from openbell.llm import cross_entropy, html_content, mixing, quality, url_filter
from openbell.llm.decontamination import find_contamination
from openbell.llm.fingerprints import fingerprint, to_hex
from openbell.llm.jaccard_join import find_duplicate_clusters
from openbell.llm.licenses import find_licenses, format_labels
from openbell.llm.text import sanitize_text
from openbell.llm.token_counts import count_tokens
from openbell.llm.url_filter import ALLOW, BLOCK, Rule
from openbell.sources.readers import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
TRUSTED_DOMAINS = ("edu", "gov", "org")
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "warez",
)

# Sources in each domain; unlisted sources default to "web".
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13"),
    "forums": ("src14", "src15", "src16", "src17"),
    "books": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 40, "news": 25, "forums": 10, "books": 25}
LANGUAGE_WEIGHTS = {"en": 40, "de": 20, "es": 20, "fr": 20}
RECIPE = mixing.MixtureConfig(
    weights={(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    | {
        (domain, lang): w
        for domain in DOMAIN_WEIGHTS
        for lang, w in LANGUAGE_WEIGHTS.items()
    },
    corpus_share=0.9,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top confidence; `base` means a name-only match."""
    matches = col("licenses")
    name_matches = F.filter(matches, lambda match: match["kind"] == "name")
    return find_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["confidence"]), lit(0.0)).alias("score"),
    )


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each document diverges from those labelled high-quality and non-toxic."""
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    models = cross_entropy.fit_models(read_corpus_table(spark, data_dir), target_labels)
    return cross_entropy.score_corpus(models)


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    hex_fingerprint = to_hex(fingerprint("text")).alias("fingerprint")
    return read_corpus_table(spark, data_dir).select("doc_id", hex_fingerprint)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the default URL rules and the pages' host link graph."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_pages(pages, crawl=pages)


def classify_pages(pages: DataFrame, crawl: DataFrame) -> DataFrame:
    """Allow or block pages using the default rules and seed hosts, and the crawl's link graph."""
    seeds = url_filter.select_seed_hosts(pages, TRUSTED_DOMAINS, BLOCKED_HOST_WORDS)
    reputation = url_filter.compute_host_reputation(
        url_filter.build_host_graph(crawl), seeds
    )
    return url_filter.classify_urls(
        pages.select("page_id", "url"), URL_RULES, reputation
    ).drop("url")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = html_content.extract_content(pages, html_content.fit_weights(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def flag_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the closest match."""
    docs = read_corpus_table(spark, data_dir)
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    closest = F.min(struct("distance", "item_id", "start_word", "end_word")).alias(
        "closest"
    )
    match_stats = matches.groupBy("doc_id").agg(count("*").alias("n_items"), closest)
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.*",
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Fit a rule ensemble on the labelled documents, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_rules(read_corpus_table(spark, data_dir), train_labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality and whether it meets the threshold."""
    score = fit_quality_model(spark, data_dir).score()
    scored = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the `domain` that each document's source belongs to."""
    domain_cases = (
        when(col("source").isin(*sources), d) for d, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the default mixture: which documents are sampled, how often, and in what order."""
    return mixing.plan_mixture(with_domain(read_corpus_table(spark, data_dir)), RECIPE)
