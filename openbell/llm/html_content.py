"""Main content extraction from HTML by maximum-scoring subsequence (Pasternack and Roth, 2009).

Let p be the proportion of tokens with a given feature that fall in the main content of labelled
pages. A word scores -ln(1 - p), which is positive, and a tag scores ln(p), which is negative.
Article words therefore score highly and article tags carry a small penalty, while the reverse holds
for boilerplate such as menus. One linear scan finds the token span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from openbell.llm.html_tokens import BLOCK_TAGS, Token, tokenize
from openbell.llm.text import map_texts, sanitize_text

_PRIOR_TOKENS = 10
_MIN_PROPORTION = 1e-4


class Feature(NamedTuple):
    """A class of tokens that share a weight. There are fewer than 1,000, regardless of the input.

    Attributes:
        is_word: True for a word, False for a tag.
        element: The tag name, or the word's enclosing block element; empty for inline tags.
        zone: 'plain', 'link' or 'furniture' (boilerplate).
        region: 'inside' or 'outside' the page's article or main element, or 'unmarked' if the page
            has neither.
    """

    is_word: bool
    element: str
    zone: str
    region: str

    def unmarked(self) -> "Feature":
        """Return the equivalent feature for a page that uses div instead of article and main."""
        element = "div" if self.element in ("article", "main") else self.element
        return self._replace(element=element, region="unmarked")

    def prior(self) -> float:
        """Return the prior probability that a token with this feature is main content."""
        if self.region == "inside" and not (self.is_word and self.zone == "furniture"):
            return 0.99
        if self.region == "outside" or self.zone == "furniture":
            return _MIN_PROPORTION
        if self.zone == "link":
            return 0.2
        return (
            0.7 if self.is_word or self.element in ("", "p", "h1", "h2", "h3") else 0.05
        )


def fit_weights(pages: DataFrame, html_col: str = "html") -> dict[Feature, float]:
    """Fit feature weights on labelled pages, i.e. those with content in an article or main element.

    Each labelled page is counted both with and without these landmarks, so weights are also learned
    for pages that lack them. If there are no labelled pages, the weights come from the priors.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for feature, count in _iter_features(tokenize(page.as_py())):
                    counts[feature] += count
        if counts:
            rows = [
                Feature(*feature)._asdict() | {"n": n} for feature, n in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    totals = (
        pages.select(sanitize_text(html_col).alias("html"))
        .filter(col("html").rlike(r"(?i)<(article|main)\b"))
        .mapInArrow(
            count_features,
            "is_word boolean, element string, zone string, region string, n long",
        )
        .filter("region != 'unmarked'")
        .groupBy(*Feature._fields)
        .sum("n")
    )
    return compute_weights({Feature(*row[:-1]): row[-1] for row in totals.collect()})


def compute_weights(counts: Mapping[Feature, int]) -> dict[Feature, float]:
    """Compute the weight of every feature from its token count in the labelled pages."""
    total_counts = Counter()
    content_counts = Counter()
    for feature, n in counts.items():
        is_boilerplate_word = feature.is_word and feature.zone == "furniture"
        for variant in (feature, feature.unmarked()):
            total_counts[variant] += n
            content_counts[variant] += (
                n if feature.region == "inside" and not is_boilerplate_word else 0
            )

    weights = {}
    zones = ("plain", "link", "furniture")
    regions = ("inside", "outside", "unmarked")
    for feature in map(
        Feature._make, product((True, False), ["", *BLOCK_TAGS], zones, regions)
    ):
        smoothed_count = content_counts[feature] + _PRIOR_TOKENS * feature.prior()
        content_prob = min(
            max(
                smoothed_count / (total_counts[feature] + _PRIOR_TOKENS),
                _MIN_PROPORTION,
            ),
            1 - _MIN_PROPORTION,
        )
        weights[feature] = (
            -math.log1p(-content_prob) if feature.is_word else math.log(content_prob)
        )
    return weights


def extract_content(
    pages: DataFrame, weights: Mapping[Feature, float], html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main content, replacing any existing `text` column.

    Blocks in the highest-scoring span are trimmed and separated by blank lines; ties go to the
    first span. Character references are decoded and whitespace within a block is collapsed.
    Boilerplate inside the span, such as an ad between paragraphs, is removed. Null and
    boilerplate-only pages give an empty string, and long or malformed pages are parsed in full.
    Rows are processed independently, so duplicate rows are preserved and empty input stays empty.
    """
    return pages.withColumn(
        "text",
        map_texts(html_col, lambda html: extract_main_text(html, weights), "string"),
    )


def extract_main_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Extract the text of a page's highest-scoring token span."""
    tokens = tokenize(html)
    start, end = find_max_subarray(
        weights[feature] * count for feature, count in _iter_features(tokens)
    )
    blocks: list[list[str]] = [[]]
    for name, text, context in tokens[start:end]:
        if name in BLOCK_TAGS:
            blocks.append([])
        elif context.zone != "furniture":
            blocks[-1].append(" " if name == "br" else text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, end) of the first maximum-sum subarray, or (0, 0) if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, i + 1), running_sum
    return best_span


def _iter_features(tokens: Sequence[Token]) -> Iterator[tuple[tuple, int]]:
    """Yield each token's `Feature` fields and the number of words or tags it represents."""
    landmarks = {token.setting.landmark for token in tokens if token.text.strip()}
    content_landmark = next(
        (name for name in ("article", "main") if name in landmarks), None
    )
    default_region = "outside" if content_landmark else "unmarked"
    for name, text, (block, landmark, zone) in tokens:
        region = "inside" if landmark == content_landmark else default_region
        if name:
            yield (False, name if name in BLOCK_TAGS else "", zone, region), 1
        else:
            yield (True, block, zone, region), len(text.split())
