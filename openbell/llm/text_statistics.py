"""Language-agnostic text quality statistics, computed as a single SQL expression."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_replace,
    right,
    size,
    split,
    struct,
)

from openbell.llm.text import let, sanitize_text


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _character_fraction(char_class: str) -> Callable[[Column], Column]:
    def compute_fraction(doc: Column) -> Column:
        matching_chars = regexp_replace(doc["text"], f"[^{char_class}]+", "")
        return _ratio(length(matching_chars), doc["n_chars"])

    return compute_fraction


def _matching_fraction(items: Column, predicate: Callable[..., Column]) -> Column:
    return _ratio(size(F.filter(items, predicate)), size(items))


def _lexical_diversity(items: Column) -> Column:
    """Compute Herdan's C, which is far less sensitive to text length than the type-token ratio."""
    return _ratio(log2(1 + size(array_distinct(items))), log2(1 + size(items)))


# Each statistic takes a struct with the fields `text`, `n_chars`, `words` and `lines`.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: size(doc["words"]),
    "chars_per_word": lambda doc: _ratio(doc["n_chars"], size(doc["words"])),
    "words_per_line": lambda doc: _ratio(size(doc["words"]), size(doc["lines"])),
    "upper_share": _character_fraction(r"\p{Lu}"),
    "digit_share": _character_fraction(r"\p{Nd}"),
    "stop_share": _character_fraction(".,"),
    "symbol_share": _character_fraction("!#$%&*+<=>@^_{|}~"),
    "word_variety": lambda doc: _lexical_diversity(doc["words"]),
    "short_word_share": lambda doc: _matching_fraction(
        doc["words"], lambda word: length(word) <= 3
    ),
    "stutter_share": lambda doc: _matching_fraction(
        doc["words"], lambda word, index: word == get(doc["words"], index - 1)
    ),
    "line_variety": lambda doc: _lexical_diversity(doc["lines"]),
    "finished_line_share": lambda doc: _matching_fraction(
        doc["lines"], lambda line: right(line, lit(1)).isin(".", "?", "!", '"', "。")
    ),
}


def text_statistics(
    text: Column | str, names: Sequence[str] = tuple(STATISTICS)
) -> Column:
    """Return the named statistics of the full text as an array, all 0 for null or empty text."""

    def build_doc_struct(sanitized: Column) -> Column:
        return struct(
            sanitized.alias("text"),
            length(sanitized).alias("n_chars"),
            array_remove(split(sanitized, r"\s"), "").alias("words"),
            array_remove(split(sanitized, r"[\r\n]"), "").alias("lines"),
        )

    def compute_statistics(doc: Column) -> Column:
        return array(*(STATISTICS[name](doc).cast("double") for name in names))

    return let(let(sanitize_text(text), build_doc_struct), compute_statistics)
