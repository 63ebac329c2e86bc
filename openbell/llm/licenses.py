"""License detection: locate license template matches in each text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array

from openbell.llm.license_automata import WordAutomaton, tokenize_license_text
from openbell.llm.license_templates import CONFIDENCE, STANDARD_TEMPLATES, Template
from openbell.llm.text import map_texts

_MATCHES_SCHEMA = (
    "array<struct<label string, kind string, confidence double, start long, end long>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (label, kind, confidence, start, end) matches.

    Positions are zero-based word offsets. All matches, including overlapping ones, are sorted by
    position, then by template order. Null or empty texts have no matches, and long texts are
    scanned in full in linear time. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    automata = [
        (t.label, t.kind, CONFIDENCE[t.kind], WordAutomaton(t.markup))
        for t in templates
    ]
    vocabulary = set().union(*(automaton.mandatory for *_, automaton in automata))

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = tokenize_license_text(text)
        present_words = vocabulary.intersection(words)
        matches = [
            (label, kind, confidence, start, end)
            for label, kind, confidence, automaton in automata
            if automaton.mandatory <= present_words
            for start, end in automaton.spans(words)
        ]
        return len(words), sorted(matches, key=lambda match: match[-2:])

    result = map_texts(text_col, scan_text, f"n_words long, licenses {_MATCHES_SCHEMA}")
    return docs.withColumns(
        {"n_words": result["n_words"], "licenses": result["licenses"]}
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")
