"""Word shingling and Jaccard similarity threshold checks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from openbell.llm.text import split_words, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_link(self, max_overlap, size):
        """Check whether a set sharing at most `max_overlap` shingles can match any other set."""
        return self.links(max_overlap, size, max_overlap)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle
        size yields a single shingle of all its words, and a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        padding = self.words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingle_hashes = window_hashes(padded, self.words).view(np.int64)
        lengths = np.diff(words.offsets)
        starts = words.offsets[:-1] + padding * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        return [
            _sorted_unique(shingle_hashes[start:end])
            for start, end in zip(starts, ends)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
