"""Fuzzy search for benchmark items: exact segment lookup, then bit-parallel edit distance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from openbell.llm.text import (
    find_matching_indices,
    split_normalized_words,
    window_hashes,
)

_FILTER_BITS = 23


@dataclass(frozen=True)
class EditBudget:
    """The edit distance threshold for matching a benchmark item.

    An item matches if at most `percent` percent of its words are substituted, deleted or inserted.
    For short items, the budget is reduced so that at least `least_words` words are unchanged. Items
    shorter than that never match, because such short phrases occur by chance. Items longer than
    `passage_words` are also matched by passages of that length, each under the same budget. With
    the defaults, any exact quotation of more than 50 words is then enough to match.
    """

    percent: int = 20
    least_words: int = 6
    passage_words: int = 60

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent < 100 and 1 <= self.least_words <= self.passage_words
        ):
            raise ValueError(
                "percent must be 0 to 99, and least_words 1 to passage_words"
            )

    def patterns(self, n_words: int) -> list[tuple[int, int]]:
        """Return (start, length) for each pattern: the full item and its overlapping passages."""
        last_start = n_words - self.passage_words
        stride = max(self.passage_words // 4, 1)
        starts = [*range(0, last_start, stride), last_start] if last_start > 0 else []
        return [(0, n_words), *((start, self.passage_words) for start in starts)]

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance, which is negative if the item is too short to match."""
        return min(n_words * self.percent // 100, n_words - self.least_words)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return (edit distance, end offset) for the first best match of `pattern` within `text`.

    Uses Myers' algorithm (1999), which stores a column of the edit distance matrix as two bit
    vectors marking its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class PatternSegmentIndex:
    """An index of pattern segments for pigeonhole filtering.

    A pattern that allows k edits is split into k + 1 segments, so at least one must match exactly.
    """

    def __init__(self, texts: pa.Array, budget: EditBudget) -> None:
        words = split_normalized_words(texts)
        self.words = words.hashes()
        patterns = (
            (item_idx, item_start + start, length)
            for item_idx, (item_start, item_end) in enumerate(
                pairwise(words.offsets.tolist())
            )
            for start, length in budget.patterns(item_end - item_start)
        )
        self.owners, self.offsets, self.lengths = np.fromiter(patterns, (np.int64, 3)).T
        self.budgets = np.array([budget.edits(n) for n in self.lengths], np.int64)
        segments = (
            (pattern_idx, start, end - start)
            for pattern_idx, (n, max_edits) in enumerate(
                zip(self.lengths.tolist(), self.budgets.tolist())
            )
            if max_edits >= 0
            for start, end in pairwise(
                n * i // (max_edits + 1) for i in range(max_edits + 2)
            )
        )
        pattern_indices, starts, widths = np.fromiter(segments, (np.int64, 3)).T
        self.widths = np.unique(widths).tolist()
        keys = np.zeros(len(pattern_indices), np.uint64)
        for width in self.widths:
            positions = (self.offsets[pattern_indices] + starts)[widths == width]
            keys[widths == width] = window_hashes(self.words, width)[positions]
        sort_order = np.argsort(keys)
        self.keys = keys[sort_order]
        self.items = pattern_indices[sort_order]
        self.starts = starts[sort_order]
        self.maybe_key = np.zeros(2**_FILTER_BITS, bool)
        self.maybe_key[_filter_slots(keys)] = True

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Return the best match for each text and each pattern found in it.

        Each match is (text index, item index, edit distance, start word, end word).
        """
        words = split_normalized_words(texts)
        hashes = words.hashes()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, pattern_idx, start, end in self._regions(hashes, words.offsets):
            max_edits = (
                best[text_idx, pattern_idx][0] - 1
                if (text_idx, pattern_idx) in best
                else self.budgets[pattern_idx]
            )
            if max_edits < 0:
                continue
            pattern = self.words[self.offsets[pattern_idx] :][
                : self.lengths[pattern_idx]
            ].tolist()
            region = hashes[start:end].tolist()
            distance, match_end = find_best_match_end(pattern, region)
            if distance <= max_edits:
                _, length = find_best_match_end(pattern[::-1], region[:match_end][::-1])
                match_end += start - words.offsets[text_idx]
                best[text_idx, pattern_idx] = (distance, match_end - length, match_end)
        return [
            (text_idx, self.owners[pattern_idx], *match)
            for (text_idx, pattern_idx), match in best.items()
        ]

    def _regions(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate regions (text index, pattern index, start, end) around segment hits."""
        hits_by_segment: dict[int, np.ndarray] = {}
        for width in self.widths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(self.maybe_key[_filter_slots(windows)])
            positions = positions[np.argsort(windows[positions])]
            keys, group_starts = np.unique(windows[positions], return_index=True)
            ends = np.append(group_starts[1:], len(positions))
            for segment, key_idx in zip(*find_matching_indices(self.keys, keys)):
                hits_by_segment[segment] = positions[
                    group_starts[key_idx] : ends[key_idx]
                ]

        # Process one pattern at a time to bound memory when many patterns share a frequent segment.
        segments_by_pattern: dict[int, list[int]] = {}
        for segment in hits_by_segment:
            segments_by_pattern.setdefault(self.items[segment], []).append(segment)
        for pattern_idx, segments in segments_by_pattern.items():
            hits = np.concatenate([hits_by_segment[segment] for segment in segments])
            aligned_starts = np.concatenate(
                [
                    hits_by_segment[segment] - self.starts[segment]
                    for segment in segments
                ]
            )
            text_indices = np.searchsorted(offsets, hits, "right") - 1
            sort_order = np.lexsort((aligned_starts, text_indices))
            text_indices = text_indices[sort_order]
            aligned_starts = aligned_starts[sort_order]
            max_edits = self.budgets[pattern_idx]
            starts = np.maximum(aligned_starts - max_edits, offsets[text_indices])
            ends = np.minimum(
                aligned_starts + self.lengths[pattern_idx] + max_edits,
                offsets[text_indices + 1],
            )
            group_starts = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
            for group_start, end in zip(
                group_starts, np.maximum.reduceat(ends, group_starts)
            ):
                yield text_indices[group_start], pattern_idx, starts[group_start], end


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
