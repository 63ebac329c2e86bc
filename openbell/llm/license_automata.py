"""Compile license template markup into a word-level automaton.

Matching ignores ASCII case, punctuation and whitespace. All other text is required, except:

* `<<beginOptional>> ... <<endOptional>>`, which may be skipped as a whole and may be nested;
* `<<var;name=holder;words=1-12>>`, which matches any 1 to 12 words. With a trailing option such
  as `match=v?[23]`, each of those words must match that regular expression.
"""

import re
from collections.abc import Sequence

from openbell.llm.text import normalize_ascii

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r"var;name=\w+;words=(\d+)-(\d+)(?:;match=(.+))?")


def tokenize_license_text(text: str) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return normalize_ascii(text).split()


class WordAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per template word and a final state.

    Attributes:
        expected: The literal word or regex pattern that each state consumes.
        reachable: Each state's epsilon closure: itself and the states reached by skipping regions.
        mandatory: Words that must appear in every accepted text.
    """

    def __init__(self, markup: str) -> None:
        self.expected: list[bytes | re.Pattern] = []
        self.mandatory: set[bytes] = set()
        epsilon_edges: list[tuple[int, int]] = []
        open_regions: list[int] = []
        for index, part in enumerate(_MARKUP.split(markup)):
            start = len(self.expected)
            if index % 2 == 0:
                self.expected += tokenize_license_text(part)
                self.mandatory.update(() if open_regions else self.expected[start:])
            elif part == "beginOptional":
                open_regions.append(start)
            elif part == "endOptional" and open_regions:
                epsilon_edges.append((open_regions.pop(), start))
            elif (variable := _VARIABLE.fullmatch(part)) and int(variable[1]) <= int(
                variable[2]
            ):
                min_words, max_words = int(variable[1]), int(variable[2])
                self.expected += [
                    re.compile((variable[3] or ".+").encode())
                ] * max_words
                epsilon_edges += [
                    (state, start + max_words)
                    for state in range(start + min_words, start + max_words)
                ]
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if open_regions or not self.mandatory:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )

        self.reachable = [{state} for state in range(len(self.expected) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            self.reachable[source] |= self.reachable[target]

    def spans(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the [start, end) word offsets of each maximal match, in a single pass."""
        final_state = len(self.expected)
        end_by_start: dict[int, int] = {}
        # Maps each active state to its earliest start offset; entries stay ordered by that offset.
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            for state in self.reachable[0]:
                active.setdefault(state, position)
            next_active: dict[int, int] = {}
            for state, start in active.items():
                expected = self.expected[state]
                if (
                    word == expected
                    if isinstance(expected, bytes)
                    else expected.fullmatch(word)
                ):
                    for next_state in self.reachable[state + 1]:
                        next_active.setdefault(next_state, start)
            if final_state in next_active:
                end_by_start[next_active.pop(final_state)] = position + 1
            active = next_active
        return sorted(end_by_start.items())
