"""Relative Lempel-Ziv parsing of a passage against an indexed block of reference passages.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes for Large-Scale Storage
and Retrieval", 2010.
"""

from collections.abc import Hashable, Iterator, Sequence


class ReferenceIndex:
    """An incremental word-level suffix automaton over a block of reference passages."""

    def __init__(self) -> None:
        self._steps: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def _new_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._steps.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._steps) - 1

    def add(self, words: Sequence[Hashable]) -> None:
        """Index a passage, appending a None sentinel so that matches cannot span passages."""
        transitions = self._steps
        suffix_links = self._links
        lengths = self._lengths
        for word in (*words, None):
            state = self._last
            new_state = self._new_state({}, 0, lengths[self._last] + 1)
            self._last = new_state
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[new_state] = target = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = self._new_state(
                    dict(transitions[target]), suffix_links[target], lengths[state] + 1
                )
                suffix_links[new_state] = suffix_links[target] = clone
                while state >= 0 and transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]

    def match_end(self, words: Sequence[Hashable], start: int) -> int:
        """Return the exclusive end of the longest prefix of ``words[start:]`` in the index."""
        transitions, state = self._steps, 0
        for pos in range(start, len(words)):
            if (state := transitions[state].get(words[pos])) is None:
                return pos
        return len(words)

    def factors(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each greedy longest match, skipping words not in the index."""
        start = 0
        while start < len(words):
            end = self.match_end(words, start)
            if end > start:
                yield start, end
            start = max(end, start + 1)

    def repeats(
        self, words: Sequence[Hashable], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that cover exactly the ``min_length``-word sequences found in the index.

        Such a sequence either lies within one factor or starts in a factor and crosses its end.
        Long factors are therefore yielded directly, and the start positions just before each
        factor's end are also checked.
        """
        for start, end in self.factors(words):
            if end - start >= min_length:
                yield start, end
            max_end = end
            for pos in range(
                max(start, end - min_length) + 1, min(end, len(words) - min_length + 1)
            ):
                if (
                    pos + min_length > max_end
                    and (new_end := self.match_end(words, pos)) - pos >= min_length
                ):
                    max_end = new_end
                    yield pos, new_end
