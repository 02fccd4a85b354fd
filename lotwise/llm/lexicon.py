"""Exact and fuzzy matching of words against a lexicon."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

# A partial match (NFA state): the trie node, the number of edits used to reach it, and the
# character expected next to complete a transposition, if any.
_Match = tuple[int, int, str]
_DEAD, _START = 0, 1


@dataclass(frozen=True)
class Term:
    """A word that matches within edit distance `edits`, or a stem that matches with any suffix.

    A weight of 0 allowlists a word, so that it isn't treated as a misspelling of a similar term.
    """

    text: str
    weight: float = 1.0
    edits: int = 0
    is_stem: bool = False


def default_max_edits(word: str) -> int:
    """Return the maximum edit distance at which a word of this length is still recognisable."""
    return 0 if len(word) < 4 else 1 if len(word) < 8 else 2


class LexiconMatcher:
    """A Levenshtein automaton over a lexicon's trie, lazily converted to a DFA during matching.

    A state is the set of trie nodes reachable from the input so far within the allowed edits. Each
    character costs one lookup regardless of lexicon size, and most words reach the dead state after
    a few characters. An edit is an insertion, deletion, substitution or adjacent transposition.
    """

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [0]
        self._ending: list[list[int]] = [[]]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self._numbers: dict[frozenset[_Match], int] = {}
        self._readings: list[frozenset[_Match]] = []
        self._moves: list[dict[str, int]] = []
        self._words: list[list[tuple[int, int]]] = []
        self._stems: list[list[tuple[int, int]]] = []
        self._state([])
        self._state([(0, 0, "")])

    def matches(self, word: str) -> list[tuple[int, int]]:
        """Return (edit count, term index) for each term that the word matches."""
        state, stem_matches = _START, []
        for character in word:
            transitions = self._moves[state]
            if character not in transitions:
                transitions[character] = self._state(
                    self._advance(self._readings[state], character)
                )
            state = transitions[character]
            if state == _DEAD:
                return stem_matches
            stem_matches += self._stems[state]
        return stem_matches + self._words[state]

    def best(self, word: str) -> tuple[int, int] | None:
        """Return the match with the fewest edits. Ties prefer words to stems, then higher weights."""
        candidates = self.matches(word)
        return min(candidates, key=self._precedence) if candidates else None

    def _precedence(self, match: tuple[int, int]) -> tuple:
        edits, term_id = match
        return (
            edits,
            self._terms[term_id].is_stem,
            -self._terms[term_id].weight,
            term_id,
        )

    def _insert(self, term_id: int, term: Term) -> None:
        path = [0]
        for character in term.text:
            path.append(
                self._children[path[-1]].setdefault(character, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
                self._ending.append([])
        for node in path:
            self._allowance[node] = max(self._allowance[node], term.edits)
        self._ending[path[-1]].append(term_id)

    def _advance(
        self, nfa_states: Iterable[_Match], character: str
    ) -> Iterator[_Match]:
        for node, edits, expected in nfa_states:
            if expected:
                if expected == character:
                    yield node, edits, ""
                continue
            yield node, edits + 1, ""
            for label, child in self._children[node].items():
                yield child, edits + (label != character), ""
                if character in self._children[child]:
                    yield self._children[child][character], edits + 1, label

    def _state(self, nfa_states: Iterable[_Match]) -> int:
        """Get or create the DFA state id for the epsilon closure (deletions) of `nfa_states`."""
        min_edits: dict[tuple[int, str], int] = {}
        stack = list(nfa_states)
        while stack:
            node, edits, expected = stack.pop()
            if edits < min_edits.get((node, expected), self._allowance[node] + 1):
                min_edits[node, expected] = edits
                if not expected and edits < self._allowance[node]:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        closure = frozenset(
            (node, edits, expected) for (node, expected), edits in min_edits.items()
        )
        if closure not in self._numbers:
            accepted = [
                (edits, term_id)
                for node, edits, expected in closure
                for term_id in self._ending[node]
                if not expected and edits <= self._terms[term_id].edits
            ]
            self._numbers[closure] = len(self._readings)
            self._readings.append(closure)
            self._moves.append({})
            self._words.append(
                [match for match in accepted if not self._terms[match[1]].is_stem]
            )
            self._stems.append(
                [match for match in accepted if self._terms[match[1]].is_stem]
            )
        return self._numbers[closure]
