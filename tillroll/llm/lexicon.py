"""A lexicon of word beginnings searched with Levenshtein automata."""

from __future__ import annotations

STRIPPED = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»“”„‘’…¡¿"
FUZZY_LENGTH = 5  # shorter terms have to occur as they are


class Lexicon:
    """Finds the term that a word begins with, or begins with but for one typing error.

    The terms form a trie.  A state of the search is the set of trie nodes that the
    letters read so far can have reached, each with its number of errors: the
    Levenshtein automaton of all terms at once.  States and steps are worked out
    when first needed and kept, so a word costs a few lookups.
    """

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.term, self.fuzzy = [-1], [False]
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(-1)
                    self.fuzzy.append(False)
                node = self.next[node][letter]
                self.fuzzy[node] |= len(term) >= FUZZY_LENGTH
            self.term[node] = number
        self._forget()

    def _forget(self) -> None:
        self.steps: dict[tuple[int, str], int] = {}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.accepted: list[tuple[int, int] | None] = []
        self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """The number of a state; letters missing from the word cost an error without a step."""
        missing = {(node, 1) for at, errors in reached if not errors for node in self.next[at].values() if self.fuzzy[node]}
        state = frozenset(reached | missing)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            ends = [(errors, self.term[node]) for node, errors in state if self.term[node] >= 0 and (not errors or self.fuzzy[node])]
            self.accepted.append(min(ends)[::-1] if ends else None)
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, errors in self.states[state]:
            if letter in self.next[node]:
                reached.add((self.next[node][letter], errors))
            if not errors:
                reached |= {(other, 1) for other in self.next[node].values() if self.fuzzy[other]}  # another letter
                if node:
                    reached.add((node, 1))  # a letter too many
        found = self.steps[state, letter] = self._state(reached) if reached else -1
        return found

    def find(self, word: str) -> tuple[int, int] | None:
        """(number of the term, errors) of the best match at the beginning of ``word``."""
        if len(self.steps) > 500_000:
            self._forget()
        state, best = 0, None
        for letter in word:
            following = self.steps.get((state, letter))
            state = self._step(state, letter) if following is None else following
            if state < 0:
                break
            found = self.accepted[state]
            if found and (best is None or found[1] <= best[1]):
                best = found
        return best
