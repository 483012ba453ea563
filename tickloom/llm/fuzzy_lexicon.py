"""Fuzzy matching of the words in a text against a lexicon, within a maximum edit distance per term.

The Levenshtein automaton is intersected with a trie of all terms, so each NFA position is a trie node and the edit
count needed to reach it. Sets of positions form the states of a single DFA, which is built lazily as texts are
scanned. Transition table lookups are vectorized across all words in a batch.
"""

import string
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The transition table is cleared and rebuilt once it exceeds this many cells.
MAX_CELLS = 4_000_000
# Characters treated as part of a word when they appear inside one, where they usually mask a letter.
MASK_CHARS = "!$*@"

_DEAD, _START, _UNBUILT = 0, 1, -1
_GAP, _MASK, _OTHER = 0, 1, 2
# Only the first four Unicode planes contain letters or digits.
_MAX_CODE_POINT = 0x3FFFF


class Match(NamedTuple):
    start: int
    end: int
    term: str
    edits: int


class FuzzyLexicon:
    """Matches whole words against terms, each with its own maximum edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition. Terms in ``obfuscatable_terms`` also
    match at distance 1 when one letter is doubled or replaced by a mask character or digit, even if they allow no edits.
    """

    def __init__(
        self,
        max_edits_by_term: Mapping[str, int],
        obfuscatable_terms: Collection[str] = (),
    ):
        alphabet = sorted(set("".join(max_edits_by_term) + string.digits))
        symbols = {char: symbol for symbol, char in enumerate(alphabet, _OTHER + 1)}
        all_chars = np.arange(_MAX_CODE_POINT + 1, dtype=np.uint32).view("U1")
        self._symbol_of = np.where(np.char.isalnum(all_chars), _OTHER, _GAP).astype(
            np.uint16
        )
        self._symbol_of[list(map(ord, MASK_CHARS))] = _MASK
        self._symbol_of[list(map(ord, symbols))] = list(symbols.values())
        self._n_symbols = _OTHER + 1 + len(symbols)

        self._allowed = max_edits_by_term
        self._children = [{}]
        self._budget = [max(max_edits_by_term.values(), default=0)]
        self._term_at = {}
        for term, max_edits in max_edits_by_term.items():
            self._term_at[self._insert(term, max_edits)] = term
        self._disguise_at = {}
        for term in sorted(obfuscatable_terms):
            for variant in _generate_obfuscations(term):
                self._disguise_at.setdefault(self._insert(variant, 0), term)
        self._restart()

    def find(self, text: str) -> list[Match]:
        """Return the matching words in order, each with its closest term. Ties are broken alphabetically."""
        if self._table.size > MAX_CELLS:
            self._restart()
        symbols = self._symbol_of.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
        )
        in_word = symbols > _MASK
        in_word[1:-1] |= (symbols[1:-1] == _MASK) & in_word[:-2] & in_word[2:]
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T

        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        offsets = starts + 1
        states = np.full(len(starts), _START)
        while len(word_ids):
            states = self._advance(states, symbols[offsets])
            has_next = in_word[offsets + 1]
            final_states[word_ids[~has_next]] = states[~has_next]
            active = np.flatnonzero(has_next & (states != _DEAD))
            word_ids = word_ids[active]
            offsets = offsets[active] + 1
            states = states[active]
        hits = np.flatnonzero(self._accepts[final_states])
        return [
            Match(int(starts[hit]), int(ends[hit]), *self._nearest[final_states[hit]])
            for hit in hits
        ]

    def _insert(self, word: str, max_edits: int) -> int:
        """Insert a word into the trie with the given edit budget and return its terminal node."""
        node = 0
        for symbol in self._symbol_of[list(map(ord, word))].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], max_edits)
        return node

    def _restart(self) -> None:
        self._table = np.full((64, self._n_symbols), _UNBUILT, np.int32)
        self._accepts = np.zeros(64, bool)
        self._state_of, self._positions, self._nearest = {}, [], []
        self._state([])
        self._state([(0, 0, None)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = states * self._n_symbols + symbols
        next_states = self._table.take(cells)
        for cell in np.unique(cells[next_states == _UNBUILT]).tolist():
            state, symbol = divmod(cell, self._n_symbols)
            next_state = self._state(self._read(self._positions[state], symbol))
            self._table[state, symbol] = next_state
        return self._table.take(cells) if next_states.min() == _UNBUILT else next_states

    def _read(self, positions: frozenset, symbol: int) -> list[tuple]:
        """Advance (node, edits, pending) positions by one symbol. The ``pending`` symbol completes a transposition."""
        next_positions = []
        for node, edits, pending in positions:
            if pending is not None:
                next_positions += [(node, edits, None)] if pending == symbol else []
                continue
            next_positions.append((node, edits + 1, None))
            for expected, child in self._children[node].items():
                next_positions.append((child, edits + (expected != symbol), None))
                if expected != symbol and symbol in self._children[child]:
                    next_positions.append(
                        (self._children[child][symbol], edits + 1, expected)
                    )
        return next_positions

    def _state(self, frontier: list[tuple]) -> int:
        """Return the DFA state for these positions and those reachable by deletions, pruned to the edit budget."""
        min_edits = {}
        while frontier:
            node, edits, pending = frontier.pop()
            if edits < min_edits.get((node, pending), self._budget[node] + 1):
                min_edits[node, pending] = edits
                if pending is None and edits < self._budget[node]:
                    frontier += [
                        (child, edits + 1, None)
                        for child in self._children[node].values()
                    ]
        positions = frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
        if positions not in self._state_of:
            self._add_state(positions)
        return self._state_of[positions]

    def _add_state(self, positions: frozenset) -> None:
        state = self._state_of[positions] = len(self._positions)
        if state == len(self._table):
            self._table = np.concatenate(
                [self._table, np.full_like(self._table, _UNBUILT)]
            )
            self._accepts = np.concatenate(
                [self._accepts, np.zeros_like(self._accepts)]
            )
        terminals = [
            (edits, self._term_at[node])
            for node, edits, pending in positions
            if not pending and node in self._term_at
        ]
        candidates = [
            (edits, term) for edits, term in terminals if edits <= self._allowed[term]
        ]
        exact_nodes = [node for node, edits, _ in positions if not edits]
        candidates += [
            (1, self._disguise_at[node])
            for node in exact_nodes
            if node in self._disguise_at
        ]
        best = min(candidates, default=())
        self._positions.append(positions)
        self._nearest.append(best[::-1])
        self._accepts[state] = bool(best)


def _generate_obfuscations(term: str) -> Iterator[str]:
    for i, char in enumerate(term):
        if char.isalpha():
            yield from (
                term[:i] + replacement + term[i + 1 :]
                for replacement in (*MASK_CHARS, *string.digits, char * 2)
            )
