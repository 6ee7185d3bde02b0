"""Fuzzy matching of lexicon terms in text, including misspelled and obfuscated forms.

A Levenshtein automaton is intersected with a trie of the terms (Schulz and Mihov, 2002). The intersection is
determinized lazily, so each transition is computed once and then cached in a lookup table. This allows vectorized
matching of all words in a batch, one character at a time.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tillframe.llm.batches import all_unicode_characters

# A term with this suffix is a stem and matches any longer word with that prefix.
STEM_WILDCARD = "-"
# Maximum term length. Matching also stops after this many characters of a word.
MAX_LETTERS = 48

# Leetspeak characters and the letters they map to.
DISGUISES, DISGUISED = "013457@$", "oieastas"

SPACE = ord(" ")
DEAD, START = 0, 1
# The trie root, and the shared node that consumes the suffix after any stem.
ROOT, ENDING = 0, 1
MAX_EDITS = 2
NO_MATCH = -1

# NFA state: (trie node, edits so far, letter required next to complete a transposition).
Position = tuple[int, int, str]


def max_edit_distance(term: str) -> int:
    """Return the number of insertions, deletions, substitutions or transpositions allowed for a term.

    Short terms and stems are allowed fewer edits because they are similar to too many other words.
    """
    length = len(term.removesuffix(STEM_WILDCARD))
    return (
        int(length >= 8)
        if term.endswith(STEM_WILDCARD)
        else (length >= 5) + (length >= 9)
    )


def normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase code points, decode leetspeak and replace non-word characters with spaces."""
    characters = all_unicode_characters()[: code_points.max(initial=127) + 1]
    table = np.where(np.strings.isalnum(characters), characters, " ")
    is_upper = np.strings.isupper(table)
    table[is_upper] = np.strings.lower(table[is_upper])
    table[list(DISGUISES.encode())] = list(DISGUISED)
    normalized = table.view(np.uint32).take(code_points)

    # "@" and "$" count as letters only before a word character, and "*" only between two.
    symbol_indices = np.flatnonzero(
        (code_points == ord("@"))
        | (code_points == ord("$"))
        | (code_points == ord("*"))
    )
    is_asterisk = code_points[symbol_indices] == ord("*")
    letters = normalized[symbol_indices]
    normalized[symbol_indices] = SPACE
    in_word = (normalized[symbol_indices + 1] != SPACE) & (
        ~is_asterisk | (normalized[symbol_indices - 1] != SPACE)
    )
    normalized[symbol_indices[in_word]] = np.where(is_asterisk, ord("*"), letters)[
        in_word
    ]
    return normalized


def code_points_to_text(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


class Matches(NamedTuple):
    """Each word's start and end offsets, and its edit distance to the nearest term (or `NO_MATCH`)."""

    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class LexiconMatcher:
    """Fuzzy matcher for normalized terms.

    Edits are allowed at any position, and runs of a repeated letter are collapsed to two.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        self._edits_below = [MAX_EDITS, MAX_EDITS]
        self._term_edits = {ENDING: MAX_EDITS}
        self._stem_edits = {ENDING: MAX_EDITS}
        for term in terms:
            self._add_term(term)

        self._alphabet = [
            "",
            *sorted({letter for children in self._children for letter in children}),
        ]
        self._states: list[frozenset[Position]] = []
        self._state_numbers: dict[frozenset[Position], int] = {}
        self._accepted_edits: list[int] = []
        self._steps = np.empty((0, len(self._alphabet)), np.int32)
        self._state_of([])
        self._state_of([(ROOT, 0, "")])

    def _add_term(self, term: str) -> None:
        node = ROOT
        for letter in term.removesuffix(STEM_WILDCARD):
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._edits_below.append(0)
            self._edits_below[node] = max(
                self._edits_below[node], max_edit_distance(term)
            )
        (self._stem_edits if term.endswith(STEM_WILDCARD) else self._term_edits)[
            node
        ] = max_edit_distance(term)

    def _state_of(self, positions: Iterable[Position]) -> int:
        """Return the DFA state ID for the epsilon closure (deletions) of `positions`, creating it if needed."""
        closure, stack = set(), list(positions)
        while stack:
            node, edits, pending_letter = position = stack.pop()
            if edits <= self._edits_below[node] and position not in closure:
                closure.add(position)
                if not pending_letter:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        state = frozenset(closure)
        if state not in self._state_numbers:
            self._state_numbers[state] = len(self._states)
            self._states.append(state)
            distances = (
                edits
                for node, edits, pending_letter in state
                if not pending_letter and edits <= self._term_edits.get(node, -1)
            )
            self._accepted_edits.append(min(distances, default=NO_MATCH))
        return self._state_numbers[state]

    def _after(self, state: int, letter: str) -> Iterable[Position]:
        for node, edits, pending_letter in self._states[state]:
            if pending_letter:
                if letter == pending_letter:
                    yield node, edits, ""
                continue
            yield node, edits + 1, ""
            if edits <= self._stem_edits.get(node, -1):
                yield ENDING, edits, ""
            for expected, child in self._children[node].items():
                yield child, edits + (letter != expected), ""
                if letter in self._children[child]:
                    yield self._children[child][letter], edits + 1, expected

    def _step(self, states: np.ndarray, letter_ids: np.ndarray) -> np.ndarray:
        self._steps = np.pad(
            self._steps,
            ((0, len(self._states) - len(self._steps)), (0, 0)),
            constant_values=-1,
        )
        flat_indices = states * len(self._alphabet) + letter_ids
        for flat_index in np.unique(
            flat_indices[self._steps.take(flat_indices) < 0]
        ).tolist():
            state, letter_id = divmod(flat_index, len(self._alphabet))
            self._steps[state, letter_id] = self._state_of(
                self._after(state, self._alphabet[letter_id])
            )
        return self._steps.take(flat_indices)

    def match(self, normalized: np.ndarray) -> Matches:
        """Match every word in an array of normalized code points against the lexicon."""
        starts, ends = (
            np.flatnonzero(np.diff(normalized != SPACE, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        letter_ids = np.zeros(0x110000, np.int32)
        letter_ids[[ord(letter) for letter in self._alphabet[1:]]] = range(
            1, len(self._alphabet)
        )

        final_states = np.full(len(starts), DEAD, np.int32)
        word_indices = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), START, np.int32)
        for depth in range(MAX_LETTERS):
            code_points = normalized[offsets]
            next_states = self._step(states, letter_ids[code_points])
            is_repeat = depth > 1 and (code_points == normalized[offsets - 1]) & (
                code_points == normalized[offsets - 2]
            )
            states = np.where(is_repeat, states, next_states)
            final_states[word_indices] = states
            active = np.flatnonzero(
                (states != DEAD) & (normalized[offsets + 1] != SPACE)
            )
            word_indices = word_indices[active]
            offsets = offsets[active] + 1
            states = states[active]
        return Matches(
            starts, ends, np.array(self._accepted_edits, np.int8)[final_states]
        )
