"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

import marshal
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# The start position of a passage in the corpus. Locations sort in corpus order.
Location = tuple[int, ...]

SEPARATOR = 0


class SuffixAutomaton(NamedTuple):
    """Recognises every contiguous word sequence in the passages and records where its first occurrence ends."""

    symbols: dict[bytes, int]
    # Transition table, keyed by `state + symbol`. Symbols are multiples of 2**32.
    moves: dict[int, int]
    suffix_link: list[int]
    longest: list[int]
    first_end: list[int]
    places: list[Location]
    offsets: list[int]

    @classmethod
    def build(
        cls, passages: Iterable[tuple[Location, Sequence[bytes]]]
    ) -> "SuffixAutomaton":
        """Index the passages in linear time."""
        automaton = cls({}, {}, [-1], [0], [-1], [], [0])
        symbols, transitions, link, max_len, first_end, locations, offsets = automaton
        out_symbols, last = [[]], 0
        for location, words in sorted(passages):
            locations.append(location)
            offsets.append(offsets[-1] + len(words) + 1)
            for symbol in [
                *(symbols.setdefault(word, (len(symbols) + 1) << 32) for word in words),
                SEPARATOR,
            ]:
                state, last = last, len(link)
                link.append(0)
                max_len.append(max_len[state] + 1)
                first_end.append(max_len[state])
                out_symbols.append([])
                while state >= 0 and state + symbol not in transitions:
                    transitions[state + symbol] = last
                    out_symbols[state].append(symbol)
                    state = link[state]
                if state >= 0:
                    link[last] = automaton._state_after(state, symbol, out_symbols)
        return automaton

    def _state_after(
        self, state: int, symbol: int, out_symbols: list[list[int]]
    ) -> int:
        """Return the state whose longest sequence is that of `state` plus `symbol`, cloning the target if needed."""
        transitions, link = self.moves, self.suffix_link
        target = transitions[state + symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = len(link)
        link.append(link[target])
        self.longest.append(self.longest[state] + 1)
        self.first_end.append(self.first_end[target])
        out_symbols.append(out_symbols[target].copy())
        for out_symbol in out_symbols[target]:
            transitions[clone + out_symbol] = transitions[target + out_symbol]
        while state >= 0 and transitions[state + symbol] == target:
            transitions[state + symbol] = clone
            state = link[state]
        link[target] = clone
        return clone

    def to_bytes(self) -> bytes:
        """Serialize the automaton for storage or transfer within a single run."""
        return marshal.dumps(tuple(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        """Deserialize the output of `to_bytes`."""
        return cls(*marshal.loads(data))

    def _known_windows(
        self, words: Sequence[bytes], window: int
    ) -> Iterator[tuple[int, int]]:
        """For each window found in the passages, yield its last word's index and where its first occurrence ends."""
        transitions = self.moves
        link = self.suffix_link
        max_len = self.longest
        state = match_len = 0
        for index, symbol in enumerate(map(self.symbols.get, words)):
            if symbol is None:
                state = match_len = 0
                continue
            while state + symbol not in transitions:
                state = link[state]
                match_len = max_len[state]
            state = transitions[state + symbol]
            match_len = match_len + 1
            if match_len >= window:
                while max_len[link[state]] >= window:
                    state = link[state]
                yield index, self.first_end[state]

    def earlier_spans(
        self, location: Location, words: Sequence[bytes], window: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) word spans covered by windows that occur earlier in the indexed passages.

        `words` must either be one of the indexed passages or share no window position with any of them.
        """
        rank = bisect_left(self.places, location)
        is_indexed = self.places[rank : rank + 1] == [location]
        spans = []
        for index, first_end in self._known_windows(words, window):
            if first_end < self.offsets[rank] + (index if is_indexed else 0):
                if spans and spans[-1][1] > index - window:
                    spans[-1][1] = index + 1
                else:
                    spans.append([index + 1 - window, index + 1])
        return spans
