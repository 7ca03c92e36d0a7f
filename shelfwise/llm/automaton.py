"""Suffix automata: every substring of some texts as paths from one start state."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """``next[s]`` leads from state ``s`` by symbol; ``link[s]`` is the state of the longest suffix
    that occurs in more places; ``length[s]`` is the longest substring of the state."""

    def __init__(self, texts: Iterable[Sequence[Hashable]]):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for text in texts:
            last = 0
            for symbol in text:
                last = self._extend(last, symbol)

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """Give the substrings of ``target`` that end ``state`` + ``symbol`` a state of their own."""
        own = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = own
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, symbol: Hashable) -> int:
        target = self.next[last].get(symbol)
        if target is not None:
            exact = self.length[target] == self.length[last] + 1
            return target if exact else self._split(last, symbol, target)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][symbol]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, symbol, target)
        return new
