"""A bounded memory of what was computed for words met lately."""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter
from typing import Any


class WordMemory(dict):
    """Maps words to ``compute(word)``; holds at most twice ``size`` words.

    When full, words that were not met since the last time are forgotten.
    """

    def __init__(self, compute: Callable[[str], Any], size: int):
        super().__init__()
        self.compute, self.size = compute, size
        self.older: dict[str, Any] = {}

    def __missing__(self, word: str) -> Any:
        found = self.older.pop(word, None)
        if found is None:
            found = self.compute(word)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def all(self, words: list[str]) -> tuple:
        """What is known of each word, in order."""
        return itemgetter(*words)(self) if len(words) > 1 else tuple(self[w] for w in words)
