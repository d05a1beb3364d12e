"""Exact token counts of a byte-pair vocabulary, without producing token ids.

A word's count is its number of bytes less the merges that apply to it. Merges
are found with a heap of adjacent pairs over a linked list of symbols: the
pair of lowest rank is popped, joined, and its two new neighbours are pushed.
Each worker remembers the counts of the words it met lately.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.word_memory import WordMemory

REMEMBERED_WORDS = 400_000
SPACE = "Ġ"  # how a byte-level vocabulary spells a space
NUMBER_BITS = 24


class Merges:
    """Merge rules of a byte-pair vocabulary, on numbered symbols."""

    def __init__(self, vocabulary: dict[str, int], rules: list[list[str]]):
        self.number = vocabulary
        self.ranks = {vocabulary[left] << NUMBER_BITS | vocabulary[right]: rank for rank, (left, right) in enumerate(rules)}
        self.result = [vocabulary[left + right] for left, right in rules]

    def applied(self, word: str) -> int:
        """Number of merges that apply to ``word``, lowest rank and leftmost first."""
        rank_of, result = self.ranks.get, self.result
        size = len(word)
        symbols = [self.number[x] for x in word]
        heap = []
        for at in range(size - 1):
            rank = rank_of(symbols[at] << NUMBER_BITS | symbols[at + 1])
            if rank is not None:
                heap.append(rank * size + at)
        heapify(heap)
        following = list(range(1, size + 1))
        preceding = list(range(-1, size - 1))
        merges = 0
        while heap:
            rank, at = divmod(heappop(heap), size)
            after = following[at]
            if after >= size or rank_of(symbols[at] << NUMBER_BITS | symbols[after]) != rank:
                continue  # one of the two was merged meanwhile
            merges += 1
            joined = symbols[at] = result[rank]
            beyond = following[at] = following[after]
            following[after] = size
            if beyond < size:
                preceding[beyond] = at
                rank = rank_of(joined << NUMBER_BITS | symbols[beyond])
                if rank is not None:
                    heappush(heap, rank * size + at)
            before = preceding[at]
            if before >= 0:
                rank = rank_of(symbols[before] << NUMBER_BITS | joined)
                if rank is not None:
                    heappush(heap, rank * size + before)
        return merges


class TokenCounter:
    """Counts tokens as the vocabulary's own library does with its default settings."""

    def __init__(self, vocabulary: str):
        definition = json.loads(vocabulary)
        self.split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.merges = Merges(definition["model"]["vocab"], definition["model"]["merges"])
        self.special = [t["content"] for t in definition["added_tokens"]]
        self.chunks = WordMemory(self._after_space, REMEMBERED_WORDS)

    def _word(self, word: str) -> int:
        return len(word) - self.merges.applied(word)

    def _plain(self, text: str) -> int:
        return sum(self._word(word) for word, _ in self.split(text))

    def _after_space(self, chunk: str) -> float:
        """Count of a chunk with the single space before it; not a number where more white space adjoins."""
        letters, mark = chunk[:-1], chunk[-1:]
        if chunk.isascii():
            if chunk.isalpha():
                return float(self._word(SPACE + chunk))
            if letters.isalpha() and mark in ".,;:!?":
                return float(self._word(SPACE + letters) + 1)
        if not chunk or chunk[0].isspace() or mark.isspace():
            return float("nan")
        return float(self._plain(" " + chunk))

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token's string counts as that one token."""
        for token in self.special:
            if token in text:
                pieces = text.split(token)
                return len(pieces) - 1 + sum(self.count(piece) for piece in pieces)
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self._plain(text)
        total = sum(self.chunks.all(rest))
        # Words part at single spaces; runs of white space need the whole text in view.
        return self._plain(text) if total != total else self._plain(first) + int(total)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of each text under the byte-level vocabulary in ``vocabulary_path``; a null text has none.

    The file is read here and its content travels with the function, so
    executors need no copy of it.
    """
    with open(os.fspath(vocabulary_path), encoding="utf-8") as file:
        vocabulary = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(vocabulary)
        return pd.Series([0 if x is None else counter.count(x) for x in texts], dtype="int64")

    return count(text)
