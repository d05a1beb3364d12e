"""Document fingerprints: one-permutation MinHash, densified and packed to four bits a bin.

A text's word shingles are hashed once and dealt into bins by their top bits;
each bin keeps its smallest hash. An empty bin borrows from the first filled one
in an order of its own, which keeps collisions as likely as the texts are alike.
Only the low four bits of a bin are stored, so a fingerprint is one hexadecimal
digit per bin and any two can be compared without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 512
SHINGLE_WORDS = 5
STORED_BITS = 4
BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15 | 1
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
# For every bin, the place of every other bin in the order in which it borrows.
_BORROWS = np.random.default_rng(20).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def _powers(step: int, size: int) -> np.ndarray:
    factors = np.full(size, step, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS = _powers(_STEP, BLOCK_BYTES + 1)
_INVERSES = _powers(pow(_STEP, -1, 1 << 64), BLOCK_BYTES + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[bytes]:
    """The data cut at white space into parts of at most ``BLOCK_BYTES``; a longer word is cut inside."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            spaces = [data.rfind(s, at + 1, end) for s in (b" ", b"\n", b"\t", b"\r")]
            end = max(spaces) if max(spaces) > at else end
        yield data[at:end]
        at = end


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word of ``data``, from running polynomial sums over its bytes."""
    parts = []
    for block in _blocks(data):
        codes = np.frombuffer(block, dtype=np.uint8)
        inside = np.concatenate([[False], codes > 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * _POWERS[:len(codes)])])
        parts.append(_mixed((sums[ends] - sums[starts]) * _INVERSES[starts]))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def fingerprint_text(text: str | None) -> str:
    """Fingerprint of one text: ``BINS`` hexadecimal digits.

    Case and the amount of white space do not count. A text shorter than a
    shingle is one shingle; a null text and one without words have the
    fingerprint of all zeros.
    """
    words = _word_hashes((text or "").lower().encode("utf-8", "replace"))
    if not len(words):
        return "0" * BINS
    width = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for at in range(width):
        shingles = shingles * np.uint64(_STEP) + words[at:at + len(shingles)]
    shingles = np.sort(_mixed(shingles))
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    filled = bins[first]
    digits = np.empty(BINS, dtype=np.int64)
    digits[filled] = (_mixed(shingles[first]) & np.uint64((1 << STORED_BITS) - 1)).astype(np.int64)
    if len(filled) < BINS:
        vacant = np.ones(BINS, dtype=bool)
        vacant[filled] = False
        empty = np.flatnonzero(vacant)
        digits[empty] = digits[filled[_BORROWS.take(empty, axis=0).take(filled, axis=1).argmin(axis=1)]]
    return _DIGITS[digits].tobytes().decode("ascii")


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text; equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(x) for x in texts], dtype=object)

    return fingerprints(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1.

    One digit in sixteen agrees by chance; the estimate is corrected for that.
    """

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        chance = 1 / (1 << STORED_BITS)
        if not len(a):
            return pd.Series([], dtype="float64")
        x, y = (np.frombuffer("".join(s).encode(), dtype=np.uint8).reshape(-1, BINS) for s in (a, b))
        return pd.Series(np.clip(((x == y).mean(axis=1) - chance) / (1 - chance), 0, 1))

    return estimate(left, right)
