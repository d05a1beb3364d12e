"""Near-duplicate documents by SimHash and a binary-trie self-join.

Every document gets a 64-bit fingerprint. Fingerprints within a small Hamming
distance are linked, and a component is everything that links reach. Equal
fingerprints are joined once, whatever the number of documents behind them.

The join walks pairs of trie nodes together, from the root down, counting the
bits in which their prefixes differ and dropping a pair once it is over the
error budget. Of two fingerprints 4 bits apart, the upper halves differ in at
most 2 bits or the lower halves in at most 1, so the trie is walked twice, from
either half, with that smaller budget for the first 32 levels; this keeps the
node pairs per fingerprint to a few hundred. Pairs whose leaves are already
connected are dropped as well, so a dense cloud of near copies is not expanded
into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.staging import staged

BITS = 64
HASH_SEED = 42
BLOCK_SHINGLES = 1 << 15
SUBTRIE_LEAVES = 1 << 14
FRONTIER_PAIRS = 1 << 19


def simhash64(text: str | None, shingle_words: int) -> int:
    """Bitwise majority of the XXH64 hashes of the text's word shingles; 0 without a word.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    each time, and a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [end + 1 for end in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1:] or ends[-1:]
    shingles = len(last)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, shingles, BLOCK_SHINGLES):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + BLOCK_SHINGLES], last[at:at + BLOCK_SHINGLES])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a signed 64-bit integer; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash64(x, shingle_words) for x in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class _Links:
    """Labels of leaves that are already connected."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self._mark()

    def _mark(self) -> None:
        self.changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Connect leaf pairs: smaller labels spread over the pairs until all ends agree."""
        left, right = self.label[left], self.label[right]
        root = np.arange(len(self.label))
        while len(left):
            low, high = np.minimum(left, right), np.maximum(left, right)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
            apart = left != right
            left, right = left[apart], right[apart]
        self.label = root[self.label]
        self._mark()


def link_fingerprints(values: np.ndarray, distance: int, half_budget: int, cut: int = 0) -> np.ndarray:
    """For each of the sorted distinct ``values``, the position of the first value it is connected to.

    Considers pairs at most ``distance`` bits apart of which at most
    ``half_budget`` lie in the upper half. With ``cut`` > 0 the values come from
    the two subtries that share no pair within themselves here: only pairs
    across the boundary at ``cut`` are considered.
    """
    size = len(values)
    links = _Links(size)
    zeros: dict[int, np.ndarray] = {}

    def split(depth: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if depth not in zeros:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        return start + zeros[depth][end] - zeros[depth][start]

    whole = (0, size, 0, size) if not cut else (0, cut, cut, size)
    stack = [(0, *(np.array([x]) for x in whole), np.array([0]))]
    while stack:
        depth, a, b, c, d, errors = stack.pop()
        # Both nodes wholly within one connected set: nothing new below.
        known = ((links.changes[b - 1] == links.changes[a]) & (links.changes[d - 1] == links.changes[c])
                 & (links.label[a] == links.label[c]))
        single = (b - a == 1) & (d - c == 1)
        leaves = single & ~known
        if leaves.any():
            left, right = a[leaves], c[leaves]
            apart = values[left] ^ values[right]
            near = ((np.bitwise_count(apart) <= distance)
                    & (np.bitwise_count(apart >> np.uint64(32)) <= half_budget))
            if near.any():
                links.add(left[near], right[near])
        go = ~known & ~single
        a, b, c, d, errors = a[go], b[go], c[go], d[go], errors[go]
        if not len(a):
            continue
        if len(a) > FRONTIER_PAIRS:
            for part in np.array_split(np.arange(len(a)), 2):
                stack.append((depth, a[part], b[part], c[part], d[part], errors[part]))
            continue
        left, right = split(depth, a, b), split(depth, c, d)
        same = a == c
        nodes = [(a, left, c, right, errors), (left, b, right, d, errors),
                 (a, left, right, d, errors + 1), (left[~same], b[~same], c[~same], right[~same], errors[~same] + 1)]
        a, b, c, d, errors = (np.concatenate(x) for x in zip(*nodes))
        budget = half_budget if depth < BITS // 2 else distance
        go = (a < b) & (c < d) & (errors <= budget)
        stack.append((depth + 1, a[go], b[go], c[go], d[go], errors[go]))
    return links.label


def near_links(fingerprints: DataFrame, distance: int, subtrie_leaves: int = SUBTRIE_LEAVES) -> DataFrame:
    """Pairs ``(a, b)`` that connect the distinct values of column ``fingerprint`` within ``distance`` bits.

    The pairs are a spanning forest of each pair of subtries, not all links.
    A task holds the fingerprints of two subtries of about ``subtrie_leaves``
    values; a subtrie can outgrow that only by holding many distinct values
    under one prefix.
    """
    count = fingerprints.count()
    depth = min(16, max(0, math.ceil(math.log2(max(1, count) / subtrie_leaves))))
    upper = distance // 2
    turns = []
    for turn, budget in ((0, upper), (1, max(0, distance - upper - 1))):
        value = F.col("fingerprint")
        if turn:
            value = F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))
        masks = [sum(1 << bit for bit in bits) for n in range(min(budget, depth) + 1)
                 for bits in combinations(range(depth), n)]
        turns.append(fingerprints.select(F.lit(turn).alias("turn"), F.lit(budget).alias("budget"), value.alias("value"),
                                         F.explode(F.array(*map(F.lit, masks))).alias("mask")))
    prefix = F.shiftrightunsigned("value", BITS - depth) if depth else F.lit(0).cast("long")
    dealt = (turns[0].unionByName(turns[1])
             .withColumn("prefix", prefix)
             .withColumn("other", F.col("prefix").bitwiseXOR(F.col("mask")))
             .select("turn", "budget", "value", F.least("prefix", "other").alias("low"),
                     F.greatest("prefix", "other").alias("high")))

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        turn, budget, low, high = key
        values = np.sort(rows["value"].to_numpy().view(np.uint64))
        cut = 0
        if low != high:
            cut = int(np.searchsorted(values, np.uint64(int(high) << (BITS - depth))))
            if cut in (0, len(values)):
                return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        label = link_fingerprints(values, distance, int(budget), cut)
        moved = np.flatnonzero(label != np.arange(len(label)))
        a, b = values[label[moved]], values[moved]
        if turn:
            a, b = ((x << np.uint64(32)) | (x >> np.uint64(32)) for x in (a, b))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("turn", "budget", "low", "high").applyInPandas(join, "a long, b long")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row; the component id is its smallest reachable id.

    Texts without a word share fingerprint 0 and link like any other. Repeated
    rows stay, each with the same component. Null ids are never the smallest
    id: a component of null ids only has a null component id.
    """
    marked = staged(docs.select(F.col(id_col).alias(id_col), simhash(F.col(text_col), shingle_words).alias("fingerprint")),
                    "simhash")
    groups = staged(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "simhash-values")
    linked = connected_components(near_links(groups, distance))
    components = (groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = components.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = staged(components.join(smallest, "component").select("fingerprint", "component_id"), "simhash-owners")
    return marked.join(owners, "fingerprint").select(id_col, "fingerprint", "component_id")
