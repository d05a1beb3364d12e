"""Ranked lexical search of a stated set of items against all documents.

Documents are read once: what stays of a text is how often it holds each term
of the items. Those postings are searched in shards of bounded size. A shard
keeps one posting list per term, with a sparse table that tells the document of
highest impact in any interval of the list. The search is best first: the
interval whose terms' highest impacts sum to most is split at its document of
highest impact, that document is scored, and what cannot reach the best ``k`` so
far is never opened. A lower bound of each item's ``k``-th score, taken from a
sample of documents, lets shards without good documents stop at once; it
changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

SHARD_DOCUMENTS = 1 << 13
ITEM_BLOCK_CHARS = 1 << 22
FIRST_BATCH, LAST_BATCH = 8, 512
_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
# A-Z are lower-cased; ASCII characters other than letters and digits part the terms.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of ASCII letters and digits and of any other characters beyond ASCII."""
    return text.translate(_FOLDED).split()


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, their terms in all, and the weight of each searched term."""

    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, terms: np.ndarray, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What each posting adds to its document's score, in whole numbers."""
        norm = 50 + (50 * n_terms * self.documents) // max(1, self.length)
        return self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * norm))


class Shard:
    """Posting lists of some documents, numbered in the order of their ids.

    The lists of all terms lie one after another. ``highest[level][at]`` is the
    posting of highest impact among the ``2 ** level`` from ``at`` on, the first of equals.
    """

    def __init__(self, size: int, n_terms: int, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.argsort(terms * np.int64(size) + places)
        self.size, self.places = size, places[order]
        self.impacts = np.append(impacts[order], 0)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        postings, longest = len(order), int(np.diff(self.starts).max(initial=1))
        self.highest = np.empty((max(1, longest.bit_length()), postings + 1), dtype=np.int32)
        self.highest[0] = np.arange(postings + 1)
        for level in range(1, len(self.highest)):
            half = 1 << level - 1
            self.highest[level, -half:] = self.highest[level - 1, -half:]  # past the last whole range; never asked for
            left, right = self.highest[level - 1, :-half], self.highest[level - 1, half:]
            self.highest[level, :-half] = np.where(self.impacts[right] > self.impacts[left], right, left)

    def peaks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Posting of highest impact in each range of one list; for an empty range, one of impact 0."""
        level = np.maximum(np.frexp(end - start)[1] - 1, 0)
        left, right = self.highest[level, start], self.highest[level, end - (1 << level)]
        peak = np.where(self.impacts[right] > self.impacts[left], right, left)
        return np.where(start < end, peak, len(self.places))

    def search(self, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents scoring ``least`` or more; equal scores by place."""
        # Postings of each term in documents before each place.
        before = np.zeros((len(terms), self.size + 1), dtype=np.int32)
        for row, term in zip(before, terms):
            row[self.places[self.starts[term]:self.starts[term + 1]] + 1] = 1
        before = before.cumsum(axis=1, dtype=np.int32).T + self.starts[terms]
        # An interval of documents: for each term its range of postings, its bound, and where it is split.
        start, end = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        bound, split = self._bound(start, end)
        best_places, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        batch = FIRST_BATCH
        while True:
            worst = len(best_places) == k and (best_scores[-1], best_places[-1])
            keep = bound >= (worst[0] if worst else least)
            if worst:  # an interval that can only tie must begin before the last of the best
                tied = keep & (bound == worst[0])
                if tied.any():
                    first = np.where(start[tied] < end[tied], self.places[np.minimum(start[tied], len(self.places) - 1)],
                                     self.size).min(axis=1)
                    keep[tied] = first < worst[1]
            if not keep.all():
                start, end, bound, split = start[keep], end[keep], bound[keep], split[keep]
            if not len(bound):
                return best_places, best_scores
            if len(bound) > batch:
                chosen = np.argpartition(-bound, batch)[:batch]
                rest = np.ones(len(bound), dtype=bool)
                rest[chosen] = False
            else:
                chosen, rest = np.arange(len(bound)), np.zeros(len(bound), dtype=bool)
            places, a, b = split[chosen], start[chosen], end[chosen]
            found, after = before[places], before[places + 1]
            scores = np.where(found < after, self.impacts[found], 0).sum(axis=1)

            good = scores >= (worst[0] if worst else least)
            best_places, best_scores = np.append(best_places, places[good]), np.append(best_scores, scores[good])
            order = np.lexsort((best_places, -best_scores))[:k]
            best_places, best_scores = best_places[order], best_scores[order]

            new_start, new_end = np.concatenate([a, after]), np.concatenate([found, b])
            new_bound, new_split = self._bound(new_start, new_end)
            start, end = np.concatenate([start[rest], new_start]), np.concatenate([end[rest], new_end])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
            batch = min(2 * batch, LAST_BATCH)

    def _bound(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest score that a document of each interval can have, and the place of its highest impact."""
        peaks = self.peaks(start, end)
        impacts = self.impacts[peaks]
        top = peaks[np.arange(len(peaks)), impacts.argmax(axis=1)] if peaks.shape[1] else np.zeros(len(peaks), np.int64)
        return impacts.sum(axis=1), self.places[np.minimum(top, len(self.places) - 1)]


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often each document holds each term of ``vocabulary``, and how many terms it has; none for a text without a term."""

    numbers = {term: n + 1 for term, n in vocabulary.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = terms_of(text.as_py() or b"")
                if words:
                    known = np.array(list(filter(None, map(numbers.get, words))), dtype=np.int32) - 1
                    found, times = np.unique(known, return_counts=True)
                    ids.append(doc_id.as_py())
                    lengths.append(len(words))
                    terms.append(found)
                    counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, _POSTINGS)


def _search(postings: DataFrame, corpus: Corpus, items: list[np.ndarray], least: np.ndarray, k: int) -> DataFrame:
    """``(item, doc_id, score)`` of the ``k`` best documents of every shard for each item."""

    def search_shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
        ids, lists = table["doc_id"], table["terms"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        terms, counts = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        places = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        impacts = corpus.impacts(terms, counts, table["n_terms"].to_numpy()[places])
        shard = Shard(len(sizes), len(corpus.weights), places, terms.astype(np.int64), impacts)
        found = [(n, *shard.search(item, k, max(1, int(low)))) for n, (item, low) in enumerate(zip(items, least))]
        at = np.concatenate([x[1] for x in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(x[1]) for x in found]), pa.int32()),
             ids.take(pa.array(at)).combine_chunks(), pa.array(np.concatenate([x[2] for x in found]), pa.int64())],
            names=["item", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= SHARD_DOCUMENTS:
                yield search_shard(waiting)
                waiting, size = [], 0
        if size:
            yield search_shard(waiting)

    return postings.mapInArrow(search, "item int, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each item, ranked; each partition passes on no more than that."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """Ranked documents of one block of items, given as ``(item_id, distinct terms)``."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    postings = staged(_count_terms(docs, vocabulary), "search-postings")
    documents, length = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) if n else 0 for n in holding],
                       dtype=np.int64)
    corpus = Corpus(documents, length, weights)
    postings = postings.coalesce(max(1, documents // SHARD_DOCUMENTS))  # small shards cost more than their share
    numbered = [np.array([vocabulary[t] for t in terms if weights[vocabulary[t]] > 0], dtype=np.int64) for _, terms in items]

    least = np.ones(len(items), dtype=np.int64)
    if documents > 4 * SHARD_DOCUMENTS:
        share = F.pmod(F.xxhash64("doc_id"), F.lit(-(-documents // SHARD_DOCUMENTS))) == 0
        sample = _best(_search(postings.where(share), corpus, numbered, least, k), k)
        for item, score in sample.where(F.col("rank") == k).select("item", "score").collect():
            least[item] = score
    ids = spark.createDataFrame(pd.DataFrame({"item": range(len(items)), "item_id": pd.array([i for i, _ in items], "Int64")}),
                                "item int, item_id long")
    return _best(_search(postings, corpus, numbered, least, k), k).join(F.broadcast(ids), "item").select(
        "item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of ``docs`` that best match each item of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    document scores the weighted, saturated counts of the item's terms; each
    term counts once, rare ones more. Equal scores go by ascending ``doc_id``, a null
    one last. Rows of one ``item_id`` are one item. Null texts have no term; items
    without a match have no row. Items are taken in blocks of about
    ``ITEM_BLOCK_CHARS`` characters, whose terms travel to all tasks.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_CHARS
    ranked = []
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        for item_id, text in chosen.toLocalIterator():
            terms.setdefault(item_id, set()).update(terms_of(bytes(text)))
        ranked.append(_rank_block(docs, [(i, sorted(t)) for i, t in terms.items()], k))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result
