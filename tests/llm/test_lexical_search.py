"""Ranked search against scoring every document, on rows made up here."""

import math
import random
import re

import numpy as np
import pytest

from marquee.llm import lexical_search
from marquee.llm.jobs import benchmark_matches
from marquee.llm.lexical_search import Shard, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(CAPITALS) for t in TERM.findall(text or "")]


def _ranked(docs, items, k):
    counted = {doc_id: _terms(text) for doc_id, text in docs}
    counted = {doc_id: terms for doc_id, terms in counted.items() if terms}
    n, length = len(counted), sum(map(len, counted.values()))
    found = []
    for item_id, text in items:
        scores = {}
        for term in set(_terms(text)):
            holding = [doc_id for doc_id, terms in counted.items() if term in terms]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
            for doc_id in holding:
                tf, m = counted[doc_id].count(term), 100 - 50 + (50 * len(counted[doc_id]) * n) // length
                scores[doc_id] = scores.get(doc_id, 0) + weight * (1000000000 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        found += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(found)


def test_terms():
    text = "Ab-c 12É!É漢_x\x7fy z's"
    assert [t.decode() for t in terms_of(text.encode())] == _terms(text) == ["ab", "c", "12É", "É漢", "x", "y z", "s"]


@pytest.mark.parametrize("shard_documents", [1 << 13, 60])
def test_search_equals_scoring_every_document(spark, scratch, monkeypatch, shard_documents):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard_documents)
    rng = random.Random(shard_documents)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(n, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for n in range(500)]
    docs += [(1000 + n, "Same W1 w2, w7 w11") for n in range(150)]  # copies: ties by id
    docs += [(2000, None), (2001, ""), (2002, " .,! ")]
    items = [(n, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for n in range(25)]
    items += [(30, None), (31, "nowhere"), (32, "w7 same W7"), (33, "!?")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_matches(spark, scratch, 20).collect())) == _ranked(docs, items, 20)


def test_search_without_documents_or_items(spark, scratch):
    for name, column in (("documents", "doc_id"), ("benchmark", "item_id")):
        spark.createDataFrame([], f"{column} long, text string").write.parquet(f"{scratch}/{name}.parquet")
    assert benchmark_matches(spark, scratch).collect() == []


def test_highest_impact_of_any_interval():
    rng = np.random.default_rng(6)
    places, terms = np.tile(np.arange(50), 3), np.repeat(np.arange(3), 50)
    shard = Shard(50, 3, places, terms, rng.integers(0, 9, 150))
    ranges = np.array([(50 * t + a, 50 * t + b) for t in range(3) for a in range(51) for b in range(a, 51)])
    peaks = shard.peaks(ranges[:, 0], ranges[:, 1])
    for (a, b), peak in zip(ranges, peaks):
        assert peak == (a + shard.impacts[a:b].argmax() if a < b else 150)
