"""Vector search, near duplicates, components and packing against brute force, on rows made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import packing
from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import link_fingerprints, near_duplicate_components, near_links, simhash64
from marquee.llm.packing import pack_by_sum_of_squares, pack_pieces
from marquee.llm.vector_search import top_k_neighbours


@pytest.mark.parametrize("shard_vectors,query_block", [(5000, 5000), (150, 7)])
def test_search_equals_brute_force_with_ties(spark, shard_vectors, query_block):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, (700, 4))
    x[100:400] = x[100]  # one very common vector
    rows = [(i, [int(v) for v in row]) for i, row in enumerate(x)] + [(None, [1, 2, 3, 4]), (9000, None), (9001, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5, shard_vectors, query_block).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    scores = x @ x.T
    for query in range(0, 700, 50):
        best = [i for i in np.lexsort((np.arange(700), -scores[query])) if i != query][:5]
        assert [found[query, n + 1] for n in range(5)] == [(i, scores[query, i]) for i in best]
    assert len(found) == 14 * 5


def _components(values, distance):
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def _cloud(size):
    """Fingerprints in dense clouds of near copies, and some far ones."""
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 6)
    values = {0, (1 << 64) - 1}
    while len(values) < size:
        value = int(centres[rng.integers(6)])
        for bit in rng.integers(0, 64, rng.integers(0, 7)):
            value ^= 1 << int(bit)
        values.add(value)
    return sorted(values)


def test_trie_join_finds_every_link_within_its_budget():
    values = _cloud(400)
    label = link_fingerprints(np.array(values, dtype=np.uint64), 4, 4)
    assert label.tolist() == _components(values, 4)


def test_subtries_connect_like_brute_force(spark):
    values = _cloud(300)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    linked = {r.node: r.component for r in connected_components(near_links(frame, 4, subtrie_leaves=40)).collect()}
    groups = {}
    for value, label in zip(signed, _components(values, 4)):
        groups.setdefault(label, set()).add(value)
    for group in groups.values():
        assert {linked.get(v, v) for v in group} == {min(group)}


def test_components_of_odd_documents(spark):
    rows = [(5, "one two three four five"), (3, "ONE two  three four five"), (3, "ONE two  three four five"),
            (7, None), (8, ""), (None, "one two three four five"), (9, "quite other words stand here " * 3)]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.component_id) for r in got if r.doc_id) == [
        (False, 3, 3), (False, 3, 3), (False, 5, 3), (False, 7, 7), (False, 8, 7), (False, 9, 9)]
    assert len(got) == 7
    assert simhash64(None, 4) == simhash64(" \n", 4) == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, 100 + n) for n in range(60)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(31)} | {100 + n: 100 for n in range(60)}


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(3)
    lengths = np.concatenate([rng.integers(1, 101, 3000), [100] * 5])
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = pack_pieces(rows, capacity=100, group_pieces=500).orderBy("sequence_id", "offset").collect()
    assert len(packed) == len(lengths)
    ends = {}
    for row in packed:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.03 * lengths.sum() / 100
    assert pack_by_sum_of_squares(np.array([], dtype=np.int64), 100)[0].size == 0
    assert pack_pieces(rows.where("false"), 100).count() == 0


def test_pieces_over_half_the_capacity_need_few_levels(spark, monkeypatch):
    levels = []
    packed = packing._packed
    monkeypatch.setattr(packing, "_packed", lambda *args: levels.append(args[1]) or packed(*args))
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), (51 + F.col("id") % 50).alias("length"))
    result = pack_pieces(rows, capacity=100, group_pieces=20)
    assert result.select("sequence_id").distinct().count() == 4000 and len(levels) <= 8 and levels[0] == 200
