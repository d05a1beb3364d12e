"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards of bounded size. A shard's tree halves its vectors
at the median of the widest dimension and keeps a tight bounding box per node;
the box gives an upper bound of any inner product inside it. A query visits
nodes best bound first and stops when no bound can beat its k-th score. Queries
search one shard first, and take the k-th score found there along to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

LEAF_VECTORS = 256
SHARD_VECTORS = 20_000
QUERY_BLOCK = 5_000
_FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Vectors in leaf order, and per node: range, bounding box, smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int, int]] = []  # start, end, left child, right child
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.least: list[int] = []
        self._ids, self._vectors = ids, vectors
        self._build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _build(self, start: int, end: int) -> int:
        own = self.order[start:end]
        inside = self._vectors[own]
        low, high = inside.min(axis=0), inside.max(axis=0)
        node = len(self.nodes)
        self.nodes.append((start, end, -1, -1))
        self.low.append(low)
        self.high.append(high)
        self.least.append(int(self._ids[own].min()))
        if end - start > LEAF_VECTORS:
            half = (end - start) // 2
            widest = int((high - low).argmax())
            self.order[start:end] = own[np.argpartition(inside[:, widest], half)]
            self.nodes[node] = (start, end, self._build(start, start + half), self._build(start + half, end))
        return node

    def bound(self, node: int, query: np.ndarray) -> float:
        return float(np.maximum(query * self.low[node], query * self.high[node]).sum())

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float) -> list[tuple[float, int]]:
        """The ``k`` best ``(score, -id)`` with a score of at least ``floor``, equal scores by smaller id."""
        best: list[tuple[float, int]] = []
        ahead = [(-self.bound(0, query), 0)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            if len(best) == k:
                floor = max(floor, best[0][0])
            if -bound < floor:
                break
            if len(best) == k and (-bound, -self.least[node]) <= best[0]:
                continue  # could only tie, with larger ids
            start, end, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(ahead, (-self.bound(child, query), child))
                continue
            scores = self.vectors[start:end] @ query
            near = np.flatnonzero(scores >= floor)
            if len(near) > k + 1:  # only the k best of this leaf can count, besides the query itself
                near = near[np.lexsort((self.ids[start:end][near], -scores[near]))[:k + 1]]
            for at in near:
                found = (float(scores[at]), -int(self.ids[start + at]))
                if -found[1] == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), dtype=np.float64)


def top_k_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS,
                     query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with other ids.

    Both inputs hold ``vec_id`` and ``vector``, an array of whole numbers; sums
    must stay below 2^53, where doubles are exact. Queries meet only vectors of
    their own length. Rows with a null id, a null vector or a null component
    take no part. Equal scores go to the smaller id. A query id that repeats is
    searched once, with its smallest vector.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
                .select("vec_id", "vector", F.size("vector").alias("width")))

    vectors = usable(vectors)
    queries = usable(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    shards = max(1, -(-vectors.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // query_block))
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = staged(queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
                   .withColumn("home", F.pmod(F.col("block"), F.lit(shards))), "search-queries")

    def search(key: tuple, own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            tree = KDTree(own["vec_id"].to_numpy(), _matrix(own["vector"]))
            floors = wanted["floor"].fillna(-np.inf)
            for query_id, query, floor in zip(wanted["vec_id"], _matrix(wanted["vector"]), floors):
                found += [(query_id, -vec_id, int(score)) for score, vec_id in tree.search(query, query_id, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def searched(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        return (candidates.groupBy(*keys).cogroup(pairs.groupBy(*keys)).applyInPandas(search, _FOUND))

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    at_home = sharded.select("*", every_block).where(F.pmod("block", F.lit(shards)) == F.col("shard"))
    first = staged(searched(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double")),
                            at_home), "search-home")
    if shards > 1:
        floors = (first.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n"))
                  .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "floor"))
        every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
        others = staged(asked.join(floors, "vec_id", "left"), "search-queries").select("*", every_shard).where("shard <> home")
        elsewhere = sharded.select("*", every_block).where(F.pmod("block", F.lit(shards)) != F.col("shard"))
        first = first.unionByName(searched(others, elsewhere))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
