"""How much each quality filter removes, in every order in which the filters can run.

A filter's removals depend on what ran before it, so documents are counted once
by the exact set of filters they fail. From those counts follows what any
coalition of filters removes, and the difference between two coalitions is what
one step of an order removes. A filter's fair share over all orders, its Shapley
value, is the solution of a least-squares problem over the coalitions, solved in
rational numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = re.compile(rb"[#$%&*|]")
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """Solution of a system of linear equations with one solution, by elimination."""
    rows = [row + [value] for row, value in zip(matrix, right)]
    for at in range(len(rows)):
        pivot = next(n for n in range(at, len(rows)) if rows[n][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for n, row in enumerate(rows):
            if n != at and row[at]:
                rows[n] = [x - row[at] * y for x, y in zip(row, rows[at])]
    return [row[-1] for row in rows]


def shapley_values(worth: Sequence[int]) -> list[Fraction]:
    """Shapley value of each player, exactly; ``worth[s]`` is what the coalition with bits ``s`` achieves.

    The values are the additive game closest to ``worth`` under the Shapley
    kernel's weights, among those that share out the whole coalition's worth.
    """
    players = len(worth).bit_length() - 1
    if players == 1:
        return [Fraction(worth[1])]
    weight = [Fraction(0)] + [Fraction(players - 1, comb(players, k) * k * (players - k)) for k in range(1, players)]
    partial = range(1, len(worth) - 1)
    normal = [[sum(weight[s.bit_count()] for s in partial if s >> i & s >> j & 1) for j in range(players)] + [Fraction(1)]
              for i in range(players)]
    aims = [sum((weight[s.bit_count()] * worth[s] for s in partial if s >> i & 1), Fraction(0)) for i in range(players)]
    shared = [Fraction(1)] * players + [Fraction(0)]
    return _solve(normal + [shared], aims + [Fraction(worth[-1])])[:players]


def removals(failing: Sequence[int]) -> list[int]:
    """Documents that each coalition of filters removes, from the documents failing exactly each set of filters."""
    return [sum(n for fails, n in enumerate(failing) if fails & coalition) for coalition in range(len(failing))]


def order_report(filters: str, failing: Sequence[int], good: Sequence[int], toxic: Sequence[int]) -> list[tuple]:
    """One row per order of ``filters`` and step in it; the counts are by exact set of failed filters."""
    total, removed = sum(failing), removals(failing)
    good_removed, toxic_removed = removals(good), removals(toxic)
    orders = factorial(len(filters))
    shares = [int(value * orders) for value in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[f] for f in order), 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            gone = removed[after] - removed[before]
            rows.append((name, step, total - removed[after], gone, removed[1 << f] - gone, failing[1 << f],
                         good_removed[after] - good_removed[before], toxic_removed[after] - toxic_removed[before], shares[f]))
            before = after
    return rows


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """Report every order of ``filters`` for each ``part``.

    ``counts`` has rows ``(part, fails, n, good, toxic)``: documents failing
    exactly the filters whose bits are set in ``fails``, and how many of them are
    good or toxic. Rows of one part and set add up. A part has 2 to the number of
    filters sets, so its counts fit one row; parts are reported in parallel.
    """
    sets = 1 << len(filters)
    tables = (counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
              .groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells")))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                table = [[0] * sets for _ in range(3)]
                for cell in cells:
                    for kind, name in enumerate(("n", "good", "toxic")):
                        table[kind][int(cell["fails"])] = int(cell[name])
                yield pd.DataFrame([(part, *row) for row in order_report(filters, *table)],
                                   columns=[c.split()[0] for c in _REPORT.split(", ")])

    return tables.mapInPandas(report, _REPORT)


def text_failures(text: str) -> int:
    """Bits of the filters that a text fails by itself: 1 short, 2 repetitive, 4 in capitals, 8 holding markup signs."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS) + 2 * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
            + 4 * (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) + 8 * bool(_SIGNS.search(raw)))


def check_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``fails``, the filters that it fails by itself, and ``digest``, its SHA-256; null counts as empty."""
    kept = [c for c in docs.columns if c != "text"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(len(kept))]
            fails = pa.array([text_failures(t) for t in texts], pa.int32())
            digests = pa.array([sha256(t.encode("utf-8", "surrogatepass")).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [fails, digests], names=kept + ["fails", "digest"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema] + ["fails int, digest binary"]
    return docs.select(*kept, "text").mapInArrow(check, ", ".join(schema))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)`` of ``docs`` by language; bit 16 marks a text that a smaller ``doc_id`` holds too.

    A null text counts as empty, a null language as the part ``''``, and a null id as the
    largest. ``labels`` gives ``quality`` and ``toxic`` by ``doc_id``; of repeated labels the
    highest counts. Texts are hashed where they are read and never shuffled, and copies are
    added up before their hashes meet.
    """
    rows = check_texts(docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                                   F.coalesce("lang", F.lit("")).alias("part"), "text"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    cell = ["digest", "part", "fails", "good", "toxic"]
    rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    # With each id counted once, the smallest struct of a cell tells how many rows hold its smallest id.
    cells = (rows.groupBy("id", *cell).count()
             .groupBy(cell).agg(F.sum("count").alias("n"), F.min(F.struct("id", "count")).alias("head")))
    heads = cells.groupBy("digest").agg(F.min("head.id").alias("first"))
    firsts = F.when(F.col("head.id") == F.col("first"), F.col("head.count")).otherwise(0)
    split = cells.join(heads, "digest").withColumn("firsts", firsts).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("fails"), F.col("firsts").alias("n")),
            F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")))).alias("x"))
    return split.select("part", "x.fails", "x.n", (F.col("x.n") * F.col("good")).alias("good"),
                        (F.col("x.n") * F.col("toxic")).alias("toxic"))
