"""Packing tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt into
groups of bounded size, and each group is packed by the sum-of-squares rule:
longest pieces first, each goes to the open sequence after which the squared
counts of open sequences per remaining gap sum to the least. The sequences that
a group leaves open are then packed against those of the other groups, level
by level, so the number of groups costs no space.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.staging import staged
from marquee.llm.word_memory import WordMemory

CAPACITY = 4096
GROUP_PIECES = 20_000
MOST_LEFT_OPEN = 0.7
REMEMBERED_WORDS = 400_000
_PIECES = "piece int, start long, length long, ids_crc32 long"


# Bytes as the vocabulary spells them: printable ones as themselves, the others as letters from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {b: b for b in _SHOWN} | {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}
# Words in Western letters with closing marks: lower-casing and splitting them takes no library.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|%*&$#]*)")


class WordIds:
    """Token ids of texts, as bytes.

    The vocabulary drops white space, so a text's ids are those of its words
    one after another.
    """

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.words = WordMemory(self._word_ids, REMEMBERED_WORDS)

    def _word_ids(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain[1].lower(), plain[2]
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(SPELLING)
            ids = [t.id for t in self.merge(letters)]
            if marks:
                ids += [t.id for t in self.merge(marks)]
        else:
            ids = self.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def text_ids(self, text: str) -> bytes:
        return b"".join(self.words.all(text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, text_col: str = "text", end_id: int = 1,
                 capacity: int = CAPACITY) -> DataFrame:
    """Replace the text by its pieces: ``piece``, ``start``, ``length`` and the checksum of its ids.

    A document's ids end with ``end_id``; only documents over ``capacity`` are
    cut. A null or empty text is one piece holding just the end id. Columns of
    ``docs`` with the name of a new one are replaced.
    """
    with open(os.fspath(vocabulary_path), encoding="utf-8") as file:
        vocabulary = file.read()
    kept = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids_crc32")]
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(vocabulary)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(len(kept))):
                ids = words.text_ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*pieces)) if pieces else [()] * 4
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            own = batch.select(list(range(len(kept)))).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                own.columns + [pa.array(c, t) for c, t in zip(columns, types)],
                names=kept + ["piece", "start", "length", "ids_crc32"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema] + [_PIECES])
    return docs.select(*kept, text_col).mapInArrow(cut, schema)


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first.

    ``open_with[g]`` counts open sequences with gap ``g``. Putting a piece of
    length s into one with gap g changes the sum of squares by
    2 * (open_with[g - s] - open_with[g] + 1), and by one less where it fills the
    sequence. A new sequence is begun only when the piece fits nowhere.
    """
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    open_with = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        gaps = np.flatnonzero(open_with[size:capacity])
        if len(gaps):
            change = open_with[gaps] - open_with[gaps + size]
            gap = int(gaps[change.argmin()]) + size
            number = waiting[gap].pop()
            open_with[gap] -= 1
        else:
            gap, number = capacity, sequences
            sequences += 1
        sequence[at], offset[at] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            open_with[gap - size] += 1
    return sequence, offset


def _packed(items: DataFrame, groups: int, capacity: int, first: int) -> DataFrame:
    """Pack ``(item, length)`` within random groups, numbered from ``first``: adds ``bin`` and ``place``."""

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["length", "item"], kind="stable").reset_index(drop=True)
        number, place = pack_by_sum_of_squares(batch["length"].to_numpy(), capacity)
        return batch.assign(bin=(batch["bucket"].to_numpy() << 32) + number, place=place)[["item", "length", "bin", "place"]]

    return (items.withColumn("bucket", F.pmod(F.xxhash64("item"), F.lit(groups)))
            .withColumn("bucket", F.col("bucket") + first).groupBy("bucket").applyInPandas(pack, "item long, length long, bin long, place long"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps. Repeated rows are packed as
    separate pieces. Sequence ids are unique but not consecutive.
    """
    numbered = staged(pieces.withColumn("item", F.monotonically_increasing_id()), "packing-pieces")
    count = numbered.count()
    groups = max(1, -(-count // group_pieces))
    placed = staged(_packed(numbered.select("item", "length"), groups, capacity, 0), "packing-level")
    home = placed.select("item", F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
    first = 0
    while groups > 1:
        # What earlier groups left open is packed again as whole blocks, in fewer groups of the same size. Where most
        # sequences stay open, their gaps fit nothing that is left, and another level would save next to nothing.
        fills = placed.groupBy("bin").agg(F.sum("length").alias("length"))
        blocks = staged(fills.where(F.col("length") < capacity).withColumnRenamed("bin", "item"), "packing-open")
        fewer = max(1, -(-blocks.count() // group_pieces))
        if fewer > groups * MOST_LEFT_OPEN:
            break
        first, groups = first + groups, fewer
        placed = staged(_packed(blocks, groups, capacity, first), "packing-level")
        moved = placed.select(F.col("item").alias("sequence_id"), "bin", "place")
        home = (home.join(moved, "sequence_id", "left")
                .select("item", F.coalesce("bin", "sequence_id").alias("sequence_id"),
                        (F.col("offset") + F.coalesce("place", F.lit(0))).alias("offset")))
    return numbered.join(home, "item").drop("item")
