"""Labelled rows for fitting, and the rows kept apart for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def held_out(id_col: str) -> Column:
    """True for the quarter of ids that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id, so a rerun takes the same."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label_col).isNotNull())
              .groupBy(label_col).count().collect()}
    if not counts:
        return rows.limit(0)
    slots = 1 << 30
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots))
    share = F.create_map(*[F.lit(x) for label, n in counts.items()
                           for x in (label, min(slots, slots * per_label // n))])
    return rows.where(F.col(label_col).isNotNull() & (place < share[F.col(label_col)]))
