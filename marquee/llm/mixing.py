"""Mixing sources to target weights by temperature.

A source's weight is its share of tokens raised to an exponent: 1 keeps the
corpus as it is, 0 gives every source the same weight. The exponent is found by
bisection, as the smallest that keeps every source within a repetition limit or
the weights within a target entropy. The weights are then realised as
a stream of blocks: each pass over a source visits its blocks in a new order,
and the last pass ends where the source's budget does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

HALVINGS_PER_JOB = 6
JOBS = 5


@dataclass(frozen=True)
class MixTarget:
    """What the mix must meet: ``max_repetition`` passes over any source, or ``entropy`` of the weights in nats.

    ``token_budget`` is the size of the mix; without one it is the smallest in
    which every document appears at least once.
    """

    max_repetition: float | None = 2.0
    entropy: float | None = None
    token_budget: int | None = None


def word_count(text: Column) -> Column:
    """Words of a text, at least 1, as its number of tokens for the mix."""
    return F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+"))).cast("long")


def _measured(sources: DataFrame, exponents: list[float]) -> list:
    """Per exponent: sum of powers, their entropy, and the highest and lowest weight per token."""
    power, density = F.col("power"), F.col("power") / F.col("tokens")
    return (sources.select("*", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
            .withColumn("power", F.pow("share", "exponent")).groupBy("exponent")
            .agg(F.sum(power).alias("total"), F.sum(power * F.ln(power)).alias("spread"),
                 F.max(density).alias("densest"), F.min(density).alias("thinnest"))
            .withColumn("entropy", F.ln("total") - F.col("spread") / F.col("total"))
            .orderBy("exponent").collect())


def _exponent(sources: DataFrame, target: MixTarget) -> float:
    """Bisect the exponent between 0 and 1; one job looks at all midpoints of the next halvings.

    Entropy and repetition both fall as the exponent rises, so the exponents
    that meet a target lie on one side.
    """
    def meets(row) -> bool:
        if target.entropy is not None:
            return row.entropy < target.entropy
        passes = (row.densest / row.thinnest if target.token_budget is None
                  else row.densest / row.total * target.token_budget)
        return passes <= target.max_repetition

    low, high = 0.0, 1.0
    steps = 1 << HALVINGS_PER_JOB
    for _ in range(JOBS):
        grid = [low + (high - low) * n / steps for n in range(steps + 1)]
        first = next((n for n, row in enumerate(_measured(sources, grid)) if meets(row)), steps)
        if first == 0:
            return low
        low, high = grid[first - 1], grid[first]
    return high


def mix_sources(docs: DataFrame, tokens: Column, target: MixTarget = MixTarget(), seed: int = 0,
                source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs``, repeated or left out to meet the target, with ``copy``, ``block`` and ``position``.

    Sorting by ``position`` (0 to 1) gives the mixed stream, in which every
    stretch holds the sources by weight; ``copy`` numbers the passes from 0.
    Null sources are one source. Repeated rows are rows of their own. Columns
    of ``docs`` with the name of a new one are replaced. A token budget too
    small for the repetition limit leaves the corpus shares as they are.
    """
    docs = docs.drop("copy", "block", "position").withColumn("_tokens", tokens).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")))
    sizes = staged(docs.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")),
                   "mix-sources")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    sources = sizes.withColumn("share", F.col("tokens") / F.lit(float(total)))
    exponent = _exponent(sources, target)
    unit = next(((r.thinnest if target.token_budget is None else r.total / target.token_budget)
                 for r in _measured(sources, [exponent])), 1.0)
    passes = F.round(F.pow("share", F.lit(exponent)) / F.col("tokens") / F.lit(unit), 9)
    quotas = staged(sources.select("_source", "tokens", passes.alias("passes"),
                                   F.ceil(F.sqrt("rows")).alias("blocks")), "mix-weights")

    # A source of n rows has about sqrt(n) blocks of sqrt(n) rows, so neither grows with the other.
    placed = docs.join(quotas.select("_source", "blocks"), "_source").withColumn(
        "block", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.col("blocks"))).drop("blocks")
    blocks = placed.groupBy("_source", "block").agg(F.sum("_tokens").alias("block_tokens"))
    shuffled = Window.partitionBy("_source", "copy").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block")
    left = F.least(F.lit(1.0), F.col("passes") - F.col("copy")) * F.col("tokens")
    schedule = (blocks.join(quotas, "_source")
                .select("*", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)).alias("copy"))
                .withColumn("before", F.sum("block_tokens").over(shuffled) - F.col("block_tokens"))
                .withColumn("room", left - F.col("before")).where("room > 0")
                .select("_source", "block", "copy", "room", (F.col("room") < F.col("block_tokens")).alias("cut"),
                        ((F.col("copy") * F.col("tokens") + F.col("before")) / (F.col("passes") * F.col("tokens")))
                        .alias("position")))
    mixed = placed.join(staged(schedule, "mix-schedule"), ["_source", "block"])
    running = F.sum("_tokens").over(Window.partitionBy("_source", "block", "copy").orderBy(
        F.xxhash64(F.col(id_col), "copy", F.lit(seed)), F.col(id_col)).rowsBetween(Window.unboundedPreceding, 0))
    ended = mixed.where("cut").withColumn("_running", running).where("_running <= room").drop("_running")
    return mixed.where(~F.col("cut")).unionByName(ended).drop("_source", "_tokens", "room", "cut")
