"""Exact ``percent_rank`` within groups, without gathering a group into one task.

``percent_rank() OVER (PARTITION BY g ORDER BY v)`` sorts each group in a single
task, so one group holding a large share of the rows becomes one huge task.
Here rows are first reduced to distinct (g, v) counts, then range-partitioned on
(g, v): a large group spans many partitions. Each partition counts the rows
before every value locally; a small per-(partition, group) summary supplies the
rows of the same group in earlier partitions. The range-partitioned counts are
checkpointed, so the local counts and the summary see the same partitioning
even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def percent_rank_within(df: DataFrame, group_col: str, value_col: str,
                        partitions: int | None = None, out_col: str = "percent_rank") -> DataFrame:
    """Add ``out_col`` = (rows of the group with a smaller value) / (rows of the group - 1).

    A group of one row gets 0. ``value_col`` must not be null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    counts = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (counts.repartitionByRange(n, group_col, value_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier_here = (Window.partitionBy("_part", group_col).orderBy(value_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(earlier_here), F.lit(0)))
    per_part = ranged.groupBy("_part", group_col).agg(F.sum("_c").alias("_t"))
    earlier_parts = (Window.partitionBy(group_col).orderBy("_part")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (per_part
               .withColumn("_offset", F.coalesce(F.sum("_t").over(earlier_parts), F.lit(0)))
               .withColumn("_n", F.sum("_t").over(Window.partitionBy(group_col)))
               .select("_part", group_col, "_offset", "_n"))
    rank = F.when(F.col("_n") > 1, (F.col("_offset") + F.col("_before")) / (F.col("_n") - 1)) \
        .otherwise(F.lit(0.0))
    ranks = (local.join(offsets, ["_part", group_col])
             .select(group_col, value_col, rank.alias(out_col)))
    return df.join(ranks, [group_col, value_col])
