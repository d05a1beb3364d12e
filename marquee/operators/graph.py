"""Connected components of a bipartite membership graph, as iterated DataFrame joins.

Nodes (say companies) are connected when they share a group (say a movie). No
node pairs are generated: each round computes the smallest label per group and
then the smallest label per node (two aggregations that combine partially), then
jumps every label to its label's label, which halves path lengths. Each round's
labels are checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(memberships: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Return ``(node, component_id, component_size)`` for every node in ``memberships``.

    ``component_id`` is the smallest node id in the component.
    """
    edges = (memberships.where(F.col(node_col).isNotNull() & F.col(group_col).isNotNull())
             .select(group_col, node_col).distinct().checkpoint())
    labels = edges.select(node_col).distinct().withColumn("label", F.col(node_col)).checkpoint()
    while True:  # labels only ever fall, so this ends
        per_group = (edges.join(labels, node_col).groupBy(group_col)
                     .agg(F.min("label").alias("group_label")))
        offered = (edges.join(per_group, group_col).groupBy(node_col)
                   .agg(F.min("group_label").alias("offered")))
        stepped = (labels.join(offered, node_col, "left")
                   .select(node_col, F.least("label", F.coalesce("offered", "label")).alias("label")))
        target = stepped.select(F.col(node_col).alias("_t"), F.col("label").alias("_tl"))
        jumped = (stepped.join(target, stepped["label"] == target["_t"], "left")
                  .select(node_col, F.least("label", F.coalesce("_tl", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), node_col)
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(node_col, F.col("label").alias("component_id"), "component_size"))
