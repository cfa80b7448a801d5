"""Connected components of principals linked through shared groups.

Label propagation on the bipartite graph (node, group): every node starts with
its own id as label; each round a group takes the smallest label of its
members and each node the smallest label of its groups. Both steps are
ordinary aggregations with map-side combining, so a group with millions of
members never has to fit in one task. A node then also takes the label of the
node that its label names, so distances halve and rounds grow with the
logarithm of the graph's diameter. The loop stops at the fixed point (no label
changed). Labels are checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph where nodes sharing a group are linked.

    ``edges`` has columns client, group_id, node. Output: client, user_id,
    component_id (smallest node id of the component, byte order) and
    component_size.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.where(F.col("node").isNotNull() & F.col("group_id").isNotNull()) \
        .select("client", "group_id", "node").distinct().checkpoint()
    labels = (edges.where(F.col("node").isNotNull())
              .select("client", "node").distinct()
              .withColumn("label", F.col("node"))
              .checkpoint())
    changed = 1
    while changed:
        group_min = (links.join(labels, ["client", "node"])
                     .groupBy("client", "group_id").agg(F.min("label").alias("group_label")))
        offered = (links.join(group_min, ["client", "group_id"])
                   .groupBy("client", "node").agg(F.min("group_label").alias("offer")))
        stepped = (labels.join(offered, ["client", "node"], "left")
                   .select("client", "node", "label", F.least("label", "offer").alias("near")))
        further = labels.select("client", F.col("node").alias("near"), F.col("label").alias("far"))
        updated = (stepped.join(further, ["client", "near"], "left")
                   .select("client", "node", "label", F.least("near", "far").alias("new_label"))
                   .checkpoint())
        changed = updated.where(F.col("new_label") != F.col("label")).limit(1).count()
        labels = updated.select("client", "node", F.col("new_label").alias("label"))
    sizes = labels.groupBy("client", "label").agg(F.count("*").alias("component_size"))
    return (labels.join(sizes, ["client", "label"])
            .select("client", F.col("node").alias("user_id"),
                    F.col("label").alias("component_id"), "component_size"))
