"""Connected components over group memberships, as iterated DataFrame joins.

Input is a membership table (node, group): two nodes are linked when they share a group (a DOI,
an item, a fingerprint). Pairs inside a group are never materialised. Each round:

1. every group takes the smallest label among its members;
2. every node takes the smallest label among its groups and its own;
3. all nodes that shared a label before take the smallest label any of them found;
4. pointer jumping: every node takes the label of its label.

Steps 3 and 4 make the number of rounds grow with the logarithm of a chain's length, so the loop
simply runs until a round changes nothing. Labels only decrease and always name a node of the
same component, so each component then carries its smallest node. Labels are checkpointed each
round to keep the lineage short and to survive the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.session import checkpoint_root


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node`` (any orderable type, e.g. a struct); ``memberships`` has
    ``node`` and ``group``. Returns (node, component). Nodes that share no group with another
    node stay out of the loop and label themselves.
    """
    checkpoint_root(nodes.sparkSession)
    m = memberships.select("node", "group").distinct()
    shared = m.groupBy("group").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    m = m.join(shared.select("group"), "group", "left_semi").checkpoint()
    labels = m.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        group_min = m.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        via_groups = m.join(group_min, "group").groupBy("node").agg(F.min("glabel").alias("found"))
        stepped = labels.join(via_groups, "node")
        best = stepped.groupBy("label").agg(F.min("found").alias("best"))
        hooked = stepped.join(best, "label").select("node", F.col("label").alias("old"), F.col("best").alias("label"))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        jumped = (
            hooked.join(parent, "label")
            .select("node", F.col("parent_label").alias("label"), (F.col("parent_label") != F.col("old")).alias("moved"))
            .checkpoint()
        )
        labels = jumped.select("node", "label")
        if jumped.filter("moved").isEmpty():
            break
    return (
        nodes.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("label", "node").alias("component"))
    )
