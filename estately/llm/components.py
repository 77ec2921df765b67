"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: (``node``, ``component``).

    ``links`` has columns ``a`` and ``b``. Each round gives every node the smallest label among
    its neighbours and then that label's own label, so long chains halve from round to
    round. Every round's labels are checkpointed.
    """
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("x"))
    both = checkpointed(both.select("x.*"))
    labels = checkpointed(both.groupBy("node").agg(F.min(F.least("node", "near")).alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("near"), "component"), "near")
                .groupBy("node").agg(F.min("component").alias("seen")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("component").alias("before"), F.least("component", "seen").alias("component")))
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        updated = checkpointed(lower.join(jumps, "component", "left")
                               .select("node", "before", F.least("component", "further").alias("component")))
        labels = updated.select("node", "component")
        if updated.where("before != component").isEmpty():
            return labels
