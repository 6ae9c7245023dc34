"""Connected components of a large graph by hooking and shortcutting, all in DataFrames.

Links stay distributed; only the number of changed labels reaches Spark's driver. Every round
is written to the shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Each round sends the smallest label of a node's neighbours to the node and to its old label, then
    follows labels one step. Labels only fall, so equal results of two rounds mean the end; the number
    of rounds is about the logarithm of the longest path. Self links are allowed; no links give no rows.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    while True:
        labels = labels.checkpoint()
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        own = labels.select("node", F.col("component").alias("old"))
        low = seen.groupBy("node").agg(F.min("component").alias("near")).join(own, "node")
        low = low.select("node", "old", F.least("near", "old").alias("low"))
        hooks = low.select(F.col("old").alias("node"), "low").union(low.select("node", "low"))
        hooked = hooks.groupBy("node").agg(F.min("low").alias("component"))
        onward = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = hooked.join(onward, "component").select("node", F.least("component", "next").alias("component")).checkpoint()
        changed = new.join(own, "node").where(F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if not changed:
            return labels
