"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two long columns, a and b. Each round gives a node the smallest
    component among its neighbours, then that component's own. Both sides of each
    join are stored tables, so a node with very many links can be split.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.filter("a != b").distinct(), "links")
    found = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    total = None
    while True:
        # Components only fall, so an equal sum means that none changed.
        before, total = total, found.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return found
        near = both.join(found.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "component")
        least = saved(near.unionByName(found).groupBy("node").agg(F.min("component").alias("component")), "components")
        onward = least.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = saved(
            least.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component")),
            "components",
        )
