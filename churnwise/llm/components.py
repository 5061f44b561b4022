"""Connected components of a link table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long).

    The component is the smallest node that links reach. Each round every node takes the
    smallest label next to it, then the label of that label, until none changes. Links and
    labels stay in tables in the shared folder; only a checksum reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    selves = links.select(F.explode(F.array("a", "b")).alias("a")).withColumn("b", F.col("a"))
    near = durable(both.unionByName(selves).distinct())
    labels = durable(near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    total = None
    while True:
        # Labels only ever fall, so an unchanged sum means unchanged labels.
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        heard = durable(
            near.join(labels, near["b"] == labels["node"]).groupBy(near["a"].alias("node")).agg(F.min("component").alias("component"))
        )
        further = heard.select(F.col("node").alias("via"), F.col("component").alias("next"))
        labels = durable(heard.join(further, heard["component"] == further["via"]).select("node", F.col("next").alias("component")))
