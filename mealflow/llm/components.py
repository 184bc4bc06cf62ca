"""Connected components of a large set of links, without gathering any component.

Every round points each node to the smallest neighbour known to it, first through its
larger neighbours, then through its smaller ones (the alternating star algorithm), which
needs few rounds even for long chains. A node linked with a third of all others is handled
by aggregates and joins only, and every round is saved to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.tables import written


def _stars(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b; returns links of the same form."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    # Larger neighbours of a node move to the smallest of all.
    large = written(
        links.join(written(least, "least"), F.col("b") == F.col("node")).select("a", F.col("m").alias("b")).where("a > b").distinct(), "links")
    # Smaller neighbours, and the node itself, do the same.
    least = written(large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")), "least")
    small = large.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return written(small.unionAll(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    ``links`` has two columns of integer ids. Links of a node with itself are ignored.
    """
    a, b = links.columns
    now = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        # At the end every node has one link, to its smallest; nothing changes any more.
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            break
        state, now = after, _stars(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
