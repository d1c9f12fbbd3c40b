"""Connected components of links that Spark holds as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Join each node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours above a node, otherwise those below it and the node itself.
    """
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has integer columns ``a`` and ``b``.  Alternating stars halve the depth of
    a component each round, so the rounds grow with the logarithm of its longest path.
    """
    now = written(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        now = written(_star(_star(now, True), False), "links")
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
