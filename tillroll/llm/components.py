"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (node, root) for every node that has a link and is not itself the smallest of its component.

    Each round points the larger neighbours of a node at its smallest one, then does
    the same with the smaller neighbours, until every component is a star around
    its smallest node.  Rows never outnumber the links.
    """
    order = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = stored(order(links))
    seen = mark(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = order(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        pairs = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(order(pairs))
        now = mark(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
