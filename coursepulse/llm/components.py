"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import durable


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, for the nodes of links ``x``, ``y``.

    Every round ties the neighbours of each node to the smallest node among them, first the larger
    ones, then the smaller ones, which turns any component into a star in a few rounds. Minima are
    taken before the shuffle, and joins split a node with very many neighbours over several tasks.
    """
    links = durable(links.where("x <> y").selectExpr("greatest(x, y) as x", "least(x, y) as y").distinct())
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.sum(F.hash("x", "y"))).first()):
        both = links.unionByName(links.selectExpr("y as x", "x as y"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).selectExpr("x", "least(x, m) as m")
        large = both.where("y > x").join(least, "x").selectExpr("y as x", "m as y").distinct()
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").selectExpr("explode(array(x, y)) as x", "m as y").where("x <> y").distinct()
        links = durable(small)
    return links.selectExpr("x as node", "y as component").unionByName(
        links.selectExpr("y as node", "y as component").distinct())
