"""Connected components of a link table, by alternating star steps.

Each step lets every node point its neighbours at the smallest node it knows.
All steps are aggregations and joins; nothing is gathered in one place, and the
number of steps grows with the logarithm of a component's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlake.llm.saved import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a > b).

    Large star: a node hands the smallest of its neighbourhood to its larger
    neighbours. Small star: to its smaller neighbours and itself.
    """
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        moved = around.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has two integer columns; direction, repeats and self-links do not
    matter, and rows with a null are ignored. The component is the smallest
    node reachable. No links give no rows.
    """
    x, y = (F.col(name) for name in links.columns)
    now = saved(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct(), "links")
    while True:
        stars = saved(_star(_star(now, larger=True), larger=False), "links")
        # Done when every node has one link and no link's target has a link itself.
        seen = stars.select("a").union(stars.select("b").distinct())
        if seen.groupBy("a").count().where("count > 1").isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        now = stars
