"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racemart.sources.saved import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node nearby: the larger ones (large star) or the smaller ones and the node itself."""
    both = links if not large else links.union(links.select("small", "node"))
    least = both.groupBy("node").agg(F.min("small").alias("least")).withColumn("least", F.least("node", "least"))
    near = both.join(least, "node")
    if large:
        moved = near.where(F.col("small") > F.col("node")).select(F.col("small").alias("node"), F.col("least").alias("small"))
    else:
        moved = near.select(F.col("small").alias("node"), F.col("least").alias("small")).union(least.select("node", "least"))
    return moved.where(F.col("node") > F.col("small")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node that it reaches: columns ``node``, ``component``.

    ``links`` has two integer columns. The smallest node of a component has no row. Null ends and links
    of a node to itself are left out. Every round keeps no more rows than there are links.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("small")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links, before = saved(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "small").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("small").alias("component"))
        links, before = saved(_stars(_stars(links, True), False)), state
