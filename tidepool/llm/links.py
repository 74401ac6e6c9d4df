"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_at_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours to the least node that it knows."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    known = links.join(least, F.col("a") == F.col("node"))
    if larger:
        return known.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (known.select("b", "least").union(least.select("node", "least"))
            .where("b <> least").toDF("a", "b"))


def _settled(links: DataFrame) -> bool:
    """Whether every link leads from a node with no other link straight to a root."""
    roles = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(links.select("b", F.lit(0)))
    mixed = roles.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return mixed.where("down > 1 or down = 1 and least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's least node) for every linked node of ``links`` (a, b).

    Each round keeps one row for each link at most and roughly halves the depth of every
    component; rounds go on until all are stars, however many that takes.  A node with many links
    is summed up before the shuffle.  Roots and nodes without links don't appear.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _settled(links):
        far = _point_at_least(links.union(links.select("b", "a")), larger=True).distinct()
        links = _point_at_least(far, larger=False).distinct().checkpoint()
    return links.toDF("node", "root")
