"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with the least of ``u`` and its neighbours as ``m``."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node has one link and points at a node that has none."""
    crowded = links.groupBy("u").count().filter("count > 1")
    if not crowded.isEmpty():
        return False
    return links.join(links.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(u, v)``; the component is its least node.

    Every round hooks the larger neighbours of each node to its least
    neighbour, then the smaller ones, until each component is a star around
    its least node.  The number of rounds grows with the logarithm of the
    longest chain, there is no limit on it, and a node with very many links
    is only ever pre-aggregated or joined to one row.  Each round is a
    checkpoint in the folder of ``spark.checkpoint.dir``.  Links with a NULL
    end and links of a node with itself are ignored.
    """
    links = (links.select("u", "v").filter("u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    while not _is_star_forest(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_with_least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        least = _with_least_neighbour(larger)
        links = (least.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v")))
                 .distinct().checkpoint())
    centres = links.select(F.col("v").alias("id")).distinct()
    return (links.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(centres.select("id", F.col("id").alias("component"))))
