"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellarlens.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each row of ``links`` (u, v) with ``m``, the smallest of u and u's neighbours."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(smallest, "u")


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger, then its smaller neighbours on the smallest one."""
    both = links.union(links.select("v", "u"))
    large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    pointed = _smallest_neighbour(large.where("u > v").distinct())
    return (pointed.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(pointed.select("u", F.col("m").alias("v")))
            .where("u > v").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of a link that isn't the smallest itself.

    ``links`` has two columns of comparable ids.  Alternating large and small stars
    (Kiveris et al., "Connected Components in MapReduce and Beyond") need about log(n)
    rounds.  Every round is written to the shared folder, so that a lost executor costs
    its tasks and not the rounds before.
    """
    current = materialize(links.toDF("u", "v").where("u <> v")
                          .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                          .distinct(), "links")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return current.toDF("node", "component")
        state = found
        current = materialize(_stars(current), "links")
