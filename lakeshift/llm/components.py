"""Connected components of a graph given as links, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeats and links from a
    node to itself don't matter, and rows with a null are ignored.  Each round links every
    node's neighbours to the smallest of them, first the larger neighbours and then the
    smaller ones, until only stars around the smallest nodes remain.  The rounds grow with
    the logarithm of a component's diameter.  Only a count and a checksum reach the driver.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where("high != low").distinct().checkpoint())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        # Every node's larger neighbours go to the smallest node around it, itself included.
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        larger = around.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low"))
        # Its smaller neighbours, and the node itself, go to the smallest of them.
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low != least").select("low", "least")
        edges = least.union(smaller).toDF("high", "low").distinct().checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
