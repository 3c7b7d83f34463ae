"""Connected components of a graph given as links, by star contraction.

Every step ties each node's neighbours to the smallest of them, first among the
larger and then among the smaller ones, until each component is one star around
its smallest node. Steps are joins and minima, so no component is ever held
whole, and each is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.session import scratch_path


def _larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).repartition("a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).repartition("a")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    near = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least.select("a", F.col("m").alias("b")))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either tied to one other node, or only has others tied to it."""
    ends = links.select(F.col("a").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.max((F.col("up") + F.col("down") > 1).cast("int"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, of links (a, b) between long ids.

    Nodes that are the smallest of their component aren't listed, nor are links of a node to itself.
    """
    spark = links.sparkSession
    edges = links.toDF("a", "b")
    while True:
        path = scratch_path(spark, "stars")
        _smaller(_larger(edges)).filter("a != b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        if _are_stars(edges):
            return edges.toDF("node", "component")
