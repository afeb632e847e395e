"""Connected components of a graph whose links lie in a table.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
shrink every component to a star around its smallest node. Each step is a grouped minimum and a join that spreads the
links of a node with very many over several tasks. No link reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.operators.joins import lookup_join


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); the label is the smallest node that it is linked with.

    Repeated links, links in both directions and links of a node with itself change nothing; a node that is only
    linked with itself, and links with null, are left out. Nodes may be of any type with an order, structs included.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = stored(links.dropna(subset=["a", "b"]).where("a <> b").select(*pair).distinct(), "components")
    before = None
    while (now := _checksum(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # how many links a node has tells the join which ones to spread
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
        large = lookup_join(both.where("b > a"), least, ["a"], "inner", weight="n").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        small = lookup_join(large, least, ["a"], "inner", weight="n").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "components")
    nodes = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
