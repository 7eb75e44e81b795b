"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwire.llm.storage import write_and_read


def _stars(edges: DataFrame) -> DataFrame:
    """Each node u, its neighbours v and the smallest node m among them and u."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) the smallest node it can reach: columns node, root.

    Large-star steps hang larger neighbours on a node's smallest neighbour,
    small-star steps do so with the smaller ones, until each component is one
    star. No component is gathered anywhere.
    """
    edges = write_and_read(edges.where("a <> b").select("a", "b").distinct(), "component-edges")
    while True:
        large = _stars(edges).where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        small = small.selectExpr("inline(array(named_struct('v', v, 'm', m), named_struct('v', u, 'm', m)))")
        edges = write_and_read(small.where("v <> m").distinct().toDF("a", "b"), "component-edges")
        ends = edges.selectExpr("inline(array(named_struct('node', a, 'below', 1), named_struct('node', b, 'below', 0)))")
        if ends.groupBy("node").agg(F.sum("below").alias("above"), F.min("below").alias("top")).where("above > 1 or above = 1 and top = 0").isEmpty():
            break
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
