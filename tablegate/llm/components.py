"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.common import checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id (``component``) of every ``id`` that occurs in ``links``.

    Rounds of two steps: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Links turn into stars, whose
    centres are the smallest ids; the number of rounds grows with the logarithm
    of the longest path.  Minima are combined before the shuffle, so a centre
    with many links needs no large task.

    Links with a null end are ignored, links of a node to itself keep the node.
    """
    given = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).dropna()
    edges = checkpointed(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    loops = edges.filter("u = v").select("u")
    edges = edges.filter("u > v")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.filter("u > v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = checkpointed(smaller.select("e.*").filter("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("id")).union(loops).distinct().join(stars.select("id"), "id", "left_anti")
    return stars.union(centres.select("id", F.col("id").alias("component")))
