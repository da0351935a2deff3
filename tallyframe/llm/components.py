"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources import fs


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``root``. In each round all larger neighbours of a node, then all smaller
    ones, are linked to its smallest neighbour instead, which turns every component into a star in a
    number of rounds that grows with the logarithm of its size. Each round is written to the shared
    folder. Repeated links and links from a node to itself are allowed.
    """
    spark = links.sparkSession
    work = fs.new_run_dir(spark, "components")
    state, k = None, 0
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{work}/0")
    while True:
        now = spark.read.parquet(f"{work}/{k}")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).groupBy("node").agg(
                F.min("root").alias("root"))
        state = found
        both = now.filter("a != b").union(now.filter("a != b").select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        loops = now.filter("a = b")
        larger = larger.distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(nearest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.a", "link.b")
        k += 1
        smaller.filter("a != b").union(loops).distinct().write.parquet(f"{work}/{k}")
