"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_run_folder


def _pull(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them and itself."""
    both = links if larger_only else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = both.join(least, "a")
    if larger_only:
        own = least.select(F.col("a"), F.col("least").alias("b"))
        return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a != b").distinct()
    return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every linked node.

    ``links`` has two columns of one type. Each round ties neighbours to smaller ones until
    every node points to its root; its result is written, so a lost executor repeats one
    round at most.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    known, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known, turn = state, turn + 1
        links = _pull(_pull(links, larger_only=False), larger_only=True)
