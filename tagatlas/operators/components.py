"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.session import new_run_dir
from tagatlas.sources.counts import fingerprint_columns


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a, b): the smallest node it is linked with.

    Each round first links the larger neighbours of every node with the smallest
    node around it, then the smaller ones. Chains shrink by half or more in a round,
    so even long ones take few. Between rounds the edges are stored, which keeps
    plans short and lets lost tasks start from there. The end is reached when a
    round changes nothing; then every node is linked with its smallest one only.
    """
    spark, before = edges.sparkSession, None
    edges = edges.select(F.greatest("a", "b").cast("bigint").alias("a"), F.least("a", "b").cast("bigint").alias("b"))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a > b").distinct()
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        both = both.select("col.*")
        outer = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = _lowest(outer)
        inner = outer.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        path = new_run_dir(spark, "links")
        inner.union(lowest).distinct().write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(*fingerprint_columns(["a", "b"])).first()
        if now == before:
            return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
                    .select("node", F.coalesce("b", "node").alias("component")))
        before = now
