"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.storage import written


def components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) of long ids to one row (node, root) per node, ``root`` being the smallest id it is connected to.

    Every round links each node's larger neighbours to its smallest one, then
    the smaller ones, which leaves stars after a number of rounds that grows
    with the logarithm of the graph's size. Each round is written to the shared
    folder, and only a count and a checksum of the edges reach the driver. No
    edges give no rows; an edge from a node to itself counts for nothing.
    """
    now = written(_down(edges), "edges")
    state = None
    while state != (state := _state(now)):
        now = written(_smaller(_larger(now)), "edges")
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def _down(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _down(rest.unionByName(least.withColumnRenamed("m", "b")))
