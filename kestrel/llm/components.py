"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def kept(rows: DataFrame) -> DataFrame:
    """The rows as written to the session's shared checkpoint folder, without their lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the links ``a``-``b`` is joined with.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under the smallest of them, until all hang directly under their
    component's smallest node. Links with a null end join nothing.
    """
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        links = kept(joined.select("a", F.col("m").alias("b")).union(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
