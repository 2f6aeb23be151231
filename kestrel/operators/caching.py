"""How large a cache of pages must be to answer a share of an hour's views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.pageviews import _once

SHARES = (50, 80, 90, 95, 99)


def cache_coverage(records: DataFrame, shares: tuple[int, ...] = SHARES, copies: bool = True) -> DataFrame:
    """Per share of all hits (in percent), the fewest pages that answer it, with their bytes and hits.

    A page is a project and title; the most viewed pages come first, smaller
    ones first among equals. Without any hit, nothing needs to be cached. Bytes
    beyond the range of bigint are null.

    No task orders the pages. Running sums go over the distinct hit counts, of
    which ``total`` hits allow at most ``sqrt(2 * total)``. Each share ends among
    the pages of one hit count, and only these are counted by size."""
    rows = _once(records, "project_code", "page_title", "page_hits", "page_size", copies=copies)
    pages = rows.groupBy("project_code", "page_title").agg(
        F.sum("page_hits").alias("hits"), F.max("page_size").alias("size"))
    levels = pages.groupBy("hits").agg(
        F.count("*").alias("n"), F.sum(F.col("size").cast("decimal(20,0)")).alias("bytes"),
        F.sum(F.col("hits").cast("decimal(20,0)")).alias("level_hits"))

    whole = Window.partitionBy()
    earlier = Window.orderBy(F.desc("hits")).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "bytes", "level_hits")}
    summed = levels.withColumns({**before, "total": F.sum("level_hits").over(whole)})
    # Hits are compared a hundredfold, so that no share is rounded.
    reached = F.filter(F.array(*map(F.lit, shares)), lambda share: (
        (F.col("level_hits_before") * 100 < F.col("total") * share)
        & (F.col("total") * share <= (F.col("level_hits_before") + F.col("level_hits")) * 100)))
    ends = (summed.select("*", F.explode(reached).alias("share_percent"))
            .withColumn("missing", F.expr("cast((total * share_percent - level_hits_before * 100 + hits * 100 - 1) "
                                          "div (hits * 100) as bigint)")))

    # One row for each share at most, so this side is tiny whatever the input.
    sizes = (pages.join(F.broadcast(ends.select("hits", "share_percent", "missing")), "hits")
             .groupBy("share_percent", "missing", "size").agg(F.count("*").alias("n")))
    smaller = Window.partitionBy("share_percent").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("missing") - F.coalesce(F.sum("n").over(smaller), F.lit(0))
    last_bytes = (sizes.withColumn("taken", F.greatest(F.least("n", left), F.lit(0)))
                  .groupBy("share_percent").agg(F.sum(F.col("taken") * F.col("size").cast("decimal(19,0)")).alias("last_bytes")))
    found = ends.join(last_bytes, "share_percent").select(
        "share_percent",
        (F.col("n_before") + F.col("missing")).alias("pages"),
        (F.col("bytes_before") + F.col("last_bytes")).try_cast("bigint").alias("cached_bytes"),
        (F.col("level_hits_before") + F.col("missing") * F.col("hits")).cast("bigint").alias("cached_hits"))
    asked = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, shares))).alias("share_percent"))
    nothing = F.col("pages").isNull()
    return asked.join(found, "share_percent", "left").select(
        "share_percent", *[F.when(nothing, 0).otherwise(F.col(c)).alias(c) for c in ("pages", "cached_bytes", "cached_hits")])
