"""Bounded-memory summaries for hours too large to answer exactly.

* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
* Frequent titles use Spark's ``approx_top_k``: every task keeps a bounded number
  of counters, and only these cross the network, never the title table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.pageviews import _once


def approx_page_size_quantiles(records: DataFrame, quantiles=(0.5, 0.9, 0.99),
                               accuracy: int = 10000, copies: bool = True) -> DataFrame:
    """One row per requested quantile with a page size that occurs in the
    data; its rank is within ``n / accuracy`` of ``quantile * n``."""
    sizes = _once(records, "page_size", copies=copies)
    q = sizes.agg(F.percentile_approx("page_size", list(quantiles), accuracy).alias("q"))
    levels = F.array(*[F.lit(float(x)) for x in quantiles])
    return q.select(F.posexplode(levels).alias("pos", "quantile"), "q").select(
        "quantile", F.get(F.col("q"), F.col("pos")).cast("bigint").alias("page_size"))


def heavy_hitters(values: DataFrame, column: str, k: int, error: float = 0.0005) -> DataFrame:
    """Approximate ``k`` most frequent values of ``column``.

    ``error`` bounds how far an estimate exceeds the true count, as a fraction of
    the row count. A sketch that tracks ``m`` values has an error of at most
    ``2.625 / m``, so the memory of a task depends on ``error`` alone."""
    tracked = max(k, math.ceil(2.625 / error))
    top = values.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias(column), F.col("count").alias("estimate")).orderBy(F.desc("estimate"), F.asc(column))


def approx_top_titles(records: DataFrame, k: int = 20, error: float = 0.0005,
                      copies: bool = True) -> DataFrame:
    """Approximate ``k`` titles found in the most records. On unique records
    (``copies=False``) this is one pass over the titles with no shuffle
    before the summaries."""
    titles = _once(records, "page_title", copies=copies)
    top = heavy_hitters(titles, "page_title", k, error)
    return top.select("page_title", F.col("estimate").cast("bigint").alias("est_records"))
