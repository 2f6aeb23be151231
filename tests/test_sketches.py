"""Approximate answers stay within their stated bounds of the exact ones."""

from __future__ import annotations

import random

from kestrel.operators import sketches
from kestrel.plans import pageviews as jobs


def test_distinct_terms_estimate(spark, mid_dir):
    exact = jobs.distinct_terms(spark, mid_dir).first().distinct_terms
    estimate = jobs.approx_distinct_terms(spark, mid_dir).first().approx_distinct_terms
    assert abs(estimate - exact) <= 0.05 * exact
    assert estimate == jobs.approx_distinct_terms(spark, mid_dir).first().approx_distinct_terms


def test_size_quantiles(spark, mid_dir):
    sizes = sorted(r.page_size for r in jobs.load_pageviews(spark, mid_dir).collect())
    n = len(sizes)
    for row in jobs.approx_page_size_quantiles(spark, mid_dir).collect():
        assert row.page_size in set(sizes)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == row.page_size]
        target = row.quantile * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_titles(spark, mid_dir):
    exact = {r.page_title: r.records for r in jobs.title_frequencies(spark, mid_dir).collect()}
    n = sum(exact.values())
    top = jobs.approx_top_titles(spark, mid_dir).collect()
    twentieth = sorted(exact.values(), reverse=True)[19]
    returned = {r.page_title for r in top}
    assert len(top) == 20
    for r in top:
        assert abs(r.est_records - exact[r.page_title]) <= 0.001 * n
        assert exact[r.page_title] >= twentieth - 0.002 * n
    for title, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert title in returned


def test_heavy_hitters_against_brute_force(spark):
    rng = random.Random(3)
    # A skewed made-up column: one value holds a third of the rows.
    values = ["hot"] * 3000 + [f"v{rng.randint(0, 400)}" for _ in range(6000)] + ["warm"] * 600
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(6)
    error = 0.01
    top = sketches.heavy_hitters(df, "value", 5, error=error).collect()
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    assert top[0].value == "hot" and top[1].value == "warm"
    for r in top:
        assert 0 <= r.estimate - counts[r.value] <= error * len(values)
