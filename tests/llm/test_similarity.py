"""Near copies and vector searches against brute force."""

from __future__ import annotations

import random
from collections import Counter

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm.hnsw import nearest_neighbours
from kestrel.llm.mtree import build_tree, largest_products, search_tree
from kestrel.llm.vectors import shard_count
from kestrel.llm.near_duplicates import BAND_ROWS, BANDS, _most_differing, bag_signatures, keep_one_of_each_class, near_duplicate_classes


def test_signatures_estimate_weighted_similarity():
    items = np.random.default_rng(0).integers(0, 2**63, 150).astype(np.uint64)
    left, right = np.repeat(items[:100], 3), np.repeat(items[50:], 2)
    signature = bag_signatures(np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)]), 4096)
    assert abs((signature[0] == signature[1]).mean() - 100 / 400) < 0.03


def _similarity(a: str, b: str) -> float:
    x, y = (Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def test_classes_are_the_components_of_similar_texts(spark, odd_documents):
    chance = random.Random(2)
    texts = []
    for _ in range(12):
        base = [f"w{chance.randrange(5000)}" for _ in range(150)]
        for edits in (0, 0, 1, 1, 2, 2, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert found == dict(enumerate(root))
    assert {r.doc_id for r in keep_one_of_each_class(table).collect()} == set(root)
    assert near_duplicate_classes(odd_documents).count() == odd_documents.count()
    assert keep_one_of_each_class(odd_documents).columns == odd_documents.columns
    assert near_duplicate_classes(table.limit(0)).count() == 0


def test_sketches_lose_far_fewer_pairs_than_bands():
    """Where two texts differ in a component, each of its four bits differs by chance."""
    for similarity in (0.8, 0.85, 0.9):
        bits = np.array([1.0])
        for _ in range(BANDS * BAND_ROWS):
            bits = np.convolve(bits, similarity * np.eye(5)[0] + (1 - similarity) * np.array([1, 4, 6, 4, 1]) / 16)
        assert bits[_most_differing(0.8) + 1 :].sum() < (1 - 0.8**BAND_ROWS) ** BANDS / 20


def _vectors(spark):
    """Invented vectors with copies, a common one, ties, and some that take no part."""
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=8).round(1).tolist()) for i in range(900)] + [(900 + i, [0.5] * 8) for i in range(300)]
    rows += [(5, rows[5][1]), (2000, None), (2010, [0.0] * 8), (2020, [float("nan")] * 8), (2030, [None] * 8)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("shard", [4096, 100])
def test_nearest_neighbours_recall(spark, monkeypatch, shard):
    monkeypatch.setattr("kestrel.llm.hnsw.SHARD_VECTORS", shard)
    rows, table = _vectors(spark)
    rows = rows[:1201]
    ids, values = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found: dict = {}
    for r in nearest_neighbours(table, F.col("id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        far = np.sqrt(((values - values[q]) ** 2).sum(1))
        far[q] = np.inf
        wanted = [(int(ids[i]), far[i]) for i in np.lexsort((ids, far))[:10]]
        hits += len(set(wanted) & set(found[ids[q]]))
        total += 10
    assert hits >= 0.9 * total and set(found) == set(ids[ids % 20 == 0].tolist())


def test_a_shard_is_sent_once_and_queries_pass_by(spark):
    """No join repeats a shard for each block of queries, and shards grow so that queries need not visit ever more."""
    found = nearest_neighbours(_vectors(spark)[1], F.col("id") % 20 == 0, 10)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert [shard_count(n, 4096) for n in (0, 4096, 5000, 49152, 4_915_200)] == [1, 1, 2, 12, 120]


@pytest.mark.parametrize("shard", [16384, 100])
def test_largest_products_are_exact(spark, monkeypatch, shard):
    monkeypatch.setattr("kestrel.llm.mtree.SHARD_VECTORS", shard)
    rows, table = _vectors(spark)
    rows = rows[:1201] + [(2010, [0.0] * 8)]
    ids, values = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    wanted = []
    for q in np.flatnonzero(ids % 30 == 0):
        scores = values @ values[q]
        scores[q] = -(2**60)
        wanted += [(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(np.lexsort((ids, -scores))[:5])]
    found = largest_products(table, F.col("id") % 30 == 0, 5).collect()
    assert sorted(tuple(r) for r in found) == sorted(wanted)
    assert largest_products(table.limit(0), F.col("id") == 1, 5).count() == 0


def test_a_block_of_queries_is_searched_at_once():
    """Every query finds its own largest products, ties included."""
    chance = np.random.default_rng(3)
    vectors = np.unique(chance.integers(-9, 9, (3000, 6)).astype(float), axis=0)
    order, pages, reach = build_tree(vectors)
    query, place, product = search_tree(vectors[:40], vectors[order], vectors[pages[:, 4]], float((vectors**2).sum(1).max()), pages, reach, 4)
    for q in range(40):
        scores = vectors @ vectors[q]
        wanted = np.flatnonzero(scores >= np.sort(scores)[-4])
        assert sorted(order[place[query == q]]) == wanted.tolist() and sorted(product[query == q]) == sorted(scores[wanted])


def test_products_beyond_double_precision(spark):
    """Components near one million, many of them alike, so that products differ in their last digits only."""
    chance = np.random.default_rng(6)
    rows = [(i, (1e6 + chance.integers(0, 3, 16) / 256).tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [[math.floor(256 * x) for x in vector] for _, vector in rows]
    wanted = []
    for q in range(0, 600, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        wanted += [(q, n + 1, i, -score) for n, (score, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in largest_products(table, F.col("id") % 50 == 0, 5).collect()) == sorted(wanted)
