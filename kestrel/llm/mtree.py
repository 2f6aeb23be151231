"""Exact search for the largest inner products with metric trees.

A further component puts all vectors on one sphere, where the largest inner
product is the smallest distance. Each shard has a tree of pages: a page knows
its pivot and the radius that covers its vectors. Queries are searched in blocks.
Each first opens its most promising page; a page whose bound exceeds the best
found is never opened.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kestrel.llm.vectors import search_shards, usable_vectors

SHARD_VECTORS, PAGE_VECTORS, FANOUT = 16384, 256, 16
#: Room for rounding when bounds are compared, as a share of the longest vectors.
SLACK = 1e-6
#: Up to here products of integers are exact in double precision.
EXACT = 2.0**53


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with a further component that makes them all as long as the longest."""
    squares = (vectors * vectors).sum(1)
    return np.concatenate([vectors, np.sqrt(squares.max(initial=0) - squares)[:, None]], 1)


def build_tree(vectors: np.ndarray) -> list[np.ndarray]:
    """Pages in flat arrays, the root first: the vectors' order, and per page its range of vectors, its
    children's range and its pivot, and its radius."""
    lifted, chance = _lifted(vectors), np.random.default_rng(len(vectors))
    order = np.arange(len(vectors))
    pages = [[0, len(vectors), 0, 0, 0]]  # first and last vector, first and last child, pivot
    reach = [np.inf]
    at = 0
    while at < len(pages):
        first, last = pages[at][:2]
        if last - first > PAGE_VECTORS:
            members = order[first:last]
            pivots = chance.choice(members, FANOUT, replace=False)
            apart = np.sqrt(np.maximum(((lifted[members] ** 2).sum(1)[:, None] + (lifted[pivots] ** 2).sum(1) - 2 * lifted[members] @ lifted[pivots].T), 0))
            nearest = apart.argmin(1)
            if np.bincount(nearest).max() > 0.9 * len(members):  # no pivot parts them: deal them out evenly
                nearest = np.arange(len(members)) * FANOUT // len(members)
            order[first:last] = members[np.argsort(nearest, kind="stable")]
            pages[at][2] = len(pages)
            for child in np.unique(nearest):
                inside = nearest == child
                pages.append([first, first + int(inside.sum()), 0, 0, int(pivots[child])])
                reach.append(apart[inside, child].max())
                first += int(inside.sum())
            pages[at][3] = len(pages)
        at += 1
    return [order.astype(np.int64), np.array(pages, np.int64), np.array(reach)]


def search_tree(queries: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float, pages: np.ndarray, reach: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and positions of their vectors, in page order, with the ``count`` largest inner products and all ties, and the products.

    Where products are too large for double precision, all that rounding can
    bring among the largest are kept, and their exact products computed."""
    square = (queries * queries).sum(1)
    slack, largest = SLACK * np.sqrt(square + longest), np.sqrt(square * longest)
    rounding = np.where(largest < EXACT, 0.0, 4 * queries.shape[1] * np.finfo(float).eps * largest)
    # The least distance between each query and what a page covers; a page covers no more than the one above.
    low = np.sqrt(np.maximum(square[:, None] + longest - 2 * queries @ pivots.T, 0)) - reach
    for page, (_, _, child, end, _) in enumerate(pages):
        low[:, child:end] = np.maximum(low[:, child:end], low[:, page : page + 1])
    leaves = np.flatnonzero(pages[:, 2] == pages[:, 3])
    top, found = np.full((len(queries), count), -np.inf), []

    def open_page(page: int, asked: np.ndarray) -> None:
        first, last = pages[page, :2]
        products = queries[asked] @ vectors[first:last].T
        best = top[asked].min(1) - rounding[asked]
        query, place = np.nonzero(products >= best[:, None])
        found.append((asked[query], first + place, products[query, place]))
        better = np.unique(query)
        top[asked[better]] = np.partition(np.concatenate([top[asked[better]], products[better]], 1), -count, 1)[:, -count:]

    promising = leaves[low[:, leaves].argmin(1)]
    for page in np.unique(promising):
        open_page(page, np.flatnonzero(promising == page))
    for page in leaves:
        farthest = np.sqrt(np.maximum(square + longest - 2 * (top.min(1) - rounding), 0)) + slack
        asked = np.flatnonzero((low[:, page] <= farthest) & (promising != page))
        if len(asked):
            open_page(page, asked)
    query, place, product = (np.concatenate(x) for x in zip(*found))
    kept = product >= (top.min(1) - rounding)[query]
    query, place, product = query[kept], place[kept], product[kept]
    scores = product.astype(np.int64) if not rounding.any() else np.zeros(len(product), np.int64)
    for q in np.unique(query) if rounding.any() else ():
        scores[query == q] = exact_products(vectors[place[query == q]], queries[q])
    return query, place, scores


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors by integer arithmetic; beyond 64 bits the nearest number that fits."""
    products = vectors.astype(np.int64).astype(object) @ query.astype(np.int64).astype(object)
    limits = np.iinfo(np.int64)
    return np.array([min(max(p, limits.min), limits.max) for p in products], np.int64)


def largest_products(rows: DataFrame, is_query: Column, count: int, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for each row that ``is_query`` (of ``id``) names.

    Each component x counts as the integer floor(``scale`` * x), and ``score``
    is the exact integer product; of equal ones the smaller key comes first.
    Vectors that are null or have null or non-finite components take no part.
    All vectors have one length. Rows may repeat: only the query's own row is
    left out.
    """
    usable = usable_vectors(rows, key, vector, zero=True)
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def search(queries: np.ndarray, vectors: np.ndarray, structure: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, pages, reach = structure
        longest = float((vectors * vectors).sum(1).max())
        query, place, product = search_tree(queries, vectors[order], vectors[pages[:, 4]], longest, pages, reach, count + 1)
        return query, order[place], product

    return search_shards(whole, is_query, build_tree, search, SHARD_VECTORS, count, LongType(), largest=True)
