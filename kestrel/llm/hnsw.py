"""Approximate nearest neighbours with a small-world graph for each shard.

Vectors are dealt over shards. A shard's graph has layers, each
with a part of the vectors of the one below, and links every vector with near
ones in different directions. A search descends the layers and widens in the
lowest; the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType

from kestrel.llm.vectors import search_shards, usable_vectors

SHARD_VECTORS = 4096
LINKS, CANDIDATES = 24, 96
#: Vectors that a search keeps in view in the lowest layer.
BREADTH = 192


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * a @ b.T, 0)


def link_layer(vectors: np.ndarray, links: int = LINKS, candidates: int = CANDIDATES) -> np.ndarray:
    """Neighbours of each vector (rows), -1 where there are fewer.

    Of its nearest candidates a vector keeps those that are nearer to it than
    to one kept before; the nearest others fill the rest.
    """
    count = len(vectors)
    chosen = np.full((count, links), -1, np.int32)
    width = min(candidates, count - 1)
    if width < 1:
        return chosen
    for begin in range(0, count, 256):
        rows = np.arange(begin, min(begin + 256, count))
        far = _squared(vectors[rows], vectors)
        far[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(far, width - 1, 1)[:, :width]
        near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(1), 1)
        own = np.take_along_axis(far, near, 1)
        among = vectors[near]
        norms = (among * among).sum(-1)
        between = norms[:, :, None] + norms[:, None, :] - 2 * among @ among.transpose(0, 2, 1)
        kept_ = np.zeros((len(rows), width), bool)
        for c in range(width):
            kept_[:, c] = ~(kept_ & (between[:, c] < own[:, c : c + 1])).any(1) & (kept_.sum(1) < links)
        order = np.argsort(~kept_, 1, kind="stable")[:, :links]
        chosen[rows, : order.shape[1]] = np.take_along_axis(near, order, 1)
    return chosen


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The order of the vectors in which each layer is a prefix, the layers' sizes, and their links, lowest first."""
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS + 1)
    placed = vectors[order].astype(np.float32)
    return [order.astype(np.int64), np.array(sizes, np.int64), np.concatenate([link_layer(placed[:n]) for n in sizes])]


def search_graph(queries: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, links: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Positions of the ``breadth`` best vectors found for each query, nearest first, -1 where there are fewer."""
    rows = np.arange(len(queries))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    norms = (vectors * vectors).sum(1)

    def distances(at: np.ndarray) -> np.ndarray:
        return norms[at] - 2 * np.einsum("qd,qnd->qn", queries, vectors[at])

    entry = np.zeros((len(queries), 1), np.int64)
    for layer in range(len(sizes) - 1, -1, -1):
        table, width = links[starts[layer] : starts[layer + 1]], breadth if layer == 0 else 8
        view = np.full((len(queries), width), -1, np.int64)
        view[:, : entry.shape[1]] = entry[:, :width]
        far = np.where(view >= 0, distances(np.maximum(view, 0)), np.inf)
        seen = np.zeros((len(queries), sizes[layer] + 1), bool)  # the last column stands for no vector
        seen[rows[:, None], view] = True
        open_ = view >= 0
        live = rows
        while len(live):
            # Each query goes on from its four nearest vectors that it has not left yet.
            ranked = np.where(open_[live], far[live], np.inf)
            step = np.argpartition(ranked, 3, 1)[:, :4]
            valid = np.take_along_axis(ranked, step, 1) < np.inf
            live, step, valid = (x[valid.any(1)] for x in (live, step, valid))
            if not len(live):
                break
            open_[live[:, None], step] &= ~valid
            found = np.where(valid[:, :, None], table[np.maximum(view[live[:, None], step], 0)], -1).reshape(len(live), -1).astype(np.int64)
            found = np.sort(found, 1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[live[:, None], found]] = -1
            seen[live[:, None], found] = True
            apart = np.where(found >= 0, norms[found] - 2 * np.einsum("qd,qnd->qn", queries[live], vectors[found]), np.inf)
            both, both_far = np.concatenate([view[live], found], 1), np.concatenate([far[live], apart], 1)
            both_open = np.concatenate([open_[live], found >= 0], 1)
            best = np.argpartition(both_far, width - 1, 1)[:, :width]
            view[live], far[live], open_[live] = (np.take_along_axis(x, best, 1) for x in (both, both_far, both_open))
        order = far.argsort(1)
        entry = np.take_along_axis(np.where(far < np.inf, view, -1), order, 1)
        entry = entry if layer == 0 else np.where(entry >= 0, entry, entry[:, :1])[:, :1]
    return entry


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each row that ``is_query`` (of ``id``) names, among all others.

    ``score`` is the Euclidean distance in double precision; of equal ones the
    smaller key comes first. Vectors that are null, all zero or have null or
    non-finite components take no part. All vectors have one length. Rows may
    repeat: a copy of the query is a neighbour, at distance 0.
    """

    def search(queries: np.ndarray, vectors: np.ndarray, structure: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, sizes, links = structure
        found = search_graph(queries.astype(np.float32), vectors[order].astype(np.float32), sizes, links)[:, : 2 * count + 1]
        query, place = np.nonzero(found >= 0)
        place = order[found[query, place]]
        return query, place, np.sqrt(((vectors[place] - queries[query]) ** 2).sum(1))

    return search_shards(usable_vectors(rows, key, vector, zero=False), is_query, build_graph, search, SHARD_VECTORS, count, DoubleType(), largest=False)
