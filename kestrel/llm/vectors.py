"""Searching a table of vectors shard by shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

QUERY_BLOCK = 512
#: From this many shards on they grow with the table, by its root: each query visits them all.
SHARDS = 12


def usable_vectors(rows: DataFrame, key: str, vector: str, zero: bool) -> DataFrame:
    """Numbered rows ``row``, ``id``, ``vector`` with finite components only; all-zero vectors if ``zero``."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("size(vector) > 0")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.select(F.monotonically_increasing_id().alias("row"), "id", "vector")


def shard_count(vectors: int, shard_vectors: int) -> int:
    """Shards of ``shard_vectors`` each, or of more where there would be over ``SHARDS``."""
    return max(1, min(-(-vectors // shard_vectors), math.ceil((SHARDS * vectors / shard_vectors) ** 0.5)))


class Shard:
    """A shard's distinct vectors, whose rows they are, and the structure built over them."""

    def __init__(self, ids: pa.Array, rows: np.ndarray, vectors: np.ndarray, build: Callable[[np.ndarray], list[np.ndarray]]):
        order = np.lexsort((rows, pc.fill_null(ids, np.iinfo(np.int64).min)))
        self.vectors, place = np.unique(vectors[order], axis=0, return_inverse=True)
        order = order[np.argsort(place.ravel(), kind="stable")]
        self.ids, self.rows = ids.take(pa.array(order)), rows[order]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(place.ravel()))])
        self.structure = build(self.vectors)

    def members(self, place: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows that have each vector in ``place``, ``most`` at most for each, and their number."""
        some = np.minimum(self.bounds[place + 1] - self.bounds[place], most)
        return np.repeat(self.bounds[place], some) + np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some), some


def _columns(rows: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, rows and vectors."""
    ids, numbers, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (rows.column(name) for name in ("id", "row", "vector")))
    return ids, numbers.to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_shards(
    vectors: DataFrame,
    is_query: Column,
    build: Callable[[np.ndarray], list[np.ndarray]],
    search: Callable[[np.ndarray, np.ndarray, list[np.ndarray]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    shard_vectors: int,
    count: int,
    score: DataType,
    largest: bool,
) -> DataFrame:
    """The ``count`` best rows for each query row, itself left out, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``search`` gets queries, a shard's distinct vectors and its structure, and
    returns the numbers of queries and of vectors found for them, with scores.
    A shard is one partition: its own vectors come first, then all queries
    pass by in batches, so a task holds no more than its shard and one batch.
    """
    shards = shard_count(vectors.count(), shard_vectors)
    own = F.struct(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    every = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.struct(shard.alias("shard"), F.lit(True).alias("asks")))
    sent = vectors.select("row", "id", "vector", F.explode(F.when(is_query, F.concat(F.array(own), every)).otherwise(F.array(own))).alias("to"))
    dealt = sent.select("row", "id", "vector", "to.*").repartitionById(shards, F.col("shard")).sortWithinPartitions("asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = [], None
        for batch in batches:
            first = batch.num_rows - batch.column("asks").true_count
            if first:
                held.append(batch.slice(0, first))
            for start in range(first, batch.num_rows, QUERY_BLOCK):
                if shard is None and held:
                    shard, held = Shard(*_columns(pa.Table.from_batches(held)), build), []
                if shard is None:  # a shard without vectors
                    return
                names, own, asked = _columns(batch.slice(start, QUERY_BLOCK))
                query, place, value = search(asked, shard.vectors, shard.structure)
                # Of equal vectors, as many as can be wanted.
                at, some = shard.members(place, count + 1)
                query, value = np.repeat(query, some), np.repeat(value, some)
                other = shard.rows[at] != own[query]
                at, query, value = at[other], query[other], value[other]
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), names.take(pa.array(query)), shard.ids.take(pa.array(at)), pa.array(value)], ["query", "query_id", "vec_id", "score"])

    found = dealt.select("row", "id", "vector", "asks").mapInArrow(run, f"query long, query_id long, vec_id long, score {score.simpleString()}")
    best = Window.partitionBy("query").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
