"""Near-duplicate documents by weighted MinHash signatures of their word shingles.

Each shingle with its number of occurrences starts Poisson processes, one for
each power of two that the number reaches; a point counts if its place lies
below the number. The first point of all shingles in each of the signature's
components is its value, so that two texts agree in a component with the
probability of their weighted Jaccard similarity. Texts that agree in a whole
band of components are candidates, and their exact multiset overlap decides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from kestrel.llm.components import components, kept
from kestrel.llm.shingles import mix, shingles
from kestrel.llm.texts import map_texts

SIMILARITY = 0.8
#: At a similarity of 0.8, all of 24 bands of 6 miss a pair with a probability of 0.0007.
BANDS, BAND_ROWS = 24, 6
#: Rounds in which each text meets one centre before all pairs left are compared.
CENTRE_ROUNDS = 2
#: Text signed at once, as each word takes some hundred bytes meanwhile.
SIGNED_BYTES = 2 << 20
SKETCH_LONGS = BANDS * BAND_ROWS // 16
_NEVER = np.uint64(2**64 - 1)


def bag_signatures(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A signature of ``size`` numbers for each bag of hashes; no bag is empty."""
    if len(bounds) < 2:
        return np.zeros((0, size), np.uint64)
    bag = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, bag))
    hashes, bag = hashes[order], bag[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (bag[1:] != bag[:-1])]))
    weight = np.diff(np.append(first, len(hashes)))
    hashes, bag = hashes[first], bag[first]
    parts, low = [], 0
    while (there := weight > low).any():  # the processes for [0, 1), [1, 2), [2, 4), [4, 8) and so on
        parts.append((hashes[there], bag[there], weight[there], np.full(there.sum(), low)))
        low = max(1, 2 * low)
    hashes, bag, weight, low = (np.concatenate(x) for x in zip(*parts))
    rate = np.maximum(low, 1)
    seed = mix(hashes + mix(low.astype(np.uint64) + np.uint64(1)))
    signature = np.full((len(bounds) - 1, size), _NEVER)
    # So long that a bag's points rarely miss a component; where they do, it is done again for longer.
    until = size * (np.log(size) + 4) / np.diff(bounds)
    open_ = np.ones(len(until), bool)
    while open_.any():
        live = np.flatnonzero(open_[bag])
        time, point = np.zeros(len(live)), 0
        while len(live):
            point += 1
            state = mix(seed[live] + np.uint64(point * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate[live]
            soon = time < until[bag[live]]
            live, time, state = live[soon], time[soon], state[soon]
            place = mix(state)
            counts = low[live] + (place >> np.uint64(40)).astype(np.int64) * rate[live] // (1 << 24) < weight[live]
            component = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) * size >> 32
            value = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | state & np.uint64(0xFFFFFFFF)
            np.minimum.at(signature.reshape(-1), (bag[live] * size + component)[counts], value[counts])
        open_ = (signature == _NEVER).any(1)
        until = until * 2
    return signature & np.uint64(0xFFFFFFFF)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One number for each band of each signature."""
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands))
    for column in np.moveaxis(signature.reshape(len(signature), bands, -1), 2, 0):
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def numbered_shingles(texts: pa.Array) -> list:
    """The distinct items of each text's bag: a shingle's first, second, third occurrence and so on."""
    hashes, bounds = shingles(texts)
    bag = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, bag))
    hashes, bag = hashes[order], bag[order]
    first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (bag[1:] != bag[:-1])])[: len(hashes)]
    place = np.arange(len(hashes))
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    items = mix(hashes + mix(occurrence.astype(np.uint64))).astype(np.uint32)
    return [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(items.view(np.int32)))]


def _overlaps(left: str, right: str, similarity: float) -> Column:
    """Whether two bags of items have this weighted Jaccard similarity."""
    common = F.size(F.array_intersect(left, right))
    return common >= similarity * (F.size(left) + F.size(right) - common)


def _linked(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar enough."""
    left, right = (bags.select(F.col("node").alias(n), F.col("items").alias(f"{n}_items")) for n in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").where(_overlaps("a_items", "b_items", similarity)).select("a", "b")


def near_duplicate_classes(rows: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Each row's ``key`` with its ``class_id``, the smallest key of its class, and the ``class_size``.

    Two texts are linked if their five-word shingles overlap by ``similarity``
    or more as multisets; a class holds all rows that links join. Equal texts,
    empty ones too, are of one class. A row with a null text is a class of its
    own, with ``class_id`` its key. Rows may repeat; a null key stays null.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    nodes = rows.withColumn("node", F.unhex(F.md5("text")))

    def prepare() -> Callable[[pa.Array], list]:
        def compute(texts: pa.Array) -> list:
            hashes, bounds = shingles(texts)
            filled = np.flatnonzero(np.diff(bounds))
            counts = np.zeros(len(texts) + 1, np.int32)
            signature = bag_signatures(hashes, bounds[np.append(filled, len(texts))], BANDS * BAND_ROWS)
            counts[filled + 1] = 1
            ends = np.cumsum(counts, dtype=np.int32)
            # Four bits of each component, to rule out most pairs at a glance.
            low = (signature & np.uint64(15)).astype(np.uint8)
            sketch = (low[:, ::2] | low[:, 1::2] << 4).view(np.int64)
            return [
                pa.ListArray.from_arrays(ends * BANDS, pa.array(band_keys(signature, BANDS).ravel())),
                pa.ListArray.from_arrays(ends * SKETCH_LONGS, pa.array(sketch.ravel())),
            ]

        return compute

    fields = [StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))]
    signed = kept(map_texts(nodes, "text", prepare, fields, ["key", "node"], SIGNED_BYTES))
    members = _bucket_members(signed)
    wanted = members.select("node").distinct()
    shared = nodes.select("node", "text").join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"))
    bags = kept(map_texts(shared, "text", lambda: numbered_shingles, [StructField("items", ArrayType(IntegerType()))], ["node"], SIGNED_BYTES))
    found = _joined(members, signed, bags, similarity)
    whole = signed.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = whole.where("component is not null").groupBy("component").agg(F.min("key").alias("class_id"), F.count("*").alias("class_size"))
    return whole.join(classes, "component", "left").select(
        F.col("key").alias(key), F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def keep_one_of_each_class(rows: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """The rows without near copies: of each class the one with the smallest ``key`` stays, with all its columns.

    Rows with a null text stay. Of rows that are equal in key and text, one stays.
    """
    row = F.xxhash64(F.col(key), F.col(text)).alias("row")
    keys = rows.select(F.struct(F.col(key).alias("key"), row).alias("key"), F.col(text).alias("text"))
    chosen = near_duplicate_classes(keys, "text", "key", similarity).where("key = class_id").select("key.row")
    whole = rows.select(F.struct("*").alias("own"), row)
    return whole.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("own.*")


def _bucket_members(signed: DataFrame) -> DataFrame:
    """Different texts (``node``) that share a ``bucket`` with others, and how many such ``mates`` each has."""
    entries = signed.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(entries.join(shared, "bucket"))
    return members.join(members.groupBy("node").agg(F.sum("n").alias("mates")), "node")


def _joined(members: DataFrame, signed: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The ``component`` of each ``node`` that is linked with another.

    First each text is compared with one centre, the text of its buckets that
    has the most mates, so that copies by the thousand need one comparison
    each. Then texts of one bucket that are still apart are compared, if their
    sketches come near the similarity, and their components are joined.
    """
    centres = members.groupBy("bucket").agg(F.max_by("node", F.struct("mates", "node")).alias("centre"))
    votes = members.join(centres, "bucket").where("node <> centre").groupBy("node", "centre").count()
    pairs = votes.groupBy("node").agg(F.max_by("centre", F.struct("count", "centre")).alias("b")).select(F.col("node").alias("a"), "b")
    found = _with_roots(components(_linked(pairs, bags, similarity)))

    placed = members.select("bucket", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    sketches = signed.select("node", "sketch", "bands").dropDuplicates(["node"])
    left = kept(placed.join(apart.select("bucket"), "bucket")).join(sketches, "node").join(bags, "node")
    differing = sum((F.bit_count(F.col("one.sketch")[i].bitwiseXOR(F.col("other.sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    near = F.expr("one.bucket = other.bucket and one.node < other.node and one.component <> other.component") & (differing <= _most_differing(similarity))
    first_shared = F.array_intersect("one.bands", "other.bands")[0] == F.col("one.bucket")  # elsewhere the pair meets again
    # Both sides have the same columns, so that they are shuffled once.
    linked = left.alias("one").join(left.alias("other"), near & first_shared & _overlaps("one.items", "other.items", similarity))
    merged = _with_roots(components(linked.select(F.col("one.component").alias("a"), F.col("other.component").alias("b"))))
    placed = bags.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("part"))
    return placed.join(merged.select(F.col("node").alias("part"), "component"), "part", "left").select("node", F.coalesce("component", "part").alias("component"))


def _with_roots(found: DataFrame) -> DataFrame:
    """Components with their smallest nodes as members."""
    return found.union(found.select("component", "component").distinct())


def _most_differing(similarity: float) -> int:
    """Differing bits of two sketches that texts of this similarity exceed far more rarely than all bands miss them."""
    size, apart = BANDS * BAND_ROWS, 1 - similarity
    return int(2 * size * (apart + 4.5 * ((similarity * apart + apart / 4) / size) ** 0.5))
