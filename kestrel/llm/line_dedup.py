"""Removal of lines that repeat across documents.

Two Bloom filters hold the hashes of lines seen in one document and in more
than one. Only lines of the second filter can repeat: these alone are shuffled,
counted exactly and, if they are frequent, taken out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.llm.components import kept
from kestrel.llm.shingles import mix
from kestrel.llm.texts import slices

#: Bits of each filter. With more lines than it can tell apart, more are shuffled; the result is the same.
FILTER_BITS = 1 << 26
HASHES = 3
#: The filters are merged in parts, and of each part this many at once.
PARTS, MERGED = 64, 32
BLANKS = " \t\n\v\f\r"


def line_keys(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The text number and the key of each line: without outer blanks, A to Z in lower case."""
    lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    text = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False))
    return text, pc.ascii_lower(pc.ascii_trim(lines.flatten(), BLANKS))


def _distinct_keys(texts: pa.Array, shortest: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Each text's distinct keys of ``shortest`` characters or more: text and key numbers, the keys, their hashes."""
    text, keys = line_keys(texts)
    coded = keys.dictionary_encode()
    forms = coded.dictionary
    long = pc.greater_equal(pc.utf8_length(forms), shortest).to_numpy(zero_copy_only=False)
    pairs = np.unique(text * max(len(forms), 1) + coded.indices.to_numpy())
    text, form = pairs // max(len(forms), 1), pairs % max(len(forms), 1)
    hashes = pd.util.hash_array(forms.to_numpy(zero_copy_only=False)) if len(forms) else np.zeros(0, np.uint64)
    wanted = long[form] if len(forms) else np.zeros(0, bool)
    return text[wanted], form[wanted], forms, hashes


def _places(hashes: np.ndarray) -> np.ndarray:
    """The bits of each hash in a filter (rows)."""
    return np.stack([mix(hashes + np.uint64(k)) % np.uint64(FILTER_BITS) for k in range(HASHES)], 1).astype(np.int64)


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether all places of each row are set in a filter."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(1)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places.ravel() >> 3, np.uint8(1) << (places.ravel() & 7).astype(np.uint8))


def _packed(bits: np.ndarray) -> bytes:
    """A part of a filter; one with few lines is nearly all zeros."""
    return zstandard.compress(bits, 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8)


def _repeated_filter(rows: DataFrame, shortest: int) -> np.ndarray:
    """The filter of lines that may be in more than one document, as a bit for each place."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                _, form, _, hashes = _distinct_keys(part.column("text"), shortest)
                seen, counts = np.unique(form, return_counts=True)
                places = _places(hashes[seen])
                _put(twice, places[(counts > 1) | _holds(once, places)])
                _put(once, places)
        parts = [x.reshape(PARTS, -1) for x in (once, twice)]
        used = np.flatnonzero(parts[0].any(1))
        columns = [pa.array(used), pa.array([TaskContext.get().partitionId()] * len(used), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns + [pa.array([_packed(x[i]) for i in used], pa.binary()) for x in parts], ["part", "task", "once", "twice"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        once, twice = (np.zeros(FILTER_BITS // 8 // PARTS, np.uint8) for _ in range(2))
        for a, b in zip(group["once"], group["twice"]):
            a, b = _unpacked(a), _unpacked(b)
            twice |= b | once & a
            once |= a
        return pd.DataFrame({"part": group["part"][:1], "task": group["task"].min() // MERGED, "once": [_packed(once)], "twice": [_packed(twice)]})

    schema = "part long, task long, once binary, twice binary"
    filters = rows.select("text").mapInArrow(observe, schema)
    tasks = max(rows.rdd.getNumPartitions(), 2)
    while tasks > 1:
        filters = filters.groupBy("part", F.floor(F.col("task") / MERGED).alias("of")).applyInPandas(lambda _, group: merge(group), schema)
        tasks = -(-tasks // MERGED)
    found = np.zeros((PARTS, FILTER_BITS // 8 // PARTS), np.uint8)
    for row in filters.select("part", "twice").collect():
        found[row["part"]] = _unpacked(row["twice"])
    return found.ravel()


def drop_repeated_lines(rows: DataFrame, min_documents: int, keep_first: bool = False, shortest: int = 1, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take lines found in ``min_documents`` rows or more out of ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are equal if they differ in outer blanks and the case of A to Z
    only. Those of fewer than ``shortest`` characters stay. ``keep_first``
    leaves a repeated line where it occurs first, in the row with the smallest
    ``key``; rows equal in key and text are treated alike. A null or empty text
    is one empty line and stays as it is. Present columns of the new names are
    replaced.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in two documents at least")
    plain = rows.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    repeated = rows.sparkSession.sparkContext.broadcast(_repeated_filter(plain, shortest))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for part in slices(batch, "text"):
                at, form, forms, hashes = _distinct_keys(part.column("text"), shortest)
                may = _holds(bits, _places(hashes))
                at, form = at[may[form]], form[may[form]]
                yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(at)), part.column("key").take(pa.array(at)), forms.take(pa.array(form)).cast(pa.string())], ["row", "key", "line"])

    schema = StructType([StructField("row", LongType()), StructField("key", plain.schema["key"].dataType), StructField("line", StringType())])
    suspects = kept(plain.mapInArrow(suspect, schema))
    frequent = suspects.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")).where(F.col("n") >= min_documents)
    once = (F.col("first.row") == F.col("row")) if keep_first else F.lit(False)
    marked = suspects.join(frequent, "line").groupBy("row").agg(F.collect_set(F.when(~once, F.col("line"))).alias("gone"), F.collect_set(F.when(once, F.col("line"))).alias("once"))
    own = [c for c in rows.columns if c.lower() not in ("n_lines", "n_dropped")]
    numbered = rows.select(F.struct(*own).alias("own"), F.xxhash64(F.col(key), F.col(text)).alias("row")).join(marked, "row", "left")
    lines = numbered.select(*(F.col("own")[c].alias(f"own_{i}") for i, c in enumerate(own)), "gone", "once")
    out = StructType([*(rows.schema[c] for c in own), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    place = own.index(text)

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"own_{place}"):
                texts = part.column(place)
                total = pc.add(pc.fill_null(pc.count_substring(texts, "\n"), 0), 1).cast(pa.int64())
                dropped, changed = np.zeros(len(texts), np.int64), texts.to_numpy(zero_copy_only=False).copy()
                at = np.flatnonzero(part.column("gone").is_valid())
                number, keys = line_keys(texts.take(pa.array(at)))
                keys, ends = keys.to_numpy(zero_copy_only=False), np.searchsorted(number, np.arange(len(at) + 1))
                for i, row in enumerate(at.tolist()):
                    gone, once = set(part.column("gone")[row].as_py()), set(part.column("once")[row].as_py())
                    stays = []
                    for line, name in zip(changed[row].split("\n"), keys[ends[i] : ends[i + 1]]):
                        if name not in gone:
                            stays.append(line)
                            if name in once:
                                gone.add(name)
                    dropped[row] = total[row].as_py() - len(stays)
                    changed[row] = "\n".join(stays)
                columns = [part.column(f"own_{i}") for i in range(len(own))]
                columns[place] = pa.array(changed, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, total, pa.array(dropped)], out.names)

    return lines.mapInArrow(take_out, out)
