"""Helpers to run per-text work on Arrow batches with bounded memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text handled at once inside a task. A longer text is a slice of its own.
SLICE_BYTES = 8 << 20


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps its Python workers, and what one stage leaves adds up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)
        release_memory()


def map_texts(
    rows: DataFrame,
    column: str,
    prepare: Callable[[], Callable[[pa.Array], list]],
    fields: list[StructField],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from whole texts.

    ``prepare`` runs once per task and returns the function from an array of
    texts (nulls included) to one array per field. ``keep`` names the columns
    that stay, by default all; one that has the name of a new field is replaced.
    ``slice_bytes`` bounds the text that ``prepare``'s function gets at once.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([rows.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            for part in slices(batch, column, slice_bytes):
                compute = compute or prepare()
                columns = [part.column(c) for c in kept] + list(compute(part.column(column)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.name for f in schema])

    return rows.select(*{c: None for c in [*kept, column]}).mapInArrow(run, schema)


def split_words(texts: pa.Array, separator: str = " ") -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at a separator and number their distinct words.

    Returns the first word of each text with a closing bound, the number of
    each word's distinct form, and the distinct forms. A null text has no words.
    """
    lists = pc.split_pattern(texts.cast(pa.large_string()), separator)
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    return np.concatenate([[0], np.cumsum(counts)]), coded.indices.to_numpy(), coded.dictionary


def gather(bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of each group in ``codes``, one after another, and each group's end."""
    lengths = np.diff(bounds)[codes]
    ends = np.cumsum(lengths)
    shift = bounds[codes] - (ends - lengths)
    return np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0), ends
