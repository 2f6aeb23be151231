"""Encoding and decoding texts with merge-type SentencePiece models."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from kestrel.llm.merges import SPACE, MergeVocabulary, vocabulary_words
from kestrel.llm.texts import gather, map_texts


def check_words(library: sentencepiece.SentencePieceProcessor, words: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
    """Hold the ids of distinct words against the library's; raise an error at a difference."""
    # The library puts a space before each text; a word without one is given after a line end.
    spaced = pc.starts_with(words, SPACE).to_numpy(zero_copy_only=False)
    checked = np.flatnonzero(spaced & (pc.utf8_length(words).to_numpy(zero_copy_only=False) > 1))
    others = np.flatnonzero(~spaced & (np.diff(bounds) > 0))
    for rows, prefix, skip in ((checked, "", 0), (others, "\n", 2)):
        texts = words.take(pa.array(rows))
        given = pc.utf8_slice_codeunits(texts, 1) if not skip else pc.binary_join_element_wise(pa.scalar(prefix, texts.type), texts, pa.scalar("", texts.type))
        found = library.encode(given.to_numpy(zero_copy_only=False).tolist(), num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) - skip
        flat = np.fromiter((i for word in found for i in word[skip:]), np.int64, int(lengths.sum()))
        at, _ = gather(bounds, rows)
        if not (np.array_equal(lengths, np.diff(bounds)[rows]) and np.array_equal(flat, ids[at])):
            raise ValueError("the library encodes a word differently")


def _encoder(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]]:
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model), MergeVocabulary(model)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, codes, words = vocabulary_words(texts)
        ids, bounds = vocabulary.encode_words(words)
        check_words(library, words, ids, bounds)
        at, ends = gather(bounds, codes)
        return ids[at], np.concatenate([[0], ends])[starts]

    return library, encode


def encode_texts(rows: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``: each whole text's token ids, without begin or end ids.

    The ids equal the sentencepiece library's, against which each batch's
    distinct words are checked. Null and empty texts have no ids.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        _, encode = _encoder(shared.value)

        def compute(texts: pa.Array) -> list:
            ids, bounds = encode(texts)
            return [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))]

        return compute

    return map_texts(rows, text, prepare, [StructField("ids", ArrayType(IntegerType()))], keep)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of each row's ids; null ids give null."""
    shared, new = rows.sparkSession.sparkContext.broadcast(model), StructField("decoded", StringType())
    schema = rows.drop(new.name).schema.add(new)

    def run(batches):
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = [None if x is None else library.decode(x) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in schema.names[:-1]] + [pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)


def round_trip_digests(rows: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each whole text and add digests of both.

    ``n_tokens`` counts the ids, ``ids_sha256`` is of the decimal ids joined by
    commas, ``decoded_sha256`` of the decoded text. A null text counts as empty.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        library, encode = _encoder(shared.value)
        decimal = pa.array([str(i) for i in range(library.vocab_size())])

        def compute(texts: pa.Array) -> list:
            ids, bounds = encode(texts)
            spelled = pa.ListArray.from_arrays(bounds.astype(np.int32), decimal.take(pa.array(ids)))
            joined = pc.binary_join(spelled, ",").to_numpy(zero_copy_only=False)
            decoded = (library.decode(ids[a:b].tolist()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            return [
                np.diff(bounds),
                [hashlib.sha256(x.encode()).hexdigest() for x in joined],
                [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
            ]

        return compute

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return map_texts(rows, text, prepare, fields, keep)
