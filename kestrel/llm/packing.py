"""Packing documents into training sequences without padding.

A document's tokens are cut into pieces whose lengths are the binary digits of
its token count, the longest first. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding; training draws its batches
from the bucket of one length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from kestrel.llm.texts import map_texts, split_words

#: Short words of plain letters whose ids a task remembers, those used last.
REMEMBERED_WORDS = 200_000
#: Text encoded at once: the more, the fewer words are looked up again.
SLICE_BYTES = 4 << 20
#: A text of its own between words, to tell their ids apart.
MARK = "\x01"
#: Letters that lower one by one, that normalising leaves alone and splitting leaves together.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


class WordIds:
    """Ids of whitespace-separated words by a byte-level tokenizer that lowers case and drops white space.

    A word's ids are kept as the bytes of 32-bit numbers, so that Arrow joins them as binary values.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.full, self.end = Tokenizer.from_str(tokenizer), array("I", [end_id]).tobytes()
        merges = self.full.model
        self.merge = lru_cache(REMEMBERED_WORDS)(lambda word: array("I", [token.id for token in merges.tokenize(word)]).tobytes())
        byte_level = pre_tokenizers.ByteLevel(False, use_regex=False)
        self.spelling = {i: byte_level.pre_tokenize_str(chr(i))[0][0] if chr(i).isalpha() else chr(i) for i in range(256)}
        self.mark = self._ids(MARK)
        tried = self._ids("naïve. ") + self.mark + self._ids("word")
        if (
            len(self.mark) != 1
            or any(self._ids(x) != tried for x in (f"Naïve . {MARK}\nword", f"naïve.\t{MARK} word"))
            or self._letter_words(pa.array(["Naïve"])) != [array("I", self._ids("naïve")).tobytes()]
        ):
            raise ValueError("expected a tokenizer that lowers case, parts words from full stops and drops white space")

    def _ids(self, text: str) -> list[int]:
        return self.full.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _letter_words(self, words: pa.Array) -> list[bytes]:
        """Ids of short words of ``LETTERS``, which need no more than the tokenizer's merges."""
        return list(map(self.merge, " ".join(pc.utf8_lower(words).to_numpy(zero_copy_only=False)).translate(self.spelling).split()))

    def _other_words(self, words: pa.Array) -> list[bytes]:
        """Ids of words without ``MARK``, encoded as one text."""
        ids = np.array(self._ids(f" {MARK} ".join([*words.to_numpy(zero_copy_only=False), ""])), np.uint32)
        marks = np.flatnonzero(ids == self.mark[0])
        data = ids.tobytes()
        return [data[4 * start : 4 * end] for start, end in zip([0, *(marks + 1).tolist()], marks.tolist())]

    def spell(self, words: pa.Array) -> pa.Array:
        """The ids of each word, and last those of a text's end."""
        letters, marked = (x.to_numpy(zero_copy_only=False) for x in (pc.match_substring_regex(words, f"^[{LETTERS}]{{1,40}}$"), pc.match_substring(words, MARK)))
        groups = [np.flatnonzero(x) for x in (letters, ~letters & ~marked, marked)]
        plain, other, alone = (words.take(pa.array(rows)) for rows in groups)
        ids = [*self._letter_words(plain), *self._other_words(other), *(array("I", self._ids(x)).tobytes() for x in alone.to_pylist()), self.end]
        return pa.array(ids, pa.large_binary()).take(pa.array(np.argsort(np.concatenate([*groups, [len(words)]]))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end's, one after another, and each text's bounds among them."""
        # A full stop or comma after a letter is a word of its own.
        parted = pc.replace_substring_regex(texts, f"([{LETTERS}])([.,])", r"\1 \2")
        starts, codes, words = split_words(pc.replace_substring(parted, "\n", " "))
        _, ends, ids = self.spell(words).take(pa.array(np.insert(codes, starts[1:], len(words)))).buffers()
        return np.frombuffer(ids, np.uint32), np.frombuffer(ends, np.int64)[starts + np.arange(len(starts))] // 4


def binary_pieces(count: int, longest: int) -> list[int]:
    """Lengths that add up to ``count``: whole sequences, then the binary digits of the rest."""
    whole, rest = divmod(count, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(
    rows: DataFrame, tokenizer: str, end_id: int, longest: int = 2048, text: str = "text", keep: list[str] | None = None, with_ids: bool = False
) -> DataFrame:
    """Cut each text's tokens, closed by ``end_id``, into one row per piece.

    ``longest`` is a power of two. A piece has its ``start`` in the document,
    its ``length`` (its bucket), ``ids_crc32`` over its ids as little-endian
    32-bit numbers, the document's ``doc_tokens``, its ``sequence_id`` and its
    ``offset`` there, always 0; ``with_ids`` adds the ``ids``. A null or empty
    text is the closing id alone. Equal rows are packed one by one.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)
    piece = StructType([StructField(c, LongType()) for c in ("start", "length", "ids_crc32")] + [StructField("ids", ArrayType(IntegerType()))] * with_ids)

    def prepare() -> Callable[[pa.Array], list]:
        encoder = WordIds(shared.value, end_id)

        def compute(texts: pa.Array) -> list:
            ids, bounds = encoder.encode(texts)
            cuts = [binary_pieces(n, longest) for n in np.diff(bounds).tolist()]
            lengths = np.array([n for cut in cuts for n in cut], np.int64)
            ends = np.cumsum(lengths)
            outer = np.concatenate([[0], np.cumsum([len(cut) for cut in cuts])])
            starts = ends - lengths - np.repeat(bounds[:-1], np.diff(outer))
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
            columns = [pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids.view(np.int32))))
            pieces = pa.StructArray.from_arrays(columns, piece.names)
            return [np.diff(bounds), pa.ListArray.from_arrays(outer.astype(np.int32), pieces)]

        return compute

    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in {*piece.names, "doc_tokens", "sequence_id", "offset", "pieces"}]
    packed = map_texts(rows, text, prepare, [StructField("doc_tokens", LongType()), StructField("pieces", ArrayType(piece))], kept, SLICE_BYTES)
    return packed.select(*kept, "doc_tokens", F.inline("pieces")).select(
        *kept, "start", "length", "ids_crc32", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids
    )
