"""Exact token counts at every prefix of a text.

For each prefix the table holds the last token of its encoding and the number
of tokens. The last token of a longer prefix is the piece that may follow the
last token of what stands before it: two tokens may stand side by side if their
joint text encodes to just these two. One pass thus counts all prefixes, and
the table answers how many tokens a cut text has, or how much text fits a
budget, without encoding again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField

from kestrel.llm.integer_map import IntegerMap
from kestrel.llm.merges import BLOCK_WORDS, LONG_WORD, MergeVocabulary, code_points, vocabulary_words
from kestrel.llm.texts import gather, map_texts

_NOTHING = np.int64(1) << 22
_KEY = (np.int64(1) << 62) - 1
_FACTOR = 0x5851F42D4C957F2D


class PrefixCounter:
    """Token counts of all prefixes of words under a merge-type vocabulary."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        ids = np.array(list(vocabulary.text))
        points, bounds = code_points(pa.array(list(vocabulary.text.values()), pa.large_string()))
        self.longest = int(np.diff(bounds).max())
        # Where each token's characters lie: pieces first, then nothing, then single characters.
        self.points = points
        self.starts, self.lengths = np.zeros(vocabulary.size, np.int64), np.zeros(vocabulary.size, np.int64)
        self.starts[ids], self.lengths[ids] = bounds[:-1], np.diff(bounds)
        self.powers = np.array([pow(_FACTOR, k, 1 << 62) for k in range(self.longest)], np.int64)
        keys = np.zeros(len(ids), np.int64)
        for k in range(self.longest):  # the character k places before a piece's last
            with_k = self.lengths[ids] > k
            keys[with_k] += (points[(bounds[1:] - 1 - k)[with_k]] + 1) * self.powers[k]
        self.pieces = IntegerMap()
        self.pieces.put(keys & _KEY, ids)
        self.beside = IntegerMap()

    def _characters(self, tokens: np.ndarray) -> list[np.ndarray]:
        size = self.vocabulary.size
        return [
            np.array([t - size]) if t >= size else self.points[self.starts[t] : self.starts[t] + self.lengths[t]]
            for t in tokens.tolist()
        ]

    def may_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may stand after the one before it, or begin a word after nothing."""
        keys = before << 23 | token
        known = self.beside.get(keys, -1)
        if (known < 0).any():
            new = np.unique(keys[known < 0])
            left, right = new >> 23, new & ((1 << 23) - 1)
            begins = left == _NOTHING
            parts = [x if b else np.concatenate([y, x]) for x, y, b in zip(self._characters(right), self._characters(np.where(begins, right, left)), begins.tolist())]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            merged, ends = self.vocabulary.merge(self.vocabulary.symbol[np.concatenate(parts)], bounds)
            alone = np.diff(ends) == np.where(begins, 1, 2)
            self.beside.put(new, alone & (merged[ends[1:] - 1] == right) & (begins | (merged[ends[:-1]] == left)))
            known = self.beside.get(keys, -1)
        return known > 0

    def count(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix, one per character of the words, and each word's bounds among them."""
        points, bounds = code_points(words)
        counts, lengths = np.zeros(len(points), np.int64), np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        short = order[lengths[order] <= LONG_WORD]
        for begin in range(0, len(short), BLOCK_WORDS):
            self._count_block(points, bounds[short[begin : begin + BLOCK_WORDS]], lengths[short[begin : begin + BLOCK_WORDS]], counts)
        for row in order[len(short) :].tolist():
            counts[bounds[row] : bounds[row + 1]] = self._count_long(points[bounds[row] : bounds[row + 1]].tolist())
        return counts, bounds

    def _cost(self, token: np.ndarray) -> np.ndarray:
        """Tokens that a symbol stands for: one for a piece, else one per UTF-8 byte."""
        point = token - self.vocabulary.size
        return np.where(point < 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))

    def _count_block(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> None:
        """Words in order of length, position by position."""
        last = np.full((len(starts), lengths[-1] + 1), _NOTHING)
        total = np.zeros_like(last)
        for end in range(1, lengths[-1] + 1):
            rows = np.arange(np.searchsorted(lengths, end), len(starts))
            keys = np.zeros(len(rows), np.int64)
            for size in range(1, min(end, self.longest) + 1):
                point = points[starts[rows] + end - size]
                keys += (point + 1) * self.powers[size - 1]
                token = self.vocabulary.symbol[point] if size == 1 else self.pieces.get(keys & _KEY, -1)
                fits = token >= 0
                fits[fits] = self.may_follow(last[rows[fits], end - size], token[fits])
                done = rows[fits]
                last[done, end] = token[fits]
                total[done, end] = total[done, end - size] + self._cost(token[fits])
                rows, keys = rows[~fits], keys[~fits]
                if not len(rows):
                    break
            rows = np.arange(np.searchsorted(lengths, end), len(starts))
            counts[starts[rows] + end - 1] = total[rows, end]

    def _count_long(self, points: list[int]) -> list[int]:
        """One long word, with the answers about neighbours kept in a dictionary."""
        text, size = "".join(map(chr, points)), self.vocabulary.size
        ids, follows = self.vocabulary.ids, {}
        last, total = [int(_NOTHING)], [0]
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                token = ids.get(text[start:end], size + points[start] if end - start == 1 else None)
                if token is None:
                    continue
                pair = last[start], token
                if pair not in follows:
                    follows[pair] = bool(self.may_follow(np.array(pair[:1]), np.array(pair[1:]))[0])
                if follows[pair]:
                    last.append(token)
                    total.append(total[start] + (1 if token < size else len(text[start:end].encode())))
                    break
        return total[1:]


def _text_counts(counter: PrefixCounter, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The table of all texts: per word its tokens before and its form, per form its prefix counts."""
    words, codes, forms = vocabulary_words(texts)
    counts, bounds = counter.count(forms)
    whole = np.where(np.diff(bounds) > 0, counts[np.maximum(bounds[1:] - 1, 0)], 0) if len(counts) else np.zeros(len(forms), np.int64)
    before = np.concatenate([[0], np.cumsum(whole[codes])])
    return words, codes, counts, bounds, before


def _within(limit: int, words, codes, counts, bounds, before) -> np.ndarray:
    """Characters of each text's longest prefix of at most ``limit`` tokens."""
    lengths = np.concatenate([[0], np.cumsum(np.diff(bounds)[codes])])
    kept = np.zeros(len(words) - 1, np.int64)
    for text, (start, end) in enumerate(zip(words[:-1].tolist(), words[1:].tolist())):
        if before[end] - before[start] <= limit:
            kept[text] = lengths[end] - lengths[start]
        else:
            word = int(np.searchsorted(before[start : end + 1], before[start] + limit, "right")) + start - 1
            # A word of several characters can begin below the limit and end beyond it.
            inside = counts[bounds[codes[word]] : bounds[codes[word] + 1]] <= limit - (before[word] - before[start])
            kept[text] = lengths[word] - lengths[start] + (np.flatnonzero(inside)[-1] + 1 if inside.any() else 0)
    return np.maximum(kept - 1, 0)  # without the space before the text


def count_tokens(rows: DataFrame, model: bytes, limit: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit`` to each row.

    The counts are those of the model's own library, without begin or end
    tokens. ``chars_within_limit`` is the length of the longest prefix that has
    at most ``limit`` tokens. A null text counts as empty: no bytes, no tokens.
    Present columns of these names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        counter = PrefixCounter(MergeVocabulary(shared.value))

        def compute(texts: pa.Array) -> list:
            table = _text_counts(counter, texts)
            words, before = table[0], table[-1]
            tokens = before[words[1:]] - before[words[:-1]]
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            return [size, tokens, tokens > limit, _within(limit, *table)]

        return compute

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType()), StructField("chars_within_limit", LongType())]
    return map_texts(rows, text, prepare, fields, keep)


def prefix_token_counts(rows: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``prefix_tokens``: the token count of the text cut after each of its characters.

    Its last item is the count of the whole text. Null and empty texts have no items.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], list]:
        counter = PrefixCounter(MergeVocabulary(shared.value))

        def compute(texts: pa.Array) -> list:
            words, codes, counts, bounds, before = _text_counts(counter, texts)
            at, ends = gather(bounds, codes)
            ends = np.concatenate([[0], ends])
            first = before[np.repeat(words[:-1], np.diff(words))]
            flat = counts[at] + np.repeat(before[:-1] - first, np.diff(ends))
            outer = ends[words]
            inner = np.ones(len(flat), bool)
            inner[outer[:-1][np.diff(outer) > 0]] = False  # the space before the text
            outer = np.concatenate([[0], np.cumsum(inner)])[outer]
            return [pa.ListArray.from_arrays(outer.astype(np.int32), pa.array(flat[inner], pa.int32()))]

        return compute

    return map_texts(rows, text, prepare, [StructField("prefix_tokens", ArrayType(IntegerType()))], keep)
