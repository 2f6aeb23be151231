"""Encoding with merge-type SentencePiece vocabularies.

A text starts as single characters. Of all adjacent pairs that form a piece of
the vocabulary, the one with the highest score merges first, the leftmost of
equal ones, until no pair forms a piece. Characters without a piece become
their UTF-8 bytes. No piece holds a space after another character or a line end
beside one, so the words between them encode independently.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from kestrel.llm.integer_map import IntegerMap
from kestrel.llm.texts import split_words

SPACE = "▁"
#: Longer words take their agenda from a heap, as shifting whole rows costs their square.
LONG_WORD = 40
#: Short words that share a table, few enough for the processor's cache.
BLOCK_WORDS = 8192
_NO_PAIR = np.int64(1) << 60
_PAD = np.int64(1) << 22
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def vocabulary_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct words of the texts, as ``split_words`` numbers them.

    Joined, a text's words give the text with the space that the vocabulary
    expects before it. A word starts with all spaces before it; each line end
    is a word. Some words are empty. Null and empty texts have no others.
    """
    texts = texts.cast(pa.large_string())
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
    # First leave one space of each run, then put a separator before it.
    for old, new in (("  ", f" {SPACE}"), (f"{SPACE} ", SPACE * 2), (" ", f" {SPACE}"), ("\n", " \n ")):
        spaced = pc.replace_substring(spaced, old, new)
    return split_words(spaced)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words as numbers, and each word's bounds among them."""
    ends = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))])
    joined = pa.concat_arrays([words]).buffers()[2]
    text = joined.to_pybytes()[: pc.sum(pc.binary_length(words)).as_py() or 0].decode() if joined else ""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), ends


class MergeVocabulary:
    """The pieces of a merge-type model and the encoder that uses them."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, pieces = proto.normalizer_spec, proto.pieces
        kinds = {p.type for p in pieces}
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix
            or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("expected a merge-type model with byte fallback, identity normalizer and plain pieces")
        self.size = len(pieces)
        self.byte_ids = np.array([i for i, p in enumerate(pieces) if p.type == _BYTE])
        self.text = {i: p.piece for i, p in enumerate(pieces) if p.type == _NORMAL}
        self.ids = ids = {text: i for i, text in self.text.items()}
        if any(SPACE in text.lstrip(SPACE) or "\n" in text and len(text) > 1 for text in ids):
            raise ValueError("a piece spans words")
        # Symbols: a piece by its id, any other character by the vocabulary's size plus its number.
        self.symbol = np.arange(0x110000) + self.size
        for text, i in ids.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        rank = {score: n for n, score in enumerate(sorted({pieces[i].score for i in self.text}, reverse=True))}
        pairs = {}
        for text, i in ids.items():
            for cut in range(1, len(text)):
                left, right = (ids.get(x, self.size + ord(x) if len(x) == 1 else None) for x in (text[:cut], text[cut:]))
                if left is not None and right is not None:
                    pairs[left << 23 | right] = rank[pieces[i].score] << 23 | i
        self.pairs = IntegerMap()
        self.pairs.put(np.array(list(pairs)), np.array(list(pairs.values())))
        self._pairs = pairs

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and each word's bounds among them."""
        points, bounds = code_points(words)
        symbols, ends = self.merge(self.symbol[points], bounds)
        return self._with_bytes(symbols, ends)

    def _with_bytes(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        ascii_ = (symbols >= self.size) & (symbols < self.size + 128)
        symbols[ascii_] = self.byte_ids[symbols[ascii_] - self.size]
        other = np.flatnonzero(symbols >= self.size)
        if not len(other):
            return symbols, bounds
        spelled = [self.byte_ids[list(chr(x - self.size).encode())] for x in symbols[other].tolist()]
        lengths = np.ones(len(symbols), np.int64)
        lengths[other] = [len(x) for x in spelled]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(symbols >= self.size, lengths)] = np.concatenate(spelled)
        return ids, ends[bounds]

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no adjacent pair forms a piece."""
        lengths = np.diff(bounds)
        merged = np.full(len(symbols), -1, np.int64)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        short = order[lengths[order] <= LONG_WORD]
        # Words of about the same length form the rows of one table.
        width = (lengths[short] + 3) // 4
        block = np.arange(len(short)) // BLOCK_WORDS + width * len(short)
        for rows in np.split(short, np.flatnonzero(np.diff(block)) + 1) if len(short) else []:
            columns = np.arange(lengths[rows].max())
            at = bounds[rows][:, None] + columns
            inside = columns < lengths[rows][:, None]
            table = np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], _PAD)
            self._merge_table(table, merged, bounds[rows])
        for row in order[len(short) :]:
            word = self._merge_long(symbols[bounds[row] : bounds[row + 1]].tolist())
            merged[bounds[row] : bounds[row] + len(word)] = word
        kept = merged >= 0
        return merged[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]

    def _merge_table(self, table: np.ndarray, merged: np.ndarray, starts: np.ndarray) -> None:
        """The agenda of many short words: per row the rank of each adjacent pair, of which the best merges."""
        agenda = self.pairs.get(table[:, :-1] << 23 | table[:, 1:], _NO_PAIR) if table.shape[1] > 1 else None
        while True:
            rows = np.arange(len(table))
            if agenda is None or not agenda.shape[1]:
                done = np.ones(len(table), bool)
            else:
                best = (agenda >> 23).argmin(1)
                piece = agenda[rows, best]
                done = piece == _NO_PAIR
            if done.any():
                ready = table[done]
                at = starts[done][:, None] + np.arange(table.shape[1])
                merged[at[ready != _PAD]] = ready[ready != _PAD]
                if done.all():
                    return
                table, agenda, starts, best, piece = (x[~done] for x in (table, agenda, starts, best, piece))
                rows = np.arange(len(table))
            table[rows, best] = piece & ((1 << 23) - 1)
            columns = np.arange(table.shape[1])
            table = table[columns != best[:, None] + 1].reshape(len(table), -1)
            agenda = agenda[columns[:-1] != best[:, None]].reshape(len(table), -1)
            for side in (best - 1, best):  # the pairs that the new piece forms
                there = np.flatnonzero((side >= 0) & (side < agenda.shape[1]))
                at = side[there]
                agenda[there, at] = self.pairs.get(table[there, at] << 23 | table[there, at + 1], _NO_PAIR)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The agenda of one long word as a heap of pairs, with links between the symbols that are left."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                found = self._pairs.get(symbols[left] << 23 | symbols[right])
                if found is not None:
                    heapq.heappush(agenda, (found >> 23, left, found & ((1 << 23) - 1), symbols[left], symbols[right]))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, piece, a, b = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != a or right >= len(symbols) or symbols[right] != b:
                continue  # one of the two has merged meanwhile
            symbols[left], symbols[right] = piece, -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [x for x in symbols if x >= 0]
