"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kestrel.llm.texts import split_words

SHINGLE_WORDS = 5


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each bit depends on all bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, in order, and each text's bounds among them.

    Words are letters and digits in lower case. A shorter text is one run; a
    text without words, or null, has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    bounds, codes, words = split_words(pc.utf8_trim(plain, " "))
    forms = pd.util.hash_array(words.to_numpy(zero_copy_only=False)) if len(words) else np.zeros(0, np.uint64)
    hashes, lengths = forms[codes], np.diff(bounds)
    lengths[pc.equal(pc.utf8_trim(plain, " "), "").to_numpy(zero_copy_only=False)] = 0
    starts = bounds[:-1]
    runs = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(starts - ends[:-1], runs) + np.arange(ends[-1])
    last = np.repeat(starts + lengths, runs)
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < last
        word = hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else found
        found = np.where(inside, mix(found * np.uint64(31) + word + np.uint64(1)), found)
    return found, ends
