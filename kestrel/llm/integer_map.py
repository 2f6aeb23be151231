"""A map from non-negative 64-bit integers to integers that works on whole arrays."""

from __future__ import annotations

import numpy as np

_FREE = np.int64(-1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class IntegerMap:
    """Hashed keys with linear probing; grows as keys are added."""

    def __init__(self, bits: int = 16):
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.bits, self.size = bits, 0
        self.keys = np.full(1 << bits, _FREE)
        self.values = np.zeros(1 << bits, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).view(np.int64)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the map does not hold yet."""
        if 3 * (self.size + len(keys)) > len(self.keys):
            used = self.keys != _FREE
            keys = np.concatenate([self.keys[used], keys])
            values = np.concatenate([self.values[used], values])
            self._clear(int(4 * len(keys)).bit_length())
        keys, values = np.ascontiguousarray(keys, np.int64), np.asarray(values, np.int64)
        self.size += len(keys)
        slots, mask = self._slots(keys), len(self.keys) - 1
        while len(keys):
            free = self.keys[slots] == _FREE
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys  # of several keys for one slot, one has won
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & mask

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        """The value of each key, in the shape of ``keys``."""
        flat = np.ascontiguousarray(keys, np.int64).ravel()
        slots = self._slots(flat)
        held = self.keys[slots]
        found = np.where(held == flat, self.values[slots], default)
        open_ = np.flatnonzero((held != flat) & (held != _FREE))
        mask = len(self.keys) - 1
        while len(open_):
            slots[open_] = (slots[open_] + 1) & mask
            at = slots[open_]
            held, wanted = self.keys[at], flat[open_]
            hit = held == wanted
            found[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (held != _FREE)]
        return found.reshape(np.shape(keys))
