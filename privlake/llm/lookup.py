"""A hash table of 64-bit keys that is searched for whole arrays at once."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class KeyTable:
    """Places of distinct keys.  A quarter of the slots at most are taken, so
    that nearly every search ends at the first slot it looks at."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(4 * max(1, len(keys)) - 1).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.places = np.full(1 << bits, -1, np.int32)
        keys = keys.astype(np.uint64)
        left = np.arange(len(keys))
        slots = self._slots(keys)
        while len(left):
            free, chosen = np.unique(slots, return_index=True)
            chosen = chosen[self.places[free] < 0]
            self.places[slots[chosen]] = left[chosen]
            self.keys[slots[chosen]] = keys[left[chosen]]
            waits = np.ones(len(left), np.bool_)
            waits[chosen] = False
            left, slots = left[waits], (slots[waits] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self.shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, or -1."""
        wanted = wanted.astype(np.uint64, copy=False)
        slots = self._slots(wanted)
        places = self.places[slots]
        waits = np.flatnonzero((places >= 0) & (self.keys[slots] != wanted))
        slots = slots[waits]
        while len(waits):
            slots = (slots + 1) & self.last
            places[waits] = self.places[slots]
            again = (places[waits] >= 0) & (self.keys[slots] != wanted[waits])
            waits, slots = waits[again], slots[again]
        return places
