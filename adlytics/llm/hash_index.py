"""Numbering 64-bit hashes: many look-ups per NumPy call, 12 to 24 bytes an entry."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Maps hashes to the numbers 0, 1, 2, ... in the order in which they were added."""

    def __init__(self, expected: int = 1 << 16) -> None:
        self.size = 0
        self._allot(1 << max(4, int(2 * expected - 1).bit_length()))

    def _allot(self, slots: int) -> None:
        self.keys, self.numbers = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)
        self.mask = np.int64(slots - 1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(20)).astype(np.int64) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        slots = self._slots(hashes)
        numbers = self.numbers[slots]
        # Few are left after the first look: those whose slot holds another hash.
        left = np.flatnonzero((numbers >= 0) & (self.keys[slots] != hashes))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & self.mask
            found = self.numbers[slots]
            numbers[left] = found
            again = (found >= 0) & (self.keys[slots] != hashes[left])
            left, slots = left[again], slots[again]
        return numbers

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that are not known yet."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            used = self.numbers >= 0
            keys, numbers = self.keys[used], self.numbers[used]
            self._allot(1 << int(4 * (self.size + len(hashes)) - 1).bit_length())
            self._place(keys, numbers)
        self._place(hashes, np.arange(self.size, self.size + len(hashes), dtype=np.int32))
        self.size += len(hashes)

    def _place(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        slots = self._slots(hashes)
        while len(hashes):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = numbers[free]
            # Where several wanted one slot, the last has it; the others move on.
            lost = self.numbers[slots] != numbers
            placed = ~lost
            self.keys[slots[placed]] = hashes[placed]
            hashes, numbers, slots = hashes[lost], numbers[lost], (slots[lost] + 1) & self.mask
