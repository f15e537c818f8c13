"""A minimal perfect hash: n keys get the slots 0 to n - 1, found without comparing words."""

from __future__ import annotations

import numpy as np

from greenledger.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct 64-bit keys.

    Keys are thrown into a table of twice their number.  Those that land alone have their slot;
    the others try again in the next, smaller table.  The key of every slot is stored, so a
    key that was never put in is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, self.keys, rest, taken = [], np.empty(len(keys), np.uint64), keys, 0
        while len(rest):
            places = _places(rest, len(self.tables), 2 * len(rest))
            alone = np.bincount(places)[places] == 1
            table = np.full(2 * len(rest), -1, np.int32)
            settled = rest[alone]
            table[places[alone]] = np.arange(taken, taken + len(settled))
            self.keys[taken:taken + len(settled)] = settled
            self.tables.append(table)
            rest, taken = rest[~alone], taken + len(settled)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for unknown ones."""
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            found = table[_places(keys[open_], level, len(table))]
            slots[open_] = found
            open_ = open_[found < 0]
        known = np.flatnonzero(slots >= 0)
        slots[known[self.keys[slots[known]] != keys[known]]] = -1
        return slots
