"""Minimal perfect hashing: n known 64-bit keys -> 0 .. n-1 in about 3 bits a key.

Every level hashes the remaining keys into a bit array twice their number; a
key alone in its slot is placed there, the others go on to the next level. The
index of a key is the number of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerline.llm.textarrays import mix

BITS_SET = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    sizes: list[int]  # slots of each level, multiples of 8
    bits: np.ndarray  # all levels' slots, 8 to a byte
    before: np.ndarray  # set bits before each byte

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of every key, and -1 or any index for an unknown key."""
        found = np.full(len(keys), -1, np.int64)
        rest, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slot(keys[rest], level, size)
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 > 0
            below = BITS_SET[byte & ((np.uint8(1) << bit) - np.uint8(1))]
            found[rest[hit]] = (self.before[at >> 3] + below)[hit]
            rest, start = rest[~hit], start + size
        return found


def build(keys: np.ndarray) -> PerfectHash:
    """The hash of distinct uint64 keys."""
    sizes, parts, rest = [], [], keys
    while len(rest):
        size = -(-2 * len(rest) // 8) * 8
        slot = _slot(rest, len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        parts.append(np.packbits(alone, bitorder="little"))
        sizes.append(size)
        rest = rest[~alone[slot]]
    bits = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    counts = BITS_SET[bits].astype(np.int64)
    return PerfectHash(sizes, bits, (np.cumsum(counts) - counts).astype(np.uint32))
