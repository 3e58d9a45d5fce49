"""Minimal perfect hashing of sets of 64-bit numbers."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes of keys, others at each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level has a bit for every place; a key that is alone at its place sets the bit and has
    its number from the count of bits before it, the others go on to the next level.  The
    function takes a few bits a key; ``keys``, in the order of their numbers, tell members from others.
    """

    def __init__(self, keys: np.ndarray):
        left = np.asarray(keys, np.uint64)
        self.starts, words = [0], []
        while len(left):
            size = 64 * (1 + 2 * len(left) // 64)
            place = _mixed(left, len(words)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.starts.append(self.starts[-1] + len(words[-1]))
            left = left[~alone[place.astype(np.int64)]]
        self.words = np.concatenate([*words, np.zeros(1, np.uint64)])
        bits = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(bits) - bits
        self.keys = np.empty(0, np.uint64)
        numbers = self._numbers(np.asarray(keys, np.uint64))
        self.keys = np.empty(len(numbers), np.uint64)
        self.keys[numbers] = keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            place = _mixed(keys[left], level) % np.uint64(64 * (end - start))
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[left[here]] = (self.before[word] + np.bitwise_count(below))[here]
            left = left[~here]
            if not len(left):
                break
        return numbers

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for keys outside the set."""
        keys = np.asarray(keys, np.uint64)
        if not len(self.keys):
            return np.full(len(keys), -1)
        found = self._numbers(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1)
