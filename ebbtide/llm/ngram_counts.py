"""Exact counts of word n-grams in compact sorted counters that merge, in the manner of counting quotient filters.

An n-gram of up to three words is packed from their numbers, each below 2**32: the first one, and the other two in 64 bits. An
invertible permutation spreads the first over all 32-bit quotients; the other two are the remainder, kept in full. So the
pair names its n-gram without loss, and any range of quotients holds an even share of all different n-grams, however often
one of them occurs. A filter is a run of quotients in order with their remainders and counts; filters of the same range
merge by sorting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def spread(remainder: np.ndarray) -> np.ndarray:
    """What the permutation adds to the first number, from the other two."""
    mixed = (remainder ^ (remainder >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: mostly zeros, which compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(dtype).ravel()


@dataclass
class Filter:
    """Different n-grams by quotient, then remainder, with their counts."""

    quotients: np.ndarray  # uint32
    remainders: np.ndarray  # uint64
    counts: np.ndarray  # int64

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, third: np.ndarray, counts: np.ndarray) -> Filter:
        """A filter of different n-grams; a missing third word is 0."""
        remainders = (second.astype(np.uint64) << np.uint64(32)) | third.astype(np.uint64)
        return cls(first.astype(np.uint32) + spread(remainders), remainders, counts).merged()

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The numbers of the words, by the inverse permutation."""
        first = self.quotients - spread(self.remainders)
        return (first.astype(np.int64), (self.remainders >> np.uint64(32)).astype(np.int64),
                (self.remainders & np.uint64(0xFFFFFFFF)).astype(np.int64))

    def merged(self) -> Filter:
        """In order, with equal n-grams counted together."""
        order = np.lexsort((self.remainders, self.quotients))
        quotients, remainders = self.quotients[order], self.remainders[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(self.counts[order], starts) if len(starts) else self.counts[:0]
        return Filter(quotients[starts], remainders[starts], counts)

    def at_least(self, count: int) -> Filter:
        keep = self.counts >= count
        return Filter(self.quotients[keep], self.remainders[keep], self.counts[keep])

    def split(self, ranges: int) -> list[tuple[int, Filter]]:
        """The parts of the filter in each of equal ranges of quotients, without empty ones."""
        of = (self.quotients.astype(np.uint64) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(of)).astype(np.int64)
        return [(int(of[a]), Filter(self.quotients[a:b], self.remainders[a:b], self.counts[a:b]))
                for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """As bytes: the steps between quotients, the remainders and the counts."""
        steps = np.diff(self.quotients, prepend=np.uint32(0)).astype(np.uint32)
        return planes(steps), planes(self.remainders), planes(self.counts)

    @classmethod
    def unpacked(cls, steps: bytes, remainders: bytes, counts: bytes) -> Filter:
        return cls(np.cumsum(from_planes(steps, np.uint32), dtype=np.uint32), from_planes(remainders, np.uint64),
                   from_planes(counts, np.int64))


def together(filters: list[Filter]) -> Filter:
    """One filter with the counts of all."""
    return Filter(*(np.concatenate([getattr(one, name) for one in filters])
                    for name in ("quotients", "remainders", "counts"))).merged()
