"""Character n-grams of words, hashed into a fixed number of buckets."""

from __future__ import annotations

import numpy as np

from ebbtide.llm.codes import BASE, INVERSE, Piece, powers


def ngrams(piece: Piece, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and position of every n-gram that stays within a word.

    A word's borders count as one character, so "<ab" differs from "xab". White space of any kind
    counts alike.
    """
    space = piece.is_space()
    even = Piece(piece.rows, piece.starts, np.where(space, np.uint32(32), piece.codes))
    sums, unshift = even.prefix_hashes(), powers(INVERSE, len(space))
    buckets, places = [], []
    for size in sizes:
        count = len(space) - size + 1
        if count <= 0:
            continue
        broken = np.zeros(count, bool)
        for inner in range(1, size - 1):
            broken |= space[inner:inner + count]
        if size == 2:
            broken = space[:count] & space[1:]
        at = np.flatnonzero(~broken)
        hashed = (sums[at + size] - sums[at]) * unshift[at] * np.uint64(BASE ^ size << 1)
        buckets.append((hashed >> np.uint64(64 - bits)).astype(np.int32))
        places.append(at)
    if not buckets:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    return np.concatenate(buckets), np.concatenate(places)
