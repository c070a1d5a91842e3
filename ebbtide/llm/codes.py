"""Whole texts as numpy arrays of code points, with hashes of any span by prefix sums.

Texts are packed into pieces of bounded size, so a task's memory does not grow with the length of
a text or the number of rows in a batch. A long text is cut only at white space, so a word is never
divided.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

PIECE = 1 << 18
SPACE = re.compile(r"[\x20\x09-\x0D]")
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    return _powers(base, max(PIECE * 2, 1 << size.bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Piece:
    """Several texts, or a part of one, each between single separators."""

    rows: np.ndarray  # the row of each text
    starts: np.ndarray  # where each text begins in codes
    codes: np.ndarray

    def is_space(self) -> np.ndarray:
        return (self.codes == 32) | ((self.codes >= 9) & (self.codes <= 13))

    def lowered(self) -> Piece:
        """The same piece with A-Z in lower case."""
        capital = (self.codes >= 65) & (self.codes <= 90)
        return Piece(self.rows, self.starts, self.codes + capital * np.uint32(32))

    def prefix_hashes(self) -> np.ndarray:
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum((self.codes + np.uint32(1)) * powers(BASE, len(self.codes)), out=sums[1:])
        return sums


def _parts(text: str, limit: int) -> Iterator[str]:
    start = 0
    while len(text) - start > limit:
        space = SPACE.search(text, start + limit)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:] if start else text


def _piece(rows: list[int], parts: list[str]) -> Piece:
    joined = "\n" + "\n".join(parts) + "\n"
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(lengths + 1) - lengths
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    return Piece(np.array(rows, np.int64), starts, codes)


def pieces(texts: Iterable[str | None], limit: int = PIECE) -> Iterator[Piece]:
    """All texts in order; a null text counts as empty. Rows are numbered from 0."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in _parts(text or "", limit):
            if parts and size + len(part) > limit:
                yield _piece(rows, parts)
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part) + 1
    if parts:
        yield _piece(rows, parts)


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words come before each text (one more entry)."""
    space = piece.is_space()
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.append(np.searchsorted(starts, piece.starts), len(starts))


def word_hashes(piece: Piece, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = piece.prefix_hashes()
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(piece.codes))[starts])
