"""Fingerprints of texts from modular prefix hashes.

The hash of every prefix answers whether any two spans are equal in constant time, and binary search then finds the
longest common extension of two positions. A fingerprint keeps the hashes of some prefixes and suffixes, which tell how much
two texts share at their beginnings and ends, and of the prefixes up to places that the text around them chooses. A passage
that two texts share has the same such places in both, so the spans between them are equal wherever the passage stands.
"""

from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIMES = np.array([2147483647, 2147483629], np.uint64)  # the two largest primes below 2**31
BASES = np.array([1103515245, 742938285], np.uint64)
BLOCK = 1 << 18
MARKS = 16  # a fingerprint has this many prefixes to twice as many, and as many suffixes
BYTES = 5
CONTEXT = 8  # the code points after a place that decide whether spans begin there
MULTIPLIER = 0x9E3779B1
LIMIT = 1 << 27  # the hash of that context must be less, which is so at one place in 32
SPANS = 64  # a fingerprint has at most this many places, those of the least hashes
LEAST_SPAN = 16  # shorter spans are alike by chance
PLACE = np.dtype([("at", "<u4"), ("context", "<u4"), ("sums", "<u4", 2)])


def _table(bases: list[int]) -> np.ndarray:
    table = np.ones((2, BLOCK + 1), np.uint64)
    for row, (base, prime) in enumerate(zip(bases, map(int, PRIMES), strict=True)):
        filled, factor = 1, base
        while filled <= BLOCK:
            more = min(filled, BLOCK + 1 - filled)
            table[row, filled:filled + more] = table[row, :more] * np.uint64(factor) % np.uint64(prime)
            filled, factor = filled + more, factor * factor % prime
    return table


POWERS = _table([int(b) for b in BASES])
INVERSES = _table([pow(int(b), -1, int(p)) for b, p in zip(BASES, PRIMES, strict=True)])


def _power(exponents: np.ndarray, inverse: bool = False) -> np.ndarray:
    """BASES to the given exponents, or their inverses, modulo PRIMES: shape (2, len(exponents))."""
    blocks, rest = np.divmod(exponents, BLOCK)
    out = (INVERSES if inverse else POWERS)[:, rest]
    if blocks.any():
        for row, (base, prime) in enumerate(zip(map(int, BASES), map(int, PRIMES), strict=True)):
            whole = {b: pow(base, (-b if inverse else b) * BLOCK, prime) for b in set(blocks.tolist())}
            out[row] = out[row] * np.array([whole[b] for b in blocks.tolist()], np.uint64) % PRIMES[row]
    return out


class PrefixHashes:
    """Hashes of all prefixes of a text, or only of those that end at the given sorted places."""

    def __init__(self, text: str, places: np.ndarray | None = None):
        self.size = len(text)
        self.places = np.arange(self.size + 1) if places is None else places
        self.sums = np.zeros((2, len(self.places)), np.uint64)
        carry = np.zeros(2, np.uint64)
        for start in range(0, self.size, BLOCK):
            part = text[start:start + BLOCK]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
            low, high = np.searchsorted(self.places, [start + 1, start + len(part) + 1])
            shift = _power(np.array([start]))[:, 0] if start else np.ones(2, np.uint64)
            for row in range(2):
                sums = np.cumsum(codes * POWERS[row, :len(codes)] % PRIMES[row])
                wanted = np.append(self.places[low:high] - start - 1, len(part) - 1)
                values = (sums[wanted] % PRIMES[row] * shift[row] + carry[row]) % PRIMES[row]
                self.sums[row, low:high] = values[:-1]
                carry[row] = values[-1]
        self.all = carry

    def span(self, start: int, length: int) -> tuple[int, int]:
        """The hash of a span, wherever it stands; both its ends must be among the places."""
        first, last = np.searchsorted(self.places, [start, start + length])
        undo = _power(np.array([start]), inverse=True)[:, 0]
        return tuple(int(x) for x in (self.sums[:, last] + PRIMES - self.sums[:, first]) % PRIMES * undo % PRIMES)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """The length of the longest common span that begins at both places."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _step(size: int) -> int:
    """The distance between the marks of a text: a power of two."""
    return 1 << max((size // MARKS).bit_length() - 1, 0)


def _chosen_places(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """At most SPANS places in order, the hashes of the code points that follow them, and the limit that all hashes below meet."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(text) - CONTEXT + 1, BLOCK):
        part = text[start:start + BLOCK + CONTEXT - 1]
        mixed = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        for step in (1, 2, 4):
            mixed = mixed[:-step] * np.uint32(pow(MULTIPLIER, step, 1 << 32)) + mixed[step:]
        mixed = mixed * np.uint32(MULTIPLIER)
        chosen = np.flatnonzero(mixed < LIMIT)
        places.append(chosen + start)
        hashes.append(mixed[chosen])
    at, context = np.concatenate(places), np.concatenate(hashes)
    limit = np.partition(context, SPANS)[SPANS] if len(context) > SPANS else LIMIT
    return at[context < limit], context[context < limit], int(limit)


def fingerprint(text: str | None) -> str:
    """Length in hexadecimal, and hashes of prefixes and suffixes and those at chosen places in base64.

    Equal texts have equal fingerprints; null counts as empty.
    """
    text = text or ""
    size = len(text)
    step = _step(size)
    ends = np.append(np.arange(step, size, step), size) if size else np.zeros(0, np.int64)
    begins = size - ends[::-1]
    chosen, context, limit = _chosen_places(text)
    places = np.union1d(np.union1d(ends, begins), chosen)
    hashes = PrefixHashes(text, places)
    prefixes = hashes.sums[:, np.searchsorted(places, ends)]
    suffixes = (hashes.all[:, None] + PRIMES[:, None] - hashes.sums[:, np.searchsorted(places, size - ends)]) % PRIMES[:, None]
    suffixes = suffixes * _power(size - ends, inverse=True) % PRIMES[:, None]
    both = np.concatenate([prefixes, suffixes], 1)
    packed = ((both[0] << np.uint64(31)) | both[1]) * np.uint64(0x9E3779B97F4A7C15)
    marks = packed.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :BYTES]
    spans = np.zeros(len(chosen) + 1, PLACE)
    spans["at"], spans["context"] = np.append(chosen, size), np.append(context, limit)
    spans["sums"] = np.append(hashes.sums[:, np.searchsorted(places, chosen)], hashes.all[:, None], 1).T
    return ":".join([f"{size:x}", *(base64.b64encode(part.tobytes()).decode() for part in (marks, spans))])


def likeness(one: str, other: str) -> float:
    """The share of the longer text that both have, 0 to 1, from fingerprints alone.

    It is the greater of what they share at their beginnings and ends, and what they share in spans anywhere.
    """
    if one == other:
        return 1.0
    (size, marks, spans), (other_size, other_marks, other_spans) = _read(one), _read(other)
    if not size or not other_size:
        return 0.0
    steps = [_step(size), _step(other_size)]
    step, shared = max(steps), 0
    count = min(size, other_size) // step
    for side in range(2):
        low, high = 0, count
        while low < high:
            middle = (low + high + 1) // 2
            length = middle * step
            same = _mark(marks, side, length, steps[0], size) == _mark(other_marks, side, length, steps[1], other_size)
            low, high = (middle, high) if same else (low, middle - 1)
        shared += low * step
    shared = max(shared, _shared_spans(spans, other_spans))
    return min(shared, size, other_size) / max(size, other_size)


def _shared_spans(one: np.ndarray, other: np.ndarray) -> int:
    """The total length of the spans that both have; a repeated span counts as often as both have it."""
    limit = min(one["context"][-1], other["context"][-1])
    held = _spans(one, limit) & _spans(other, limit)
    return sum(length * count for (length, _, _), count in held.items())


def _spans(places: np.ndarray, limit: int) -> Counter:
    """The spans between places whose context hashes to less than the limit, as (length, hashes). The last place is the text's end."""
    places = np.concatenate([np.zeros(1, PLACE), places[:-1][places["context"][:-1] < limit], places[-1:]])
    starts, sums = places["at"][:-1].astype(np.int64), places["sums"].T.astype(np.uint64)
    hashes = (sums[:, 1:] + PRIMES[:, None] - sums[:, :-1]) % PRIMES[:, None] * _power(starts, inverse=True) % PRIMES[:, None]
    lengths = np.diff(places["at"].astype(np.int64))
    return Counter(span for span in zip(lengths.tolist(), *hashes.tolist(), strict=True) if span[0] >= LEAST_SPAN)


def _mark(marks: bytes, side: int, length: int, step: int, size: int) -> bytes:
    """The hash of the prefix (side 0) or suffix (side 1) of a length that is a multiple of the step."""
    count = len(marks) // BYTES // 2
    at = side * count + (count if length == size else length // step) - 1
    return marks[at * BYTES:(at + 1) * BYTES]


def _read(fingerprint: str) -> tuple[int, bytes, np.ndarray]:
    size, marks, spans = fingerprint.split(":")
    return int(size, 16), base64.b64decode(marks), np.frombuffer(base64.b64decode(spans), PLACE)


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id, text and next_text, the text of the document with the next smaller doc_id; after the last comes the first.

    Rows of equal doc_id follow each other by text; a null doc_id comes last. The ids are dealt into ``parts`` ranges, and
    each range also gets the first document of the next one, so no task sees all rows.
    """
    ids = docs.select("doc_id", "text")
    bounds = np.unique(ids.approxQuantile("doc_id", list(np.arange(1, parts) / parts), 0.2 / parts) if parts > 1 else [])

    @F.pandas_udf("long")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.where(keys.isna(), 0, np.searchsorted(bounds, keys.astype(float)) + 1))

    dealt = ids.select("doc_id").distinct().withColumn("part", part_of("doc_id"))
    firsts = sorted(dealt.groupBy("part").agg(F.max("doc_id").alias("first")).collect(), reverse=True)
    borders = [(row["first"], before["part"]) for before, row in zip(firsts[-1:] + firsts, firsts, strict=False)]
    rows = ids.withColumn("part", part_of("doc_id")).withColumn("border", F.lit(False))
    if borders:
        guests = docs.sparkSession.createDataFrame(borders, "first long, part long")
        guests = (ids.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first")))
                  .select("doc_id", "text", "part", F.lit(True).alias("border")))
        rows = rows.unionByName(guests)
    order = Window.partitionBy("part").orderBy("border", F.col("doc_id").desc_nulls_last(), "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("border")).drop("part", "border")


def fingerprint_column(text: Column | str = "text") -> Column:
    """Column: the fingerprint of a whole text."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint), "string")(text)
