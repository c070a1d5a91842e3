"""Phrases whose words occur together far more often than apart, for each language.

Texts become blocks of about a million word numbers, each block with its own small dictionary. The dictionaries are joined into
one vocabulary of the frequent words, and each block counts its n-grams of those in a compact filter (``ngram_counts``). The
filters are merged by range, so no dictionary or count is held as a whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.ngram_counts import Filter, from_planes, planes, together
from ebbtide.llm.tables import saved
from ebbtide.operators.sequence import running_over_ranges, sorted_ranges

BLOCK = 1 << 19  # words in a block; a part of a text adds no more, so a block has fewer than 2**21 different ones
PART = 1 << 20  # bytes of a text read at a time
RANGE_SIZE = 1 << 19  # n-grams in a range of filters, about

BREAK = b"\xff"  # never part of UTF-8 text
# Bytes of UTF-8 text with A-Z in lower case, a space for a tab and a break for each of .,;:!? and the line ends.
PIECE_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else 255 if byte in b".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte
                    for byte in range(256))

BLOCKS = "block long, skip int, numbers binary, langs array<string>, words array<binary>, counts array<long>"
FILTERS = "range long, steps binary, remainders binary, counts binary"
NGRAMS = "a long, b long, c long, n long"


class _Numbers(dict):
    """Numbers of a language's words, given from 1 as they come; breaks are 0."""

    def __init__(self, lang: str, entries: list) -> None:
        super().__init__({BREAK: 0})
        self.lang, self.entries = lang, entries

    def __missing__(self, word: bytes) -> int:
        self.entries.append((self.lang, word))
        self[word] = number = len(self.entries)
        return number


def _parts(data: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PART) if len(data) - start > PART else -1
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbered words. A block that goes on within a text repeats up to two words, which it skips when counting."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    entries, numbers, found, size, skip = [], {}, [], 0, 0

    def row() -> pa.RecordBatch:
        ids = np.concatenate(found)
        counts = np.bincount(ids[skip:], minlength=len(entries) + 1)[1:]
        columns = [[block], [skip], [planes(ids.astype(np.int32))], [[lang for lang, _ in entries]],
                   [[word for _, word in entries]], [counts]]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["block", "skip", "numbers", "langs", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            last = []
            data = (text.as_py() or b"").translate(PIECE_BYTES).replace(BREAK, b" \xff ")
            for part in _parts(data):
                words = part.split()
                if size >= BLOCK:
                    yield row()
                    block, entries, numbers, found, size = block + 1, [], {}, [], 0
                    words, skip = last + words, len(last)
                known = numbers.get(lang)
                if known is None:
                    known = numbers[lang] = _Numbers(lang, entries)
                found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                size += len(words)
                last = words[-2:]
            found.append(np.zeros(1, np.int64))
    if size:
        yield row()


def _count(ranges: int, longest: int):
    """Count the n-grams of each block into one filter for each range of quotients."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for skip, numbers, known in zip(*(batch[name] for name in ("skip", "numbers", "known")), strict=True):
                skip, numbers = skip.as_py(), from_planes(numbers.as_py(), np.int32)
                known = known.values.to_numpy(zero_copy_only=False)
                own = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
                own[known & 0x1FFFFF] = known >> 21
                numbers = np.where(own[numbers] > 0, numbers, 0).astype(np.uint64)
                filters = []
                for words in range(2, longest + 1):
                    parts = [numbers[i:len(numbers) - words + 1 + i] for i in range(words)]
                    # An n-gram counts where it ends, so skipped words only begin some.
                    whole = np.arange(len(parts[0])) + words > skip
                    for part in parts:
                        whole &= part > 0
                    packed = np.zeros(int(whole.sum()), np.uint64)
                    for part in parts:
                        packed = (packed << np.uint64(21)) | part[whole]
                    packed, n = np.unique(packed, return_counts=True)
                    packed <<= np.uint64(21 * (3 - words))
                    named = [own[(packed >> np.uint64(shift)) & np.uint64(0x1FFFFF)] for shift in (42, 21, 0)]
                    filters.append(Filter.of(*named, n.astype(np.int64)))
                rows = [(at, *part.packed()) for at, part in together(filters).split(ranges)]
                if rows:
                    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                                                     ["range", "steps", "remainders", "counts"])
    return count


def _merge(least: int):
    """Merge the filters of each range, which come one range after the other; n-grams of at least ``least`` stay."""
    def batch(done: Filter) -> pa.RecordBatch:
        done = done.at_least(least)
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (*done.words(), done.counts)], ["a", "b", "c", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, size, limit = None, [], 0, 2 * RANGE_SIZE
        for rows in batches:
            for number, *packed in zip(*rows.columns, strict=True):
                if number.as_py() != at:
                    if held:
                        yield batch(together(held))
                    at, held, size, limit = number.as_py(), [], 0, 2 * RANGE_SIZE
                held.append(Filter.unpacked(*(part.as_py() for part in packed)))
                size += len(held[-1].counts)
                if size > limit:
                    held = [together(held)]
                    size = len(held[0].counts)
                    limit = max(limit, 2 * size)
        if held:
            yield batch(together(held))
    return merge


def _floor_ratio(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly: decimals hold counts below 10**15."""
    a, left, right = (value.cast("decimal(15,0)") for value in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, folder: str, least: int = 10, longest: int = 3, top: int = 2000,
                 inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are separated by spaces and tabs and lose the case of A-Z; phrases do not cross .,;:!? or line ends. A phrase of 2 to
    ``longest`` (at most 3) words that occurs a >= ``least`` times is scored by its weakest cut, 1000000 * a * a / (l * r)
    for the counts l and r of its parts. It is left out if a longer one that holds it occurs at least ``inside`` percent as
    often. n counts the language's words. A null language is ``und``; null and empty texts have no words; repeated rows
    count each time; equal scores are ranked by a, then phrase. Other columns are not read. Tables go to ``folder``.
    """
    if not 2 <= longest <= 3:
        raise ValueError("longest must be 2 or 3")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    blocks = saved(texts.mapInArrow(_blocks, BLOCKS), folder, "blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts"))).select(
        "block", (F.col("pos") + 1).alias("place"), F.col("col.langs").alias("lang"), F.col("col.words").alias("word"),
        F.col("col.counts").alias("n"))
    sizes = entries.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = entries.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # Frequent words get small numbers, which take little room in the filters.
    order = [F.col("n").desc(), F.col("lang"), F.col("word")]
    vocabulary = saved(running_over_ranges(sorted_ranges(frequent, order, f"{folder}/frequent"), order,
                                           F.lit(1).cast("long"), "id").drop("_range"), folder, "vocabulary")

    known = (entries.drop("n").join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
             .groupBy("block").agg(F.collect_list(F.shiftleft("id", 21) + F.col("place")).alias("known")))
    words = vocabulary.agg(F.sum("n")).first()[0] or 0
    ranges = 1 + (longest - 1) * words // RANGE_SIZE
    filters = (blocks.select("block", "skip", "numbers").join(known, "block")
               .mapInArrow(_count(ranges, longest), FILTERS))
    counted = filters.repartition("range").sortWithinPartitions("range").mapInArrow(_merge(least), NGRAMS)
    ngrams = saved(counted, folder, "ngrams")
    return _best(ngrams, vocabulary, sizes, top, inside)


def _best(ngrams: DataFrame, vocabulary: DataFrame, sizes: DataFrame, top: int, inside: int) -> DataFrame:
    """Score the counted n-grams, drop those that longer ones explain and rank the rest; missing words are 0."""
    none = F.lit(0).cast("long")
    counts = ngrams.unionByName(vocabulary.select(F.col("id").alias("a"), none.alias("b"), none.alias("c"), "n"))

    def part(name: str, *words: Column) -> Column:
        return F.struct(*(word.alias(key) for word, key in zip([*words, none, none], "abc"))).alias(name)

    def count_of(name: str) -> DataFrame:
        return counts.select(F.struct("a", "b", "c").alias(name), F.col("n").alias(f"n_{name}"))

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    cuts = F.when(c == 0, F.array(F.struct(F.lit(1).alias("k"), part("left", a), part("right", b)))).otherwise(
        F.array(F.struct(F.lit(1).alias("k"), part("left", a), part("right", b, c)),
                F.struct(F.lit(2).alias("k"), part("left", a, b), part("right", c))))
    scored = (ngrams.select("a", "b", "c", "n", F.explode(cuts).alias("cut")).select("a", "b", "c", "n", "cut.*")
              .join(count_of("left"), "left").join(count_of("right"), "right")
              .withColumn("score", _floor_ratio(F.col("n"), F.col("n_left"), F.col("n_right")))
              .groupBy("a", "b", "c").agg(F.first("n").alias("n"),
                                          F.min(F.struct("score", "k", "n_left", "n_right")).alias("weakest")))
    longer = (ngrams.where(c > 0).select(F.explode(F.array(part("pair", a, b), part("pair", b, c))).alias("pair"), "n")
              .groupBy("pair.a", "pair.b", "pair.c").agg(F.max("n").alias("most")))
    free = (scored.join(longer, ["a", "b", "c"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < inside * F.col("n"))))

    def word(number: str) -> DataFrame:
        return vocabulary.select(F.col("id").alias(number), F.col("word").cast("string").alias(f"word_{number}"))

    best = Window.partitionBy("lang").orderBy(F.col("weakest.score").desc(), F.col("n").desc())
    chosen = (free.join(vocabulary.select(F.col("id").alias("a"), "lang", F.col("word").cast("string").alias("word_a")), "a")
              .withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
              .join(word("b"), "b").join(word("c"), "c", "left")
              .withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("weakest.score").desc(), F.col("n").desc(), "phrase"))
    return (chosen.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), F.col("weakest.n_left").alias("l"),
                    F.col("weakest.n_right").alias("r"), F.col("total").alias("n"), F.col("weakest.score").alias("score")))
